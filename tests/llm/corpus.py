"""Small test corpora. All texts, including the toxic and malformed ones, are synthetic."""

import random
import re
import string

from keepstep.bounded import local_frame

SYLLABLES = {
    "north": "kal vik stur hjem bry sko gard fjo".split(),
    "south": "lo mia tre ciò pa nel zio qua".split(),
    "east": "ка ми щу ро же ны вле дю".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\x0bthree",
    "ÄÖ äö \U0001f600 İ\x00ß\x85",
    "\n\nx\r\n",
    "12 !?",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size total keep rank position id set_id shingles labels n_words spans weight queue".split()


def words(seed, count, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="north"):
    return " ".join(words(seed, count, language))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def make_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame from ``rows``, with extra columns that collide with internal names."""
    return (
        local_frame(spark, rows, schema)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


def documents(spark, texts):
    return make_df(spark, enumerate(texts))


def collect_by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}
