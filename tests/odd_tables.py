"""Small edge-case tables with nulls, ties, duplicates, boundary values and malformed text.

All data here, including the deliberately invalid lines and settings, is synthetic test data.
"""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepstep.jobs.tables import SCHEMAS, table_path

TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1970-06-01 00:00:00",
        "1971-01-01 00:00:00",
        "2023-12-02 00:00:00",
        "2024-01-31 23:59:59",
        "2024-01-31 23:59:59.5",
        "2024-02-06 12:00:00",
        "2024-02-07 23:59:59.999999",
        "2024-02-29 23:59:59",
        "2024-02-29 23:59:59.5",
        "2024-03-01 09:30:00.25",
        "2024-03-01 09:30:00.250001",
        "2024-03-01 23:59:59",
        "2024-03-10 02:30:00",
        "2024-03-18 08:00:00.75",
    )
]
COMMIT_TIMES = [datetime(2024, 3, day) for day in (1, 5, 6, 13, 20)]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "ann",
    "Ann",
    "ann ",
    "o'neil",
    'ß\n\t"ü"',
    "\N{GRINNING FACE}",
]
START_TIMES = [
    None,
    "",
    "null",
    "2024-02-06 12:00:00",
    "2024-03-01 09:30:00",
    "2024-03-10 02:30:00",
    "2024-03-18 08:00:00",
    "2024-03-18 24:00:00",
    "2024-03-06",
    "2024-3-7 10:00:00",
    "2024-04-31 10:15:00",
    "\N{FULLWIDTH DIGIT TWO}024-03-05",
    "\N{GRINNING FACE}",
]
DAYS = [
    None,
    "",
    "null",
    "2024-02-06",
    "2024-03-01",
    "2024-03-10",
    "2024/01/08",
    "[2024-01-15]",
    "a b: o'c%41 ",
]
IDS = [None, None, 0, -1, 2**62, *range(1, 25), *[7] * 12]
CURRENCIES = ["EUR", "eur", "SEK", ""]
ID_FIELDS = [
    "1",
    "7",
    "+7",
    "-3",
    "007",
    "",
    " 5",
    "5 ",
    "5.0",
    "9223372036854775807",
    "9223372036854775808",
    "٣",
]
WATERMARKS = [
    "2024-03-01 09:30:00.25",
    "2024-03-10 02:30:00\r\nolder",
    "2024-02-01 00:00:00.000001\n",
    "2024-03-01 09:30:00.1234567",
    "2023-02-29 08:00:00",
    "",
    "\n5",
    "+800000000",
    "2147483648",
    " 1.7E9 ",
    ".5",
    "1e999",
    "NaN",
    "-0",
]


def build(seed):
    """Generate the rows for every table, keyed by table name."""
    choice = random.Random(seed).choice

    def make_audit_row(audit_id):
        message = choice([*TEXTS, "long " * 4000])
        other_fields = [
            choice(TEXTS),
            choice([None, datetime(2099, 12, 31)]),
            "c",
            choice(TEXTS),
            choice(TEXTS[:3]),
            "m",
        ]
        return [
            audit_id,
            choice(TEXTS),
            choice([None, *TIMES]),
            "system",
            message,
            *other_fields,
        ]

    def make_member_fields():
        return [choice(["ann", None]), choice(IDS), "brand", choice([None, "null"])]

    def choose_status():
        return choice(["Active", "Lapsed", "Lapsed", "lapsed", None])

    def make_wallet_row(key, currency):
        amounts = choice([None, Decimal("-0.50"), Decimal("1200.00")]), choice(
            [None, Decimal("0.00"), Decimal("-0.10")]
        )
        change_no = choice([None, -1, 5, 800000000, 800000001, 850000001, 2**40])
        change_epoch = choice(
            [None, 0.25, 1709285400.25, 1709285400.2500002, float("nan"), float("inf")]
        )
        return [
            key,
            currency,
            *amounts,
            choice([None, True, False]),
            change_no,
            change_epoch,
            choice([None, 202402, 202403, -1]),
        ]

    def make_csv_line():
        fields = [
            choice(["ann", "", '"a', "ü"]),
            choice(ID_FIELDS),
            "b",
            "NULL",
            choice(START_TIMES[1:]),
            "",
            choice(DAYS[1:]),
        ]
        return ",".join(fields[: choice([0, 1, 6, *[7] * 9])]) + choice(
            ["", "", "", ",", ",,,", ",extra"]
        )

    def make_settings_row(index):
        source, update_column, rule = choice(
            [
                ("audit_source", "created", rule)
                for rule in ("timestamp", "day", "month", "Day", None)
            ]
            + [
                ("wallet_source", "change_no", "int"),
                ("wallet_source", "change_epoch", "double"),
            ]
            * 2
            + [
                ("wallet_source", "change_no", "double"),
                ("wallet_source", "", "int"),
                (None, "created", "day"),
            ]
        )
        flags = [
            choice(["false", "false", "False", "TRUE", "true ", "", None]),
            choice(["true", "True", "false", "no"]),
        ]
        reference_file = choice([None, "missing", *map(str, range(len(WATERMARKS)))])
        other_fields = [
            reference_file,
            None,
            "orc",
            choice(["lake.t"] * 8 + ["", None]),
        ]
        return [
            f"load_{index}",
            source,
            None,
            "id",
            choice(["p", "p", "", None]),
            update_column,
            None,
            rule,
            *flags,
            *other_fields,
        ]

    audit_rows = [make_audit_row(2**60 + i) for i in range(120)]
    target_rows = [[*row, row[2] and row[2].date().isoformat()] for row in audit_rows]
    mismatched_rows = [
        [
            *make_audit_row(choice([None, 1, *(row[0] for row in audit_rows[:40])])),
            choice(DAYS),
        ]
        for _ in range(40)
    ]
    turnovers = [
        None,
        Decimal("0.005"),
        Decimal("-0.005"),
        Decimal("9999999999999999.995"),
        Decimal("12.3449"),
    ]
    wallet_keys = [
        (key, currency)
        for key in range(20)
        for currency in CURRENCIES
        if choice([True, True, False])
    ]
    return {
        "audit_source": [[*row, choice(COMMIT_TIMES)] for row in audit_rows],
        "audit_target": target_rows[8:] + target_rows[30:50] + mismatched_rows,
        "vip_source": [
            [*make_member_fields(), choose_status(), choice([None, *TIMES])]
            for _ in range(50)
        ],
        "vip_target": [
            [*make_member_fields(), choice(START_TIMES), choose_status(), choice(DAYS)]
            for _ in range(40)
        ]
        * 2,
        "vip_batches": [
            [
                choice([-2, 0, 1, 5]),
                *make_member_fields(),
                choose_status(),
                choice(START_TIMES),
            ]
            for _ in range(45)
        ],
        "vip_lines": [
            [i, choice(["a.txt", "b c.txt"]), make_csv_line()] for i in range(120)
        ]
        + [[-1, "blank.txt", ""]],
        "wallet_source": [
            [*make_wallet_row(*key), choice(turnovers)] for key in wallet_keys
        ],
        "wallet_target": [
            make_wallet_row(choice(IDS), choice([None, *CURRENCIES])) for _ in range(60)
        ]
        * 2,
        "load_settings": [make_settings_row(i) for i in range(250)],
        "reference_files": [[str(i), text] for i, text in enumerate(WATERMARKS)],
    }


def write(output_dir, tables):
    """Write every table to ``output_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(output_dir, name)
        )
    return str(output_dir)
