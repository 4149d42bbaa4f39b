"""Turning batches of texts into token ids inside a task."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keepstep.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)

# The cache is emptied when it holds more token ids than this.
_MAX_CACHED_IDS = 12_000_000
_TEXTS_PER_CALL = 512

# The tokenizer spends more on starting a text than on a word, so new words go to it in lines, each followed
# by a mark that is a word of one token.
_WORDS_PER_LINE = 24
_MARKER = "`"

_PROBE_TEXT = "It's 12  words,\tgive or\ntake -- café ́ ΣΟΣ 中文. "


class Encoder:
    """Encodes with the tokenizer in the JSON file at ``path``, adding no special tokens. It can be broadcast.

    ``by_word`` is for a tokenizer that drops white space and never looks across it. Each distinct word is then
    encoded once and remembered by its 64-bit hash, which gives the same ids several times faster.
    """

    def __init__(self, path: str, *, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._forget()
        if by_word and not np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        ):
            raise ValueError(f"the tokenizer in {path} doesn't encode word by word")

    def __getstate__(self) -> dict[str, object]:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` end to end, and the offsets of each text's. Null counts as empty."""
        if not self._by_word:
            return self._encode_each(pc.fill_null(texts, "").to_pylist())
        words = TokenizedTexts.of(texts, PRESERVE_CASE)
        entries = self._entries(words.vocabulary)
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        by_code = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self._ids[concat_ranges(starts, lengths)]
        )
        spelled = by_code.take(words.codes)
        return spelled.values.to_numpy(), spelled.offsets.to_numpy()[words.offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        calls = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            one.ids
            for call in calls
            for one in self._tokenizer.encode_batch_fast(call, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, in lines unless the marks then fail to tell the words apart."""
        lines = (
            words[start : start + _WORDS_PER_LINE]
            for start in range(0, len(words), _WORDS_PER_LINE)
        )
        ids, _ = self._encode_each([f" {_MARKER} ".join([*line, ""]) for line in lines])
        ends = np.flatnonzero(np.isin(ids, self._encode_each([_MARKER])[0]))
        if len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """The cache entry of each word, after encoding those that are new."""
        if len(self._ids) + len(self._hashes) > _MAX_CACHED_IDS:
            self._forget()
        hashes = hash_words(vocabulary)
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order])
        new = self._hashes[places] != hashes[order]

        entries = np.empty(len(hashes), np.int32)
        entries[order] = self._entry_of[places]
        marked = np.asarray(pc.match_substring(vocabulary, _MARKER))[order]
        for codes, encode in (
            (order[new & ~marked], self._encode_words),
            (order[new & marked], self._encode_each),
        ):
            if len(codes):
                ids, offsets = encode(
                    vocabulary.take(codes).to_numpy(zero_copy_only=False).tolist()
                )
                entries[codes] = len(self._offsets) - 1 + np.arange(len(codes))
                self._offsets = np.concatenate(
                    (self._offsets, (len(self._ids) + offsets[1:]).astype(np.int32))
                )
                self._ids = np.concatenate((self._ids, ids))
        self._hashes = np.insert(self._hashes, places[new], hashes[order[new]])
        self._entry_of = np.insert(self._entry_of, places[new], entries[order[new]])
        return entries

    def _forget(self) -> None:
        # The hashes are kept sorted, and the greatest possible one ends every search.
        self._hashes, self._entry_of = np.array([(1 << 64) - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int32)
