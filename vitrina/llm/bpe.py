"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: Added to the last character of a word, so that "ends a word" is part of the character itself.
END = 0x1000
#: Parts of texts remembered by a worker before it starts afresh, and the characters of the longest
#: one worth remembering: together they bound the memory that this takes.
REMEMBERED, LONGEST = 100_000, 40
#: Documents whose tokens are handed on together.
HANDED = 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a lower-casing vocabulary whose tokens mark the ends of words.

    ``config`` is the JSON text of a tokenizer file: its vocabulary, merges, split pattern and
    special tokens are used.
    """

    def __init__(self, config: str) -> None:
        known = json.loads(config)
        model, suffix = known["model"], known["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.names = np.array([t for t, _ in sorted((self.ids | self.special).items(), key=lambda x: x[1])], dtype=object)
        self.pieces = regex.compile(known["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.letters = byte_letters()

        self.born = dict.fromkeys(self.ids.values(), -1)  # when a token is merged; single characters are there from the start
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for when, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.born[whole], self.halves[whole], self.merged[left, right] = when, (left, right), when
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            body = token.removesuffix(suffix) if token != suffix else token
            spelled = body if body == token else body[:-1] + chr(ord(body[-1]) + END)
            self.matches.add_word(spelled, (i, len(spelled)))
        self.matches.make_automaton()
        self.fitting: dict[int, bool] = {}
        self.known_pieces: dict[str, bytes] = {}
        self.seen: dict[str, bytes] = {}

    def fits(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when the text of both is merged from single characters.

        Runs the merging backwards: undo whichever token was born later, and see whether the two
        neighbours at the border would have merged before that.  Of equal merges the left one is first.
        """
        pair = a << 32 | b
        before, apart = len(self.born), True
        while apart:
            apart = self.merged.get((a, b), before) >= before
            if self.born[a] > self.born[b]:
                before, a = self.born[a], self.halves[a][1]
            elif self.born[b] >= 0:
                before, b = self.born[b] + 1, self.halves[b][0]
            else:
                break
        if len(self.fitting) > 2 * REMEMBERED:
            self.fitting.clear()
        self.fitting[pair] = apart
        return apart

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece of text that merges do not leave.

        Every prefix has one encoding, so one last token.  A token that ends a prefix is that one if
        it fits the last token of what comes before it.
        """
        spelled = "".join(map(self.letters.__getitem__, piece.encode()))
        spelled = spelled[:-1] + chr(ord(spelled[-1]) + END)
        last, back = [-1] * (len(spelled) + 1), [0] * (len(spelled) + 1)
        known = self.fitting.get
        for end, (token, length) in self.matches.iter(spelled):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                fits = known(before << 32 | token)
                if not (self.fits(before, token) if fits is None else fits):
                    continue
            last[end], back[end] = token, start
        found, at = [], len(spelled)
        while at:
            found.append(last[at])
            at = back[at]
        return found[::-1]

    def _piece(self, piece: str) -> bytes:
        found = np.array(self.encode_piece(piece), np.int32).tobytes()
        self._remember(self.known_pieces, piece, found)
        return found

    @staticmethod
    def _remember(known: dict[str, bytes], part: str, found: bytes) -> None:
        if len(part) <= LONGEST:
            if len(known) >= REMEMBERED:
                known.clear()
            known[part] = found

    def _run(self, run: str) -> bytes:
        """Tokens of text without white space, as 32-bit numbers."""
        # Lower case letter by letter, as the vocabulary has no rule for letters that end a word.
        plain = run.lower() if run.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", run))
        pieces = (plain,) if plain.isascii() and plain.isalpha() else self.pieces.findall(plain)
        found = b"".join([self.known_pieces.get(p) or self._piece(p) for p in pieces])
        self._remember(self.seen, run, found)
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.  Special tokens written out in it count as such."""
        found, at = [], 0
        marks = self.marks.finditer(text) if any(m in text for m in self.special) else ()
        for mark in [*marks, None]:
            part = text[at:mark.start() if mark else len(text)]
            # str.split() also splits at four control characters that are no white space to the vocabulary.
            runs = part.split() if not any(c in part for c in "\x1c\x1d\x1e\x1f") else re.findall("[\\S\x1c-\x1f]+", part)
            found += [self.seen.get(r) or self._run(r) for r in runs]
            if mark:
                found.append(np.int32(self.special[mark[0]]).tobytes())
                at = mark.end()
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, separated by spaces."""
        return " ".join(self.names[ids])


@lru_cache(maxsize=2)
def encoder(config: str) -> WordEncoder:
    """The encoder of a vocabulary, kept by a worker from task to task."""
    return WordEncoder(config)


def encoded(text: Column, config: str) -> Column:
    """Token ids of ``text`` as an array of int; null and empty texts give an empty array."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(config).encode)

    return ids(F.coalesce(text, F.lit("")))


def transcode(docs: DataFrame, config: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the text ``decoded`` from them in place of ``text``.

    Null and empty texts give no ids and an empty text; repeated rows stay, as do other columns,
    but for those called ``ids`` or ``decoded``.  Tokens are handed on ``HANDED`` documents at a
    time, and one function encodes and decodes, so a task holds few tokens and one vocabulary.
    """
    others = [c for c in docs.columns if c != text and c.lower() not in ("ids", "decoded")]
    schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(config)
        for part in (batch.slice(i, HANDED) for batch in batches for i in range(0, batch.num_rows, HANDED)):
            ids = [coder.encode(t or "") for t in part.column(len(others)).to_pylist()]
            texts = pa.array([coder.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.list_(pa.int32())), texts], schema.names)

    return docs.select(*others, text).mapInArrow(made, schema)


def decoded(ids: Column, config: str) -> Column:
    """Text of an array of token ids; an empty or null one gives an empty text."""
    @F.pandas_udf("string")
    def text(tokens: pd.Series) -> pd.Series:
        return tokens.map(encoder(config).decode)

    return text(F.coalesce(ids, F.array().cast("array<int>")))
