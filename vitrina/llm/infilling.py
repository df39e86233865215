"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing between two parts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of characters: inside a word, the last of a word, white space, and the end of a line.
INNER, WORD_END, SPACE, LINE_END = range(4)
#: The classes that end a unit in which texts are cut.  White space belongs to the word after it.
UNITS = {"word": (WORD_END,), "line": (LINE_END,), "character": (INNER, WORD_END, SPACE, LINE_END)}
#: Characters between two stored counts of a bit plane.
STRIDE = 1024


def character_classes(text: str) -> np.ndarray:
    """The class of each code point; white space is the space and the characters from tab to return."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = (codes == 0x20) | (codes - 9 <= 4)
    ends = ~blank
    ends[:-1] &= blank[1:]
    return np.where(codes == 0x0A, LINE_END, np.where(blank, SPACE, np.where(ends, WORD_END, INNER))).astype(np.uint8)


class WaveletMatrix:
    """Counts how often a symbol occurs before any place, in as many steps as symbols have bits.

    Each plane holds one bit of every symbol, from the highest on; between planes the symbols are
    sorted by the bit just stored, the order otherwise kept.  A plane takes a byte for each symbol
    and a count for every ``STRIDE`` of them.
    """

    def __init__(self, symbols: np.ndarray, bits: int = 2) -> None:
        self.planes = []
        for bit in reversed(range(bits)):
            plane = symbols >> bit & 1
            full = len(plane) // STRIDE
            counts = np.append(0, plane[:full * STRIDE].reshape(full, STRIDE).sum(1, dtype=np.int64).cumsum())
            set_bits = plane.astype(bool)
            symbols = np.concatenate([symbols[~set_bits], symbols[set_bits]])
            self.planes.append((bit, plane, counts, len(plane) - int(np.count_nonzero(plane))))

    def rank(self, symbol: int, end: int) -> int:
        """How many of the first ``end`` symbols are ``symbol``."""
        start = 0
        for bit, plane, counts, zeros in self.planes:
            ones = [int(counts[i // STRIDE]) + int(np.count_nonzero(plane[i // STRIDE * STRIDE:i])) for i in (start, end)]
            if symbol >> bit & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return end - start


class Units:
    """A text's units: how many there are, and where the first so many of them end."""

    def __init__(self, text: str, unit: str) -> None:
        classes = character_classes(text)
        self.index, self.ending, self.length = WaveletMatrix(classes), UNITS[unit], len(classes)
        # What follows the last ending is a unit too.
        self.rest = int(self.length > 0 and classes[-1] not in self.ending)
        self.count = self.before(self.length)

    def before(self, place: int) -> int:
        """Units that end at ``place`` or earlier."""
        return sum(self.index.rank(c, place) for c in self.ending) + self.rest * (place == self.length)

    def end_of(self, count: int) -> int:
        """The place where the first ``count`` units end, found by bisection on their number."""
        low, high = 0, self.length
        while low < high:
            half = (low + high) // 2
            if self.before(half) < count:
                low = half + 1
            else:
                high = half
        return low


def rearrange(text: str, draws: tuple[int, int, int, int], unit: str, share: float, suffix_first: float) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text; ``draws`` are random whole numbers."""
    units = Units(text, unit)
    plain = not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 * share
    if plain:
        return units.count, "plain", None, None, text
    first, second = sorted(draw % (units.count + 1) for draw in draws[:2])
    cut, end = units.end_of(first), units.end_of(second)
    prefix, middle, suffix = text[:cut], text[cut:end], text[end:]
    if draws[3] % 100 < 100 * suffix_first:
        return units.count, "spm", cut, end - cut, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.count, "psm", cut, end - cut, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilled(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "word", share: float = 0.5, suffix_first: float = 0.8, seed: int = 42,
) -> DataFrame:
    """``docs`` with a struct column ``infill``: ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts the text's units (``UNITS``).  About ``share`` of the texts are cut at two random
    ends of units and written with marks, as suffix, prefix, middle (``spm``) or prefix, suffix,
    middle (``psm``); a share ``suffix_first`` of them as the former.  Others stay ``plain``, and so
    do empty texts and those that hold a mark.  What happens to a text follows from ``seed`` and its
    key alone, so repeated rows are treated alike and a task that runs again gives the same.  A null
    text counts as empty, a null key as an empty one.  An existing column ``infill`` is replaced.
    """
    @F.pandas_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def made(texts: pd.Series, one: pd.Series, two: pd.Series, three: pd.Series, four: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, draws, unit, share, suffix_first) for t, *draws in zip(texts, one, two, three, four)]
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4))
    return docs.select(*(c for c in docs.columns if c.lower() != "infill"), made(F.coalesce(text, F.lit("")), *draws).alias("infill"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``infilled`` made ``output`` from.  Texts with marks of their own are plain, so marks are sure."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = lambda *places: F.concat(*(F.get(parts, i) for i in places))
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
