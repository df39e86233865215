"""Helpers the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.components import components as components  # shared with the store's jobs
from vitrina.session import settle as settle

#: The characters that separate words: space and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def made_once(value: Column) -> Column:
    """``value`` as a generated column of one row each.

    Spark moves filters on computed columns down to the scan by copying the computation into them,
    and does so again for each column that it rests on.  It does not move them past a generator.
    """
    return F.explode(F.array(value))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 joined by links a[i] - b[i]: the smallest node each one can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        while not np.array_equal(new[new], new):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
