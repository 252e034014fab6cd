"""A filter of fixed size for 64-bit hashes.

Tasks that pass over a corpus again need to know which of its hashes matter.
A bitmap tells them in at most 16 MB, however many hashes there are.  It may
let others through, never keeps one back, and so serves where a join or a
count settles the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
#: Bits that one row of Spark's bitmap functions covers.
_ROW = 32_768


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the only column of ``hashes``, well-mixed 64-bit numbers."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    rows = hashes.select(F.floor(place / _ROW).alias("row"), (place % _ROW).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = row["row"] * _ROW // 8
        found[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` the bitmap lets through."""
    place = hashes >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
