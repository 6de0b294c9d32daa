"""Sets of 64-bit keys as marks in a table of fixed size, small enough to send to every task.

A key that was added is always found. Some others are found too, more of them the fuller
the table is, so marks may only spare work, never settle a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27


def marks_of(keys: DataFrame) -> np.ndarray:
    """Marks of column ``key``: its first 27 bits name a mark. At most MARKS / 64 rows reach the driver."""
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 37) & 63 as int))")
    rows = keys.groupBy(F.shiftrightunsigned("key", 43).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been added."""
    bits = marks[(keys >> np.uint64(43)).astype(np.int64)]
    return (bits >> ((keys >> np.uint64(37)) & np.uint64(63)) & np.uint64(1)).astype(bool)
