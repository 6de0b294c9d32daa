"""Packing documents into as few token sequences of a fixed size as possible.

Documents longer than a sequence are cut; all pieces then count only by their length. The
histogram of lengths, at most one number for each possible length, is what the driver
sees. Over it stands the configuration linear program: one variable for each way to fill
a sequence. Multiplicative weights solve it: lengths that lag behind become dearer, and a
knapsack dynamic program finds the dearest fillings, which are used a whole number of
times. The twentieth of the tokens that is left is packed best-fit, many equal sequences at
a time. Executors then look up their pieces' places by length and by number among the
pieces of that length.

Null and empty texts have only their end token. Repeated rows are packed separately.
Columns besides those named are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from florin.llm.storage import written
from florin.llm.tokens import TokenEncoder
from florin.llm.words import slices


class Filling(NamedTuple):
    """So many sequences, each holding these numbers of pieces by length."""

    sequences: int
    pieces: dict[int, int]


def token_pieces(docs: DataFrame, encoder: TokenEncoder, end_id: int, size: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens: ``id, piece, start, length, ids_crc32``, and the ``task`` and ``nth`` of its length there."""
    id_field = StructField("id", docs.schema[id_column].dataType)
    schema = StructType([id_field, StructField("piece", IntegerType()), *(StructField(n, LongType()) for n in ("start", "length", "ids_crc32")),
                         StructField("task", IntegerType()), StructField("nth", LongType())])
    id_type, end = to_arrow_type(id_field.dataType), end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for part in slices(batches, "text"):
            rows = []
            for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text"))):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    own = ids[at:at + 4 * size]
                    rows.append((doc, at // (4 * size), at // 4, len(own) // 4, zlib.crc32(own), task, seen[len(own)]))
                    seen[len(own)] += 1
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(next(columns), id_type), pa.array(next(columns), pa.int32()), *(pa.array(next(columns), pa.int64()) for _ in range(3)),
                 pa.array(next(columns), pa.int32()), pa.array(next(columns), pa.int64())], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


class Prices:
    """The dearest fillings of every room up to ``size``, by dynamic programming over the rooms.

    Among fillings that are worth about the same, chance decides for each room, so that
    different rooms are filled with different lengths.
    """

    def __init__(self, prices: np.ndarray, lengths: np.ndarray, size: int, chance: np.random.Generator, about: float = 1.0):
        self.lengths, self.size = lengths, size
        self.best, self.chosen = np.zeros(size + 1), np.full(size + 1, -1)
        fitting = np.searchsorted(lengths, np.arange(size + 1), "right")
        extra, begins = chance.random(size + len(lengths)) * about, chance.integers(0, size, size + 1)
        for room in range(int(lengths[0]), size + 1):
            value = prices[:fitting[room]] + self.best[room - lengths[:fitting[room]]]
            self.chosen[room] = k = (value + extra[begins[room]:begins[room] + len(value)]).argmax()
            self.best[room] = value[k]

    def filling(self, first: int | None = None) -> tuple[Counter[int], int]:
        """The pieces of a dear filling, by number of their length, and the room left; with a given first piece if asked."""
        pieces, room = Counter(() if first is None else (first,)), self.size - (0 if first is None else int(self.lengths[first]))
        while self.chosen[room] >= 0:
            pieces[int(self.chosen[room])] += 1
            room -= int(self.lengths[self.chosen[room]])
        return pieces, room


def solve_configurations(histogram: dict[int, int], size: int, tolerance: float = 0.05, eagerness: float = 0.001) -> list[Filling]:
    """Fillings in whole numbers that hold all but about ``tolerance`` of the tokens.

    Every round sets prices anew: a length is worth its tokens, times a weight that falls
    with the share of its pieces already placed. For each length, the dearest filling that
    holds it is then used as often as pieces are left, if it is as full as the dearest of
    all. Rounds end within the tolerance, or after ten in a row that each place less than a
    thousandth of the tokens left, as when no lengths fit together.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    there = np.array([histogram[n] for n in lengths.tolist()])
    left, amounts, chance, idle = there.copy(), Counter(), np.random.default_rng(1), 0
    while (before := int(left @ lengths)) > tolerance * int(there @ lengths) and idle < 10:
        some = np.flatnonzero(left)
        prices = Prices(lengths[some] * np.exp(-eagerness * (1 - left[some] / there[some])), lengths[some], size, chance)
        _, least_room = prices.filling()
        for first in reversed(range(len(some))):
            pieces, room = prices.filling(first)
            times = min(int(left[some[k]]) // n for k, n in pieces.items()) if room <= least_room else 0
            if times:
                for k, n in pieces.items():
                    left[some[k]] -= times * n
                amounts[tuple(sorted((int(lengths[some[k]]), n) for k, n in pieces.items()))] += times
        idle = idle + 1 if before - int(left @ lengths) < before / 1000 else 0
    return [Filling(times, dict(pieces)) for pieces, times in amounts.items()]


def pack_rest(histogram: dict[int, int], size: int) -> list[Filling]:
    """Best fit by falling length; equal sequences are filled together, so the work depends on the number of lengths."""
    groups: dict[int, list[list]] = {}  # by free room: [sequences, pieces]
    rooms: list[int] = []

    def put(room: int, sequences: int, pieces: dict[int, int]) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append([sequences, pieces])

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequences, pieces = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, sequences, pieces = size, -(-left // (size // length)), {}
            each = min(room // length, left)
            full = min(sequences, left // each)
            put(room - each * length, full, pieces | {length: each})
            left -= full * each
            if sequences > full and left and each > left:
                put(room - left * length, 1, pieces | {length: left})
                full, left = full + 1, 0
            if sequences > full and pieces:
                put(room, sequences - full, pieces)
    return [Filling(n, pieces) for same in groups.values() for n, pieces in same]


def plan_sequences(histogram: dict[int, int], size: int) -> list[Filling]:
    """Fillings that hold exactly the pieces of the histogram."""
    whole = [Filling(n, {length: 1}) for length, n in histogram.items() if length == size]
    rest = Counter({length: n for length, n in histogram.items() if length != size})
    solved, left = solve_configurations(rest, size), rest.copy()
    for filling in solved:
        left.subtract({length: n * filling.sequences for length, n in filling.pieces.items()})
    # with few pieces, best fit alone can need a sequence less
    plans = [solved + pack_rest(+left, size), pack_rest(rest, size)]
    return whole + min(plans, key=lambda plan: sum(f.sequences for f in plan))


def _places(plan: list[Filling]) -> np.ndarray:
    """Rows of (length, first number of that length, first sequence, pieces in each sequence, offset of the first)."""
    rows, taken, sequence = [], Counter(), 0
    for filling in plan:
        offset = 0
        for length, each in filling.pieces.items():
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += each * filling.sequences
            offset += each * length
        sequence += filling.sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, encoder: TokenEncoder, end_id: int, size: int = 4096, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there."""
    pieces = written(token_pieces(docs, encoder, end_id, size, id_column, text_column), "token-pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = written(counts, "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, size))
    # a piece's number among all of its length: those of earlier tasks come first
    rank = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("task", "length", F.coalesce(rank, F.lit(0)).alias("earlier"))
    keys = places[:, 0] << 40 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            row = places[np.searchsorted(keys, length << 40 | nth, "right") - 1] if batch.num_rows else places[:0]
            along = nth - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + along // np.maximum(row[:, 3], 1)),
                 pa.array(row[:, 4] + along % np.maximum(row[:, 3], 1) * length)], schema.names)

    numbered = pieces.join(earlier, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("earlier")).alias("nth"))
    schema = StructType([*numbered.schema.fields[:5], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_column)
