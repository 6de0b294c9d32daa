"""Removal of long byte strings that occur anywhere else, found by a logarithmic family of suffix arrays.

Texts are indexed in batches. The array of a batch lists suffixes by a hash of how they begin, so
equal beginnings stand together. A new array is scanned against every existing level for
matches, and then levels of equal size merge, so n batches leave about log n levels and each
suffix is merged about log n times.

Not every suffix is listed. Each string of ``WINDOW`` bytes has one *anchor*: the ``CORE``
bytes in it with the smallest hash. Neighbouring strings mostly share theirs, which leaves
about one suffix in 90, and equal strings have their anchors in the same place, so a string
can only be repeated if its anchor is. What all strings of an anchor cover together is its
*stretch*. Where a whole stretch is repeated, all its strings are. Only anchors that also
stand in different stretches, mostly at the ends of repeated passages, are looked at more
closely: their strings get anchors again, with a core nearly as long as a string, and what that
leaves open is compared string by string, by 64-bit hashes that are sorted and read as a stream.

A null text is empty. Repeated rows are texts of their own, and so repeat each other. Texts
are told apart by their MD5 sum, and equal ones lose the same bytes. Any other columns,
whatever their names, come through unchanged, but for those that the result adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from florin.llm.marks import marked, marks_of
from florin.llm.storage import written
from florin.llm.words import SpanHashes, Words, mixed, slices, text_bytes

WINDOW = 400
#: Bytes of an anchor's core, at first and for a closer look. It has WINDOW - core + 1 strings at most.
CORE, CLOSE_CORE = 200, 385
_BLOCK = 1 << 19
_LOW = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Anchors of a block of bytes: hashes of core and stretch, the text, and the first and last string's place in it."""

    core: np.ndarray
    stretch: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


def span_hashes(data: np.ndarray) -> SpanHashes:
    return SpanHashes(Words(data, *[None] * 4))


def anchors(texts: pa.Array, core: int = CORE) -> Iterator[Anchors]:
    """All anchors of some texts, block by block, so that a very long text needs no more memory than others."""
    data, bounds = text_bytes(texts)
    most = WINDOW - core + 1
    for base in range(0, len(data), _BLOCK):
        block = data[base:base + _BLOCK + WINDOW - 1]
        if len(block) < WINDOW:
            return
        hashes = span_hashes(block)
        place = np.arange(len(block) - core + 1)
        cores = hashes(place, place + core)
        # Upper half: hash; lower half: place, so that the first of equal cores is the smallest.
        least, width = (cores & ~_LOW) | place.astype(np.uint64), 1
        while 2 * width <= most:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        strings = len(block) - WINDOW + 1
        anchor = (np.minimum(least[:strings], least[most - width:][:strings]) & _LOW).astype(np.int64)
        text = np.searchsorted(bounds, base + np.arange(strings), "right") - 1
        start = np.flatnonzero(base + np.arange(strings) + WINDOW <= bounds[text + 1])
        if not len(start):
            continue
        anchor, text = anchor[start], text[start]
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
        last = np.append(first[1:], len(start)) - 1
        begin = base - bounds[text[first]]
        # Anchors have small hashes; mixed once more, they are spread evenly again.
        yield Anchors(mixed(cores[anchor[first]]), hashes(start[first], start[last] + WINDOW), text[first],
                      start[first] + begin, start[last] + begin)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


class SuffixArrays:
    """Levels of suffix arrays: each suffix ``key`` with the number of its texts, a stretch, and another one if it has several."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("key").agg(F.sum("times").cast("int").alias("times"), F.min("stretch").alias("stretch"),
                                         F.max(F.coalesce("other", "stretch")).alias("other"))
        return written(merged.withColumn("other", F.nullif("other", "stretch")).sortWithinPartitions("key"), "suffix-array")

    def add(self, suffixes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Index a batch; returns marks of the cores it repeats or has repeated, and of those in different stretches."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._merged(newer.unionByName(older))))
        array = self._merged(suffixes)
        found = array.where("times > 1").selectExpr("key", "other is not null as varied")
        for _, level in self.levels:
            found = found.unionByName(array.alias("new").join(level.alias("old"), "key").selectExpr(
                "key", "new.other is not null or old.other is not null or new.stretch != old.stretch as varied"))
        found = written(found, "suffix-matches")
        self.levels.append((1, array))
        return marks_of(found), marks_of(found.where("varied"))


def repeated_spans(texts: DataFrame, batches: int = 4) -> DataFrame:
    """``digest``, ``begins`` and ``ends`` of the repeated parts of all texts that have any, for columns ``digest`` and ``text``."""

    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() % batches
        for part in slices(parts, "text", 1 << 22):
            for found in anchors(part.column("text")):
                yield pa.record_batch({"key": _signed(found.core), "stretch": _signed(found.stretch),
                                       "batch": pa.array(np.full(len(found.core), batch, np.int32))})

    suffixes = written(texts.mapInArrow(listed, "key long, stretch long, batch int"), "suffixes", partition_by=("batch",))
    arrays, repeated, varied = SuffixArrays(), 0, 0
    for batch in range(batches):
        new = suffixes.where(F.col("batch") == batch).selectExpr("key", "1 as times", "stretch", "cast(null as long) as other")
        marks = arrays.add(new)
        repeated, varied = repeated | marks[0], varied | marks[1]
    context = texts.sparkSession.sparkContext
    repeated, varied = context.broadcast(repeated), context.broadcast(varied)

    def places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(parts, "text", 1 << 22):
            data, bounds = text_bytes(part.column("text"))
            for found in anchors(part.column("text")):
                found = Anchors(*(column[marked(repeated.value, found.core)] for column in found))
                # Of equal stretches one is enough to compare strings with.
                shown = np.zeros(len(found.core), bool)
                for at in np.flatnonzero(marked(varied.value, found.core)).tolist():
                    stretch = int(found.stretch[at])
                    shown[at] = stretch not in seen
                    seen.add(stretch)
                begin = bounds[found.text]
                bytes_of = [data[a:b].tobytes() if show else None for a, b, show in
                            zip((begin + found.first).tolist(), (begin + found.last + WINDOW).tolist(), shown.tolist())]
                yield pa.record_batch({"key": _signed(found.core), "stretch": _signed(found.stretch),
                                       "digest": part.column("digest").take(pa.array(found.text)), "first": pa.array(found.first, pa.int64()),
                                       "last": pa.array(found.last, pa.int64()), "bytes": pa.array(bytes_of, pa.binary())})

    placed = written(texts.mapInArrow(places, "key long, stretch long, digest binary, first long, last long, bytes binary"), "repeated-cores")
    stretches = placed.groupBy("key", "stretch").agg(F.count("*").alias("times"), F.max("bytes").alias("bytes"),
                                                     F.min(F.struct("digest", "first")).alias("place"))
    stretches = written(stretches.withColumn("id", F.monotonically_increasing_id()), "stretches")
    whole = placed.join(stretches.where("times > 1").select("key", "stretch"), ["key", "stretch"]).select(
        "digest", F.col("first").alias("begin"), (F.col("last") + WINDOW).alias("end"))
    single = repeated_strings(stretches.where("bytes is not null").select("id", (F.col("times") == 1).alias("single"), "bytes"))
    parts = stretches.where("times = 1").join(single, "id").select(
        "place.digest", (F.col("place.first") + F.col("first")).alias("begin"), (F.col("place.first") + F.col("last") + WINDOW).alias("end"))
    spans = whole.unionByName(parts).groupBy("digest").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return spans.mapInArrow(joined_spans, "digest binary, begins array<long>, ends array<long>")


def joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping spans of a text as one."""
    for batch in batches:
        begins, ends = (batch.column(name).flatten().to_numpy() for name in ("begins", "ends"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("begins").offsets.to_numpy()))
        order = np.lexsort((begins, row))
        row, begins, ends = row[order], begins[order], ends[order]
        # Texts are laid one after the other, so that none reaches into the next.
        shift = row * (int(ends.max(initial=0)) + 1)
        reach = np.maximum.accumulate(ends + shift)
        new = np.concatenate(([True], (begins + shift)[1:] > reach[:-1]))[:len(row)]
        last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.zeros(0, np.int64)
        bounds = pa.array(np.searchsorted(row[new], np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.record_batch({"digest": batch.column("digest"), "begins": pa.ListArray.from_arrays(bounds, pa.array(begins[new])),
                               "ends": pa.ListArray.from_arrays(bounds, pa.array((reach - shift)[last]))})


def _close_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Anchors]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            for found in anchors(part.column("bytes").cast(pa.large_binary()).view(pa.large_string()), CLOSE_CORE):
                yield part, found


def _places(part: pa.RecordBatch, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for a stretch, a string's place in it, and whether it is asked for."""
    return (part.column("id").to_numpy()[text] * 256 + at) * 2 + part.column("single").to_numpy(zero_copy_only=False)[text]


def repeated_strings(stretches: DataFrame) -> DataFrame:
    """``id``, ``first`` and ``last`` place of strings of a ``single`` stretch that also stand in another stretch."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _close_anchors(batches):
            yield pa.record_batch({"key": _signed(found.core), "stretch": _signed(found.stretch),
                                   "place": pa.array(_places(part, found.text, found.first), pa.int64()),
                                   "more": pa.array(found.last - found.first, pa.int32())})

    grouped = written(stretches.mapInArrow(groups, "key long, stretch long, place long, more int"), "string-groups")
    times = written(grouped.groupBy("key", "stretch").agg(F.count("*").cast("int").alias("times")), "string-group-counts")
    varied = times.groupBy("key").agg(F.count("*").alias("stretches")).where("stretches > 1")
    varied = stretches.sparkSession.sparkContext.broadcast(marks_of(varied))
    whole = grouped.where("place % 2 = 1").join(times.where("times > 1"), ["key", "stretch"]).selectExpr("shiftright(place, 1) as place", "more")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _close_anchors(batches):
            found = Anchors(*(column[marked(varied.value, found.core)] for column in found))
            data, bounds = text_bytes(part.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
            counts = found.last - found.first + 1
            text = np.repeat(found.text, counts)
            at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts - found.first, counts)
            begin = bounds[text] + at
            yield pa.record_batch({"hash": _signed(span_hashes(data)(begin, begin + WINDOW)), "place": pa.array(_places(part, text, at), pa.int64())})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place, known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

        def found(places: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"place": pa.array(places[places % 2 == 1] // 2, pa.int64())})

        for batch in batches:
            if batch.num_rows:
                hashes = np.concatenate((last, batch.column("hash").to_numpy()))
                places = np.concatenate((place, batch.column("place").to_numpy()))
                same = hashes[1:] == hashes[:-1]
                repeated = np.append(same, False) | np.concatenate((known if len(known) else [False], same))
                yield found(places[:-1][repeated[:-1]])
                last, place, known = hashes[-1:], places[-1:], repeated[-1:]
        yield found(place[known])

    single = (stretches.mapInArrow(strings, "hash long, place long").repartition("hash").sortWithinPartitions("hash")
              .mapInArrow(neighbours, "place long").withColumn("more", F.lit(0)))
    return whole.unionByName(single).selectExpr("shiftright(place, 8) as id", "place & 255 as first", "(place & 255) + more as last")


def remove_repeats(docs: DataFrame, text_column: str = "text", batches: int = 4) -> DataFrame:
    """All columns, and for each text ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the bytes ``kept``.

    A byte goes if it lies in a string of ``WINDOW`` bytes that also begins anywhere else, in
    this text or another; what else is removed plays no part. Columns of these names are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.unhex(F.md5(text.cast("binary")))
    spans = written(repeated_spans(docs.select(digest.alias("digest"), text.alias("text")), batches), "repeated-spans")
    given = docs.drop(*added)
    names = [*given.columns, *added]
    schema = StructType([*given.schema.fields, *[StructField(name, LongType()) for name in added[:3]], StructField("kept", BinaryType())])
    whole = given.select(F.struct(*[F.col(f"`{c}`") for c in given.columns]).alias("row"), text.alias("text"), digest.alias("digest"))

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, "text", 1 << 22):
            data, bounds = text_bytes(part.column("text"))
            change = np.zeros(len(data) + 1, np.int64)
            for name, step in (("begins", 1), ("ends", -1)):
                marks = part.column(name)
                owner = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
                np.add.at(change, bounds[owner] + marks.flatten().to_numpy(), step)
            gone = np.cumsum(change[:-1]) > 0
            before = np.concatenate(([0], np.cumsum(gone)))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
            runs = np.concatenate(([0], np.cumsum(begins)))
            left, sizes = data[~gone].tobytes(), bounds - before[bounds]
            columns = [np.diff(bounds), np.diff(before[bounds]), np.diff(runs[bounds])]
            kept = pa.array([left[a:b] for a, b in zip(sizes.tolist(), sizes[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.column("row").flatten(), *map(pa.array, columns), kept], names)

    marks = [F.coalesce(name, F.array().cast("array<bigint>")).alias(name) for name in ("begins", "ends")]
    return whole.join(spans, "digest", "left").select("row", "text", *marks).mapInArrow(remove, schema)
