"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances.

Equal fingerprints are brought together first, so a group of copies counts once. Each
distinct fingerprint gets a table of its Hamming distances to fixed reference
fingerprints (pivots). Two fingerprints within d bits of each other differ by at most d
in every such distance, so a pair that differs more in any coordinate is discarded
without being looked at again, and survivors are verified bit by bit.

Fingerprints meet where they can be close at all: 64 bits are cut into d + 2 blocks, and
two fingerprints with at most d differing bits agree in two whole blocks at least.
Within such a meeting only the links of a spanning forest are written, never all pairs,
and connected components are then found by distributed star contraction.

Null and empty texts have fingerprint zero and are linked like any others. Repeated rows
are documents of their own with the same result. Columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from florin.llm.components import connected_components
from florin.llm.storage import written
from florin.llm.words import slices, split_words

BITS = 64
PIVOTS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 32, np.uint64, endpoint=False)
_SEED = 42


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set if over half of its shingles' hashes have it set."""
    words = split_words(texts)
    counts = words.counts()
    out = np.zeros(len(counts), np.uint64)
    # the words again, each followed by one space
    lengths = words.ends - words.begins
    after = np.cumsum(lengths + 1)
    joined = np.full(int(after[-1]) if len(after) else 0, 32, np.uint8)
    inside = np.arange(len(joined)) if len(joined) else np.zeros(0, np.int64)
    if len(joined):
        shift = np.repeat(words.begins - (after - lengths - 1), lengths + 1)
        space = np.zeros(len(joined), bool)
        space[after - 1] = True
        joined[~space] = words.data[(inside + shift)[~space]]
    text, begins, ends = joined.tobytes(), (after - lengths - 1).tolist(), (after - 1).tolist()
    digest = xxhash.xxh64_intdigest
    for doc in np.flatnonzero(counts):
        first, last = int(words.first[doc]), int(words.first[doc + 1])
        span = min(shingle, last - first) - 1
        hashes = np.fromiter((digest(text[a:b], _SEED) for a, b in zip(begins[first:last - span], ends[first + span:last])),
                             np.uint64, last - first - span)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 1 << 14):
            ones += np.unpackbits(hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8),
                                  axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[doc] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def add_fingerprint(docs: DataFrame, text_column: str = "text", shingle: int = 4,
                    name: str = "fingerprint") -> DataFrame:
    """All columns, and the fingerprint as a long; a column of that name is replaced."""
    kept = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            values = fingerprints_of(part.column(text_column), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], [*part.schema.names, name])

    return kept.mapInArrow(add, StructType([*kept.schema.fields, StructField(name, LongType())]))


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS[None, :])


def spanning_links(fingerprints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` bits, one for each but the first of a group.

    Searches breadth first: a fingerprint leaves the rest as soon as it is reached, so a
    dense group costs about one comparison for each member.
    """
    rest, sources, targets, queue = np.arange(len(fingerprints)), [], [], []
    while len(rest) and (queue or len(rest) > 1):
        if queue:
            at = queue.pop()
        else:
            at, rest = rest[0], rest[1:]
        left = np.arange(len(rest))
        for pivot in range(table.shape[1]):
            if len(left) < 8:
                break
            difference = table[rest[left], pivot].astype(np.int16) - int(table[at, pivot])
            left = left[np.abs(difference) <= distance]
        left = left[np.bitwise_count(fingerprints[rest[left]] ^ fingerprints[at]) <= distance]
        if len(left):
            near = rest[left]
            sources.append(np.full(len(near), at))
            targets.append(near)
            queue.extend(near.tolist())
            rest = np.delete(rest, left)
    empty = np.zeros(0, np.int64)
    return (np.concatenate(sources), np.concatenate(targets)) if sources else (empty, empty)


def fingerprint_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect every pair within ``distance`` bits."""
    edges = np.linspace(0, BITS, distance + 3).astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    meetings = [(x | y) - (1 << 64) * ((x | y) >> 63) for x, y in combinations(masks, 2)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            table = pivot_distances(values)
            yield pa.record_batch({"fingerprint": batch.column(0), "pivots": pa.array([t.tobytes() for t in table], pa.binary())})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            values = group.column("fingerprint").to_numpy().view(np.uint64)
            table = np.frombuffer(b"".join(group.column("pivots").to_pylist()), np.uint8).reshape(len(values), -1)
            # several small meetings share a group; each is searched on its own
            keys = group.column("meeting").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            a, b = [], []
            for first, after in zip(bounds, bounds[1:]):
                if after - first > 1:
                    source, target = spanning_links(values[first:after], table[first:after], distance)
                    a.append(values[first:after][source])
                    b.append(values[first:after][target])
            if a:
                yield pa.record_batch({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    measured = fingerprints.select("fingerprint").mapInArrow(measure, "fingerprint long, pivots binary")
    meeting = F.explode(F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m)))
                                  for n, m in enumerate(meetings)]))
    return (measured.select("fingerprint", "pivots", meeting.alias("meeting"))
            .repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(link, "a long, b long").distinct())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that no meeting is divided between two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("meeting").to_numpy()
        if held and held[0].column("meeting")[held[0].num_rows - 1].as_py() != keys[0]:
            yield _joined(held)
            held = []
        first_of_last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if first_of_last:
            yield _joined([*held, batch.slice(0, first_of_last)])
            held = []
        held.append(batch.slice(first_of_last))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def fingerprint_groups(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """``fingerprint`` and ``root`` (one fingerprint for each group) of all that are linked to another one."""
    return (connected_components(fingerprint_links(fingerprints.select("fingerprint").distinct(), distance))
            .withColumnRenamed("node", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Null ids never name a group that has another id.
    """
    marked = written(add_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                                     "text", shingle).drop("text"), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    grouped = (smallest.join(fingerprint_groups(smallest, distance), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    named = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = grouped.join(named, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row for each group of near-duplicates: that with the smallest id, whole and unchanged."""
    marked = written(add_fingerprint(docs, text_column, shingle, "_fingerprint")
                     .withColumn("_row", F.monotonically_increasing_id()), "fingerprinted")
    order = F.struct(F.col(id_column).isNull().alias("null_id"), F.col(id_column).alias("id"), F.col("_row").alias("row"))
    first = marked.groupBy(F.col("_fingerprint").alias("fingerprint")).agg(F.min(order).alias("first"))
    kept = (first.join(fingerprint_groups(first, distance), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
            .select(F.col("first.row").alias("_row")))
    return marked.join(kept, "_row", "left_semi").select(*docs.columns)
