"""Hard negatives for contrastive training, found through one-bit codes of rotated vectors.

Vectors are taken as whole numbers, floor(256 x), so scores (inner products) are exact. Each
vector is rotated and coded by its signs, and what the signs leave over is coded the same way a
few times; with the code are stored the vector's *alignment* to it and the length of the rest. For two vectors x = a u + r and q = b w + s with codes u and w, popcounts give
c = <u, w>, and by the Cauchy-Schwarz inequality

    | <x, q> - a b c |  <=  sqrt(1 - c^2) (a |s| + b |r|) + |r| |s|

holds always, not just mostly. Only pairs whose interval reaches into what is asked for are
scored in whole numbers, so nothing is lost.

Anchors are compared with all rows in blocks of bounded size. Rows with a null label or id, or
with a null, infinite or undefined component take no part; shorter vectors count as ending in
zeros. Rows that share an id stand for themselves, but are never compared with each other.
Scores must fit in 64 bits. Columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florin.llm.storage import written

#: Signs kept of each number in the codes of rows, and of anchors, which need no storage.
LEVELS, ANCHOR_LEVELS = 4, 6
_ROWS, _ANCHORS, _PAIRS = 2048, 256, 1 << 16
_WHOLE = np.iinfo(np.int64)
_CODED = "id long, label long, whole binary, signs binary, scale double, along double, rest double"


class Coded(NamedTuple):
    """Vectors in whole numbers with their codes: ``signs`` by level, worth of the last level, alignment and length of the rest."""

    id: np.ndarray
    label: np.ndarray
    whole: np.ndarray
    signs: np.ndarray
    scale: np.ndarray
    along: np.ndarray
    rest: np.ndarray

    def at(self, rows) -> Coded:
        return Coded(*(column[rows] for column in self))


@cache
def rotation(size: int) -> np.ndarray:
    """An orthogonal matrix, the same one on every machine, as a product of random reflections."""
    out, rng = np.eye(size), np.random.Generator(np.random.PCG64(size))
    for _ in range(8):
        step = rng.integers(-1000, 1001, size).astype(float)
        out = (out - np.outer(out @ step, 2 * step / (step @ step))) * rng.choice([-1.0, 1.0], size)
    return out


def encode(ids: np.ndarray, labels: np.ndarray, whole: np.ndarray, levels: int) -> Coded:
    """Codes of whole vectors: the signs of what each level leaves over, each worth half of those before."""
    padded = np.zeros((len(whole), max(64, -(-whole.shape[1] // 64) * 64)))
    padded[:, :whole.shape[1]] = whole
    left = turned = padded @ rotation(padded.shape[1])
    worth, signs = np.abs(turned).max(axis=1, keepdims=True) / 2, []
    for _ in range(levels):
        signs.append(np.packbits(left >= 0, axis=1).view(np.uint64))
        left = np.where(left >= 0, left - worth, left + worth)
        worth = worth / 2
    code = turned - left
    length = np.linalg.norm(code, axis=1, keepdims=True)
    unit, scale = (np.divide(x, length, out=np.zeros_like(x), where=length > 0) for x in (code, 2 * worth))
    along = (turned * unit).sum(axis=1)
    return Coded(ids, labels, whole, np.stack(signs, 1), scale[:, 0], along, np.linalg.norm(turned - along[:, None] * unit, axis=1))


def intervals(anchors: Coded, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Bounds between which the score of each anchor (down) with each row (across) lies for certain."""
    levels = anchors.signs.shape[1], rows.signs.shape[1]
    apart = np.zeros((len(anchors.id), len(rows.id)), np.int32)
    for i, j, word in product(range(levels[0]), range(levels[1]), range(rows.signs.shape[2])):
        differ = np.bitwise_count(anchors.signs[:, i, word, None] ^ rows.signs[None, :, j, word])
        apart += differ.astype(np.int32) << (levels[0] + levels[1] - 2 - i - j)
    most = 64 * rows.signs.shape[2] * (2 ** levels[0] - 1) * (2 ** levels[1] - 1)
    cosine = (most - 2.0 * apart) * (anchors.scale[:, None] * rows.scale)
    a, b, r, s = rows.along[None], anchors.along[:, None], rows.rest[None], anchors.rest[:, None]
    width = np.sqrt(np.maximum(0, 1 - cosine * cosine) + 1e-9) * (a * s + b * r) + r * s
    # Room for the rounding of the floating-point numbers above.
    width += 1 + 1e-9 * (a + r) * (b + s)
    middle = a * b * cosine
    return middle - width, middle + width


class Best:
    """The ``most`` best rows found so far for each of some questions: highest score, then smallest id."""

    def __init__(self, questions: int, most: int):
        self.most, self.found = most, np.zeros((3, 0), np.int64)
        self.least = np.full(questions, np.iinfo(np.int64).min)

    def add(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate((self.found, np.stack((question, score, ids))), axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.found = rows[:, place < self.most]
        full = rows[:, place == self.most - 1]
        self.least[full[0]] = full[1]


def _read(batch: pa.RecordBatch) -> Coded:
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, -1)

    signs = joined("signs", np.uint64)
    return Coded(*(batch.column(name).to_numpy() for name in ("id", "label")), joined("whole", np.int64),
                 signs.reshape(len(signs), LEVELS, -1), *(batch.column(name).to_numpy() for name in ("scale", "along", "rest")))


def encoded(vectors: DataFrame, id_column: str, vector_column: str, label: F.Column) -> DataFrame:
    """The rows that take part, with their codes."""
    vector = F.col(vector_column).cast("array<double>")
    sound = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), vector.alias("vector")).where(
        sound & F.col("id").isNotNull() & F.col("label").isNotNull())
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("vector")
            lengths = np.diff(column.offsets.to_numpy())
            whole = np.zeros((batch.num_rows, size), np.int64)
            whole[np.arange(size) < lengths[:, None]] = np.floor(256 * column.flatten().to_numpy()).astype(np.int64)
            done = encode(batch.column("id").to_numpy(), batch.column("label").to_numpy(), whole, LEVELS)
            yield pa.record_batch({
                "id": done.id, "label": done.label,
                **{name: pa.array([row.tobytes() for row in getattr(done, name)], pa.binary()) for name in ("whole", "signs")},
                "scale": done.scale, "along": done.along, "rest": done.rest})

    return written(rows.mapInArrow(code, _CODED), "vector-codes")


def _searched(rows: DataFrame, anchors: Coded, same_label: bool, least: np.ndarray, greatest: np.ndarray, most: int) -> DataFrame:
    """The ``most`` best rows of the anchor's own label, or of all others, for each range of scores.

    ``least`` and ``greatest`` hold a range for each anchor (down) and question (across); the
    answers are numbered row by row.
    """
    block = rows.sparkSession.sparkContext.broadcast((tuple(anchors), least, greatest))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, least, greatest = Coded(*block.value[0]), *block.value[1:]
        questions = least.shape[1]
        best = Best(least.size, most)
        for batch in batches:
            for at, first in product(range(0, batch.num_rows, _ROWS), range(0, len(known.id), _ANCHORS)):
                if not first:
                    part = _read(batch.slice(at, _ROWS))
                some = known.at(slice(first, first + _ANCHORS))
                low, high = intervals(some, part)
                asked = ((some.label[:, None] == part.label) == same_label) & (some.id[:, None] != part.id)
                for kind in range(questions):
                    bottom, top = (ends[first:first + _ANCHORS, kind, None] for ends in (least, greatest))
                    question = (first + np.arange(len(some.id))) * questions + kind
                    # The lower bounds of pairs that answer for certain show how good the best ones are at least.
                    sure = np.where(asked & (low >= bottom) & (high <= top), low, -np.inf)
                    enough = np.partition(sure, -most, axis=1)[:, -most] if sure.shape[1] >= most else np.full(len(sure), -np.inf)
                    enough = np.maximum(enough, best.least[question])[:, None]
                    i, j = np.nonzero(asked & (low <= top) & (high >= bottom) & (high >= enough))
                    for cut in range(0, len(i), _PAIRS):
                        a, b = i[cut:cut + _PAIRS], j[cut:cut + _PAIRS]
                        score = np.einsum("ij,ij->i", some.whole[a], part.whole[b])
                        right = (score >= bottom[a, 0]) & (score <= top[a, 0])
                        best.add(question[a[right]], score[right], part.id[b[right]])
        yield pa.record_batch(dict(zip(("question", "score", "id"), best.found)))

    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(search, "question long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def hard_negatives(vectors: DataFrame, anchor: F.Column, label: F.Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), block: int = 4096) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the ``negatives`` nearest
    rows of other labels whose scores lie within ``percent`` of that positive's score.

    ``anchor`` is a condition on column ``id``. About ``block`` anchors at a time are compared with all rows.
    """
    spark = vectors.sparkSession
    rows = encoded(vectors, id_column, vector_column, label)
    anchors = rows.where(anchor)
    blocks = -(-anchors.count() // block)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for n in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toArrow().combine_chunks().to_batches()
        if held:
            some = _read(held[0])
            some = encode(some.id, some.label, some.whole, ANCHOR_LEVELS)
            anything = np.full((len(some.id), 1), _WHOLE.min), np.full((len(some.id), 1), _WHOLE.max)
            near = _searched(rows, some, True, *anything, positives).toArrow()
            at, score = (near["question"].to_numpy(), near["rank"].to_numpy() - 1), near["score"].to_numpy()
            # No score lies in the range of a positive that an anchor doesn't have.
            least, greatest = (np.full((len(some.id), positives), end) for end in (_WHOLE.max, _WHOLE.min))
            least[at], greatest[at] = -(-percent[0] * score // 100), percent[1] * score // 100
            pairs = spark.createDataFrame(pa.table({
                "question": at[0] * positives + at[1], "anchor_id": some.id[at[0]], "positive_id": near["id"], "positive_score": score}))
            answers = _searched(rows, some, False, least, greatest, negatives)
            found = found.unionByName(answers.join(F.broadcast(pairs), "question").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return found
