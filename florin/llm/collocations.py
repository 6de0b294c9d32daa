"""Phrases whose words occur together more often than apart, mined shard by shard (SON).

A phrase that occurs ``support`` times in all occurs at least ``support / shards`` times in
one of the shards. So every shard is first mined completely at that lowered support, the
locally frequent phrases of all shards are united as candidates, and a further pass counts
every candidate over all texts. The number of shards is fixed, whatever the size of the
input, as more of them would lower the local support to one; a shard is mined by many
tasks, which count their own texts first. Words and pairs are mined before longer phrases,
which can only be frequent where all their pairs are.

Candidates travel as marks in a table of fixed size, so what is broadcast never grows.
Where two phrases share a mark, one more phrase is counted than needed; counts themselves
are made from the phrases' texts and are exact.

A text is cut into pieces at punctuation and line ends, and phrases never leave a piece.
A-Z count as a-z. Each language has its own counts; a null language is ``und``, a null text
is empty, repeated rows are texts of their own, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florin.llm.marks import marked, marks_of
from florin.llm.storage import written
from florin.llm.words import Words, mixed, slices, split_words, word_hashes

BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
_GRAMS_AT_ONCE, _ROWS_AT_ONCE = 1 << 21, 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNUSED = np.uint64((1 << 32) - 1)


class Phrases:
    """All runs of one to four words of some texts, each run by its first word's place."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = split_words(batch.column("text"), b" \t" + BREAKS)
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        text = words.text_of()
        # Grows by one at each break and each new text, so equal numbers mean the same piece.
        self._piece = np.cumsum(is_break[words.data])[words.begins] + text if len(text) else text
        languages = np.array([xxhash.xxh64_intdigest(lang) for lang in batch.column("lang").to_pylist()], np.uint64)
        self._keys = [mixed(word_hashes(words) ^ languages[text])]
        for size in range(2, LONGEST + 1):
            shorter = self._keys[-1]
            self._keys.append(mixed(shorter[:-1] * _STEP + self._keys[0][size - 1:]) if len(shorter) else shorter)

    def keys(self, size: int) -> np.ndarray:
        """A 64-bit key for the run of ``size`` words from each word, equal for equal phrases of a language."""
        return self._keys[size - 1]

    def whole(self, size: int) -> np.ndarray:
        """Whether the run of ``size`` words from each word lies in one piece."""
        return self._piece[:len(self.keys(size))] == self._piece[size - 1:] if len(self.keys(size)) else np.zeros(0, bool)


def _candidates(texts: DataFrame, sizes: tuple[int, ...], support: int, shards: int, pairs=None) -> np.ndarray:
    """Marks of all phrases of the given sizes that reach their share of the support in any shard.

    If ``pairs`` are given, only phrases all of whose pairs are marked there are looked at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = np.uint64(TaskContext.get().partitionId() % shards), []

        def counted() -> Iterator[pa.RecordBatch]:
            # Marks are made of the first 27 bits, so 32 tell phrases apart well enough, and shuffle in less room
            # than all 64. The low bits make room for the shard.
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            found = (found & ~_UNUSED | shard).view(np.int64)
            for at in range(0, len(found), _ROWS_AT_ONCE):
                yield pa.record_batch({"key": found[at:at + _ROWS_AT_ONCE], "times": times[at:at + _ROWS_AT_ONCE].astype(np.int64)})

        for piece in slices(batches, "text"):
            phrases = Phrases(piece)
            for size in sizes:
                kept = phrases.whole(size)
                if pairs is not None:
                    known = marked(pairs.value, phrases.keys(2))
                    for at in range(size - 1):
                        kept &= known[at:at + len(kept)]
                held.append(phrases.keys(size)[kept])
            if sum(map(len, held)) >= _GRAMS_AT_ONCE:
                yield from counted()
        yield from counted()

    local = -(-support // shards)
    found = texts.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= local)
    return marks_of(found)


def _texts_of(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The words from each of the ``first`` ones on, joined by single spaces."""
    at = first[:, None] + np.arange(size)
    lengths = (words.ends - words.begins)[at]
    starts = np.concatenate(([0], np.cumsum(lengths.ravel() + 1)))
    out = np.full(starts[-1], 32, np.uint8)
    place = np.arange(lengths.sum()) + np.repeat(np.arange(lengths.size), lengths.ravel())
    source = np.arange(lengths.sum()) + np.repeat(words.begins[at].ravel() - (starts[:-1] - np.arange(lengths.size)), lengths.ravel())
    out[place] = words.data[source]
    # The space after a phrase belongs to no one: it is cut off by moving all bytes behind it.
    keep = np.ones(len(out), bool)
    keep[starts[size::size] - 1] = False
    bounds = starts[::size] - np.arange(len(first) + 1)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[keep])).cast(pa.string())


def _count_marked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each marked phrase occurs, in small slices of the texts, as a slice needs many times its size."""
    for part in slices(batches, "text"):
        phrases, langs = Phrases(part), part.column("lang")
        text = phrases.words.text_of()
        yield pa.record_batch({"lang": langs, "phrase": pa.array([""] * len(langs)), "words": pa.array([0] * len(langs), pa.int32()),
                               "times": pa.array(phrases.words.counts(), pa.int64())})
        for size in range(1, LONGEST + 1):
            at = np.flatnonzero(phrases.whole(size) & marked(marks, phrases.keys(size)))
            _, first, times = np.unique(phrases.keys(size)[at], return_index=True, return_counts=True)
            first = at[first]
            yield pa.record_batch({"lang": langs.take(pa.array(text[first])), "phrase": _texts_of(phrases.words, first, size),
                                   "words": pa.array(np.full(len(first), size, np.int32)), "times": pa.array(times, pa.int64())})


def phrase_counts(texts: DataFrame, support: int = 30, shards: int = 2) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``times`` of every phrase of one to four words that
    occurs ``support`` times; ``words`` 0 holds the number of all words of a language."""
    context = texts.sparkSession.sparkContext
    short = _candidates(texts, (1, 2), support, shards)
    marks = context.broadcast(short | _candidates(texts, (3, 4), support, shards, context.broadcast(short)))

    counted = texts.mapInArrow(lambda batches: _count_marked(batches, marks.value), "lang string, phrase string, words int, times long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(
        (F.col("times") >= support) | (F.col("words") == 0))


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("_words", first, count), " ")


def _wide(number: Column) -> Column:
    """Room for products beyond 64 bits."""
    return number.cast("decimal(28,0)")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000, shards: int = 2,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each language, by ``rank``.

    A phrase is scored where it falls apart most easily: at the cut with the lowest
    floor(2000000 a / (l + r)), for ``a`` phrases, ``l`` first parts and ``r`` rests. A phrase
    that mostly (4 times in 5) occurs inside a longer one of the same kind is left out.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = written(phrase_counts(texts, support, shards), "phrase-counts")
    known = counts.where("words > 0").select("lang", "phrase", "times")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), F.split("phrase", " ").alias("_words"))

    cuts = candidates.select("lang", "phrase", "words", "a", "_words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    parted = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(28,0)) * 2000000 div (cast(l as decimal(28,0)) + r)")))
    scored = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))

    # Places and lengths of all shorter phrases inside one of three or four words.
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> struct(i, n))))")
    covered = (candidates.where("words > 2").select("lang", "a", "_words", F.explode(inner).alias("_in"))
               .select("lang", _part(F.col("_in.i"), F.col("_in.n")).alias("phrase"), F.col("a").alias("_longer"))
               .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    left = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * _wide(F.col("_longer")) < 80 * _wide(F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    # Phrases beyond the limit in a part of their language are beyond it in the whole, so no task ranks them all.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    first = left.withColumn("_rank", F.row_number().over(parts)).where(F.col("_rank") <= most)
    best = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
