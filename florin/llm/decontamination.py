"""Finding benchmark passages in training texts through a positional inverted index.

``build_index`` stores the postings of every word of every text. The index is cut by
document: a segment holds the complete posting lists of some documents, so a phrase is
looked up in every segment on its own and no list ever leaves its task.
``find_phrases`` takes the shortest (rarest) list of a phrase in a segment, moves it by
the word's place in the phrase, and intersects it with the next rarest, until the
phrase is excluded or found.

Null and empty texts have no words. Repeated rows are documents of their own. Benchmark
items that are null or have no word are found nowhere; equal items are all reported.
Columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from florin.llm.storage import written
from florin.llm.words import NON_ALPHANUMERIC, slices, split_words, word_hashes

#: Text bytes of a segment; a longer document is a segment of its own.
SEGMENT_BYTES = 1 << 20
#: Characters of benchmark text that one pass over the index looks up.
PASS_CHARS = 50_000_000


class Phrases(NamedTuple):
    """Phrases of one length: a row of word hashes each, and the items they come from."""

    terms: np.ndarray
    items: np.ndarray


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the index of all texts; one row per segment.

    ``doc_ids`` and ``doc_words`` list the documents and their numbers of words;
    ``terms`` (sorted word hashes), ``list_ends`` and ``places`` are packed arrays: the
    places of a term, counted over the words of the segment, end at its list end.
    """
    id_type = docs.schema[id_column].dataType
    schema = (f"segment string, doc_ids array<{id_type.simpleString()}>, doc_words array<int>, "
              "terms binary, list_ends binary, places binary")
    arrow_id = to_arrow_type(id_type)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = split_words(part.column("text"), NON_ALPHANUMERIC)
            hashes = word_hashes(words)
            order = np.argsort(hashes, kind="stable").astype(np.uint32)
            ordered = hashes[order]
            last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else order
            yield pa.record_batch({
                "segment": pa.array([f"{task}-{number}"]),
                "doc_ids": pa.array([part.column("id").to_pylist()], pa.list_(arrow_id)),
                "doc_words": pa.array([words.counts().astype(np.int32)], pa.list_(pa.int32())),
                "terms": pa.array([ordered[last].tobytes()], pa.binary()),
                "list_ends": pa.array([(last + 1).astype(np.uint32).tobytes()], pa.binary()),
                "places": pa.array([order.tobytes()], pa.binary()),
            })

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return written(rows.mapInArrow(index, schema), "positional-index", rows_per_file=64)


def phrases_of(items: pa.Table, window: int) -> list[Phrases]:
    """All runs of ``window`` words of each item; an item with fewer words is one phrase."""
    words = split_words(items.column("text"), NON_ALPHANUMERIC)
    hashes, counts = word_hashes(words), words.counts()
    out = []
    for length in np.unique(np.minimum(counts, window)):
        if length:
            own = np.flatnonzero(np.minimum(counts, window) == length)
            begins = [np.arange(words.first[i], words.first[i + 1] - length + 1) for i in own]
            rows = np.concatenate(begins)[:, None] + np.arange(length)
            out.append(Phrases(hashes[rows], np.repeat(own, [len(b) for b in begins])))
    return out


def _near(wanted: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
    """Which wanted places have a posting at most ``slop`` words away."""
    at = np.searchsorted(places, wanted - slop)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slop)


def _matches(segment: dict, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins of all matches in a segment, and the item of each."""
    terms = np.frombuffer(segment["terms"], np.uint64)
    ends = np.frombuffer(segment["list_ends"], np.uint32).astype(np.int64)
    places = np.frombuffer(segment["places"], np.uint32)
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc_ends = np.cumsum(segment["doc_words"])
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    begins = np.concatenate(([0], ends))
    length = phrases.terms.shape[1]
    found, items = [], []
    for row in np.flatnonzero((terms[at] == phrases.terms).all(axis=1)):
        lists = [places[begins[t]:ends[t]].astype(np.int64) for t in at[row]]
        rarest, *others = sorted(range(length), key=lambda k: len(lists[k]))
        start = lists[rarest] - rarest
        doc = np.searchsorted(doc_ends, lists[rarest], "right")
        start = start[(start >= doc_ends[doc] - np.asarray(segment["doc_words"])[doc]) & (start + length <= doc_ends[doc])]
        for k in others:
            if not len(start):
                break
            start = start[_near(start + k, lists[k], slop)]
        found.append(start)
        items.append(np.full(len(start), phrases.items[row]))
    return (np.concatenate(found), np.concatenate(items)) if found else (np.zeros(0, np.int64),) * 2


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                 item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Documents with a match, a row for each pass over the index that found one.

    With ``slop`` 0 a match is the exact phrase; otherwise each word may stand up to
    ``slop`` words from its place beside the rarest one. ``hits`` are the ranges of
    words covered by matches and ``items`` the items found. ``segment`` and ``place``
    name the document's row in the index.
    """
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = [_find(index, items.where(block == n).toArrow(), window, slop) for n in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _find(index: DataFrame, items: pa.Table, window: int, slop: int) -> DataFrame:
    phrases, names = phrases_of(items, window), np.array(items.column("item").to_pylist(), object)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                segment = {k: batch.column(k)[n].as_py() for k in batch.schema.names}
                rows = _documents_hit(segment, phrases, names, slop)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_HITS)

    return index.select("segment", "doc_words", "terms", "list_ends", "places").mapInArrow(
        find, "segment string, place int, hits array<struct<first: int, after: int>>, items array<string>")


_HITS = pa.schema({"segment": pa.string(), "place": pa.int32(), "items": pa.list_(pa.string()),
                   "hits": pa.list_(pa.struct({"first": pa.int32(), "after": pa.int32()}))}.items())
_HITS = pa.schema([_HITS.field(k) for k in ("segment", "place", "hits", "items")])


def _documents_hit(segment: dict, phrases: list[Phrases], names: np.ndarray, slop: int) -> list[dict]:
    doc_ends = np.cumsum(segment["doc_words"])
    change = np.zeros((doc_ends[-1] if len(doc_ends) else 0) + 1, np.int64)
    pairs = set()
    for same_length in phrases:
        begins, items = _matches(segment, same_length, slop)
        np.add.at(change, begins, 1)
        np.add.at(change, begins + same_length.terms.shape[1], -1)
        pairs.update(zip(np.searchsorted(doc_ends, begins, "right").tolist(), items.tolist()))
    if not pairs:
        return []
    covered = np.concatenate(([0], (np.cumsum(change)[:-1] > 0).astype(np.int8), [0]))
    out = {doc: {"segment": segment["segment"], "place": doc, "hits": [], "items": []} for doc, _ in sorted(pairs)}
    for doc, item in pairs:
        out[doc]["items"].append(names[item])
    for doc, row in out.items():
        first, after = doc_ends[doc] - segment["doc_words"][doc], doc_ends[doc]
        own = np.concatenate(([0], covered[first + 1:after + 1], [0]))
        row["hits"] = [{"first": int(a), "after": int(b)} for a, b in
                       zip(np.flatnonzero(np.diff(own) == 1), np.flatnonzero(np.diff(own) == -1))]
    return list(out.values())


def words_covered(ranges: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("after"))
    return F.aggregate(F.array_sort(ranges), start, lambda seen, r: F.struct(
        (seen.n + F.greatest(F.lit(0), r.after - F.greatest(r["first"], seen.after))).alias("n"),
        F.greatest(seen.after, r.after).alias("after")), lambda seen: seen.n)


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  window: int = 10, slop: int = 0) -> DataFrame:
    """Every document with ``n_words``, ``n_hit`` words inside matches, and the ``items`` found in it."""
    index = build_index(docs, id_column, text_column)
    hits = (find_phrases(index, items, window, slop).groupBy("segment", "place")
            .agg(words_covered(F.flatten(F.collect_list("hits"))).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("place", "doc"))
    return rows.join(hits, ["segment", "place"], "left").select(
        F.col("doc.doc_ids").alias(id_column), F.col("doc.doc_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
