"""Katz backoff language model over word pairs, trained and applied at the scale of a corpus.

The chance of a word after another one, r times seen in training, is its discounted count
over the first word's count plus one; small counts are discounted by Good-Turing's
estimate. What is left over goes to pairs never seen, in proportion to the words' own
(smoothed) chances, with a weight that makes all chances after a word sum to one exactly.

Neither the model nor the tokens ever meet in one place. Tokens are dealt by word, in packed
arrays (common words as short numbers), with the word before them and their document, so that one task counts all pairs
that end in its words (pairs with the most frequent words are dealt by pair). The counts
are stored in tables by kind; the weights of first words, and the documents' sums, are
then gathered by further exchanges of packed arrays.

Null and empty texts have one token, their end. Documents that are not for training are
scored like the others. Repeated rows count as often as they occur. If nothing is for
training, every token has the chance of an unknown one, 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from florin.llm.storage import written
from florin.llm.words import mixed, slices, split_words, word_hashes

START, END = np.uint64(1), np.uint64(2)
SMOOTHING = 0.1
#: Counts up to this one are discounted.
SMALL = 5
#: A word with this share of the tokens of a slice may be frequent; at most 1 / FREQUENT words are.
FREQUENT = 0.001
#: Words with this share of the tokens of a slice may get a number of two bytes; OTHER stands for all the rest.
COMMON, OTHER = 0.00001, (1 << 16) - 1
#: Sums of logarithms are sent in such steps.
LOG_STEP = 2.0 ** -24
SLICE_BYTES, BUCKET_TOKENS = 1 << 21, 1_000_000
#: So many buckets meet in one task, which sorts their rows in memory.
BUCKETS_IN_TASK = 3


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token (an end closes each text), the one before it, and its text."""
    words = split_words(texts)
    after = np.cumsum(words.counts() + 1)
    ends = np.zeros(int(after[-1]), bool)
    ends[after - 1] = True
    token = np.full(len(ends), END)
    token[~ends] = word_hashes(words)
    before = np.concatenate(([START], token[:-1]))
    before[after[:-1]] = START
    return token, before, np.repeat(np.arange(len(after)), words.counts() + 1)


def _looked_up(known: np.ndarray, values: np.ndarray, keys: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    if not len(known):
        return np.broadcast_to(np.asarray(other, float), keys.shape)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], other)


def _numbered(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The place of each word among the common ones, or OTHER."""
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, at, OTHER).astype(np.uint16)


def _packed(hashes: np.ndarray, numbers: np.ndarray) -> bytes:
    """The numbers of all words, then the hashes of those without one."""
    return numbers.tobytes() + hashes[numbers == OTHER].tobytes()


def _unpacked(data: bytes, n: int, common: np.ndarray) -> np.ndarray:
    """The hashes of ``n`` packed words."""
    numbers = np.frombuffer(data, np.uint16, n)
    other = numbers == OTHER
    hashes = common[np.where(other, 0, numbers)]
    hashes[other] = np.frombuffer(data, np.uint64, offset=2 * n)
    return hashes


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on, as the highest are mostly zero."""
    return values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _rounded(logs: np.ndarray) -> np.ndarray:
    """Multiples of LOG_STEP; the lowest bit is the sign."""
    steps = np.round(logs / LOG_STEP).astype(np.int64)
    return 2 * np.abs(steps) + (steps < 0)


def _from_rounded(steps: np.ndarray) -> np.ndarray:
    return (steps >> 1) * np.where(steps & 1, -LOG_STEP, LOG_STEP)


def _frequent_words(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Common words; the most frequent training words and their exact counts; the numbers of training tokens and texts."""
    def counted(only: np.ndarray | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", SLICE_BYTES):
                token, before, _ = _tokens(part.column("text"))
                words, n = np.unique(token, return_counts=True)
                chosen = n >= COMMON * len(token) if only is None else np.isin(words, only)
                yield pa.record_batch({"word": np.concatenate([words[chosen], np.array([0, START], np.uint64)]).view(np.int64),
                                       "n": np.concatenate([n[chosen], [len(token), (before == START).sum()]])})

        return written(rows.where("train").select("text").mapInArrow(count, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")

    # a word with twice this share of all tokens has at least this one in slices where it is frequent
    likely = counted(None)
    total = {r["word"]: r["n"] for r in likely.where("word IN (0, 1)").collect()}
    tokens, texts = total.get(0, 0), total.get(1, 0)
    words = likely.where("word NOT IN (0, 1)").orderBy(F.desc("n"), "word").limit(OTHER - 2).collect()
    common = np.union1d(np.array([r["word"] for r in words], np.int64).view(np.uint64), [START, END])
    only = np.sort(np.array([r["word"] for r in words if r["n"] >= FREQUENT * tokens], np.int64).view(np.uint64))
    exact = {r["word"]: r["n"] for r in counted(only).where("word NOT IN (0, 1)").collect()}
    return common, only, np.array([exact[w] for w in only.view(np.int64).tolist()], float), tokens, texts


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[dict]]]:
    """Rows with equal keys, which follow each other."""
    rows = ({k: batch.column(k)[n].as_py() for k in batch.schema.names} for batch in batches for n in range(batch.num_rows))
    for value, same in groupby(rows, lambda row: row[key]):
        yield value, list(same)


def _gathered(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Equal numbers of buckets in all tasks; hashes would bring many of them together in some."""
    task = F.floor(F.greatest("bucket", -1 - F.col("bucket")) / BUCKETS_IN_TASK).cast("int")
    return df.repartitionById(-(-buckets // BUCKETS_IN_TASK), task).sortWithinPartitions("bucket")


_TYPES = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32()}
_DEALT = "bucket int, part string, a binary, b binary, c binary"
_FOUND = "part string, a binary, b binary, c binary, kind string"
_BY_CONTEXT = "bucket int, a binary, b binary, c binary, kind string"


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows whose arrays are packed to bytes."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array([v.tobytes() if isinstance(v, np.ndarray) else v for v in column], _TYPES[kind])
                                       for column, kind in zip(columns, kinds)], list(names))


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for n in np.flatnonzero(np.diff(bounds)):
        yield int(n), order[bounds[n]:bounds[n + 1]]


def _deal_tokens(batches: Iterator[pa.RecordBatch], buckets: int, common: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents, words before and words, packed by bucket; a negative bucket carries the documents' ids."""
    task = TaskContext.get().partitionId()
    for number, part in enumerate(slices(batches, "text", SLICE_BYTES)):
        name = f"{task}-{number}"
        token, before, doc = _tokens(part.column("text"))
        order = np.lexsort((before, token))  # equal words side by side take little room when compressed
        token, before, doc = token[order], before[order], doc[order]
        docs = (2 * doc + part.column("train").to_numpy(zero_copy_only=False)[doc]).astype(np.uint32)
        keys = np.where(np.isin(token, frequent), mixed(token ^ before * np.uint64(31)), token)
        numbers = _numbered(before, common), _numbered(token, common)
        rows = [(n, name, _planes(docs[own]), _packed(before[own], numbers[0][own]), _packed(token[own], numbers[1][own]))
                for n, own in _dealt(keys, buckets)]
        ids = pa.BufferOutputStream()
        with pa.ipc.new_stream(ids, part.select(["id"]).schema) as stream:
            stream.write_batch(part.select(["id"]))
        rows.append((-1 - (task + number) % buckets, name, ids.getvalue().to_pybytes(), np.bincount(doc, minlength=part.num_rows), b""))
        yield _batch(_DEALT, rows)


def _count_pairs(batches: Iterator[pa.RecordBatch], common: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Tables by kind: ``ids``, ``sums`` of documents, ``pairs`` of the model, ``unseen`` pairs and ``totals``."""
    for bucket, rows in _groups(batches, "bucket"):
        if bucket < 0:
            yield _batch(_FOUND, [(r["part"], r["a"], r["b"], b"", "ids") for r in rows])
            continue
        parts = [r["part"] for r in rows]
        docs = [_from_planes(r["a"], np.uint32) for r in rows]
        bounds = np.concatenate(([0], np.cumsum([int(d.max() >> 1) + 1 for d in docs])))
        before, token = (np.concatenate([_unpacked(r[k], len(d), common) for r, d in zip(rows, docs)]) for k in "bc")
        order = np.lexsort((before, token)).astype(np.uint32)
        before, token = before[order], token[order]
        doc = np.concatenate([(d >> 1) + np.uint32(begin) for d, begin in zip(docs, bounds)])[order].astype(np.int32)
        train = (np.concatenate(docs) & 1)[order].astype(np.uint8)
        del rows, docs, order
        new_word = np.concatenate(([True], token[1:] != token[:-1]))
        new_pair = new_word | np.concatenate(([True], before[1:] != before[:-1]))
        word, pair, token = np.cumsum(new_word, dtype=np.int32) - 1, np.cumsum(new_pair, dtype=np.int32) - 1, token[new_word]
        here, seen = np.bincount(word, train), np.bincount(pair, train)
        count = _looked_up(frequent, counts, token, here)
        # what a word or pair adds to the sums of its documents
        own, as_context = np.log10(count + SMOOTHING), np.where(token == END, 0, -np.log10(count + 1))
        large, kind = np.log10(np.maximum(seen, SMALL)) * (seen > SMALL), np.minimum(seen, SMALL + 1).astype(np.uint8)
        unseen = kind[pair] == 0
        present = np.flatnonzero(np.bincount(doc, minlength=bounds[-1]))
        base = np.bincount(doc, own[word], bounds[-1])[present]
        final = (np.bincount(doc, as_context[word], bounds[-1]) + np.bincount(doc, large[pair], bounds[-1])
                 + np.bincount(doc[unseen], own[word[unseen]], bounds[-1]))[present]
        numbers = [np.bincount(doc[(count > 0)[word]], minlength=bounds[-1])[present]]
        numbers += [np.bincount(doc[kind[pair] == r], minlength=bounds[-1])[present] for r in (*range(1, SMALL + 1), 0)]
        numbers, logs, ends = np.stack(numbers).astype(np.uint32), _rounded(np.stack([base, final])), np.searchsorted(present, bounds)
        out = [(part, (present[a:b] - begin).astype(np.uint32), _planes(numbers[:, a:b].copy()), _planes(logs[:, a:b].copy()), "sums")
               for part, begin, a, b in zip(parts, bounds, ends, ends[1:])]
        at = np.flatnonzero(new_pair)[seen > 0]
        small = kind[seen > 0]
        out.append((str(bucket), _packed(before[at], _numbered(before[at], common)), small, count[word[at]].astype(np.float32), "pairs"))
        new = np.flatnonzero(unseen)
        new = new[np.argsort(doc[new], kind="stable")]
        ends = np.searchsorted(doc[new], bounds)
        out += [(part, (doc[new[a:b]] - begin).astype(np.uint32), before[new[a:b]], b"", "unseen")
                for part, begin, a, b in zip(parts, bounds, ends, ends[1:]) if b > a]
        different = int(((here > 0) & ~np.isin(token, frequent)).sum())
        exact = np.bincount(np.minimum(seen[seen > 0], SMALL + 2).astype(np.int64), minlength=SMALL + 2)[1:SMALL + 2]
        out.append(("", np.append(exact, different), b"", b"", "totals"))
        yield _batch(_FOUND, out)


def discounts(numbers: np.ndarray) -> np.ndarray:
    """Good-Turing's share of a count r = 1, 2, ... that is kept, from how many pairs have each count.

    A straight line through the logarithms smooths these numbers, as groups of copied texts
    can make a count more frequent than the one below it. Where there are too few pairs for a
    line, or it does not fall as 1 / r at least, half a count is taken off instead.
    """
    r, n = np.arange(1, SMALL + 1), np.asarray(numbers, float)
    there = np.flatnonzero(n)
    slope = np.polyfit(np.log(there + 1), np.log(n[there]), 1)[0] if len(there) > 1 else 0.0
    if slope > -1.001:
        return (r - 0.5) / r
    rest = (SMALL + 1) ** (slope + 1)
    return ((1 + 1 / r) ** (slope + 1) - rest) / (1 - rest)


def _deal_contexts(batches: Iterator[pa.RecordBatch], buckets: int, common: np.ndarray, kept: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What each first word leaves over, and what its seen followers take, summed; and the unseen pairs."""
    freed = np.concatenate(([0], np.arange(1, SMALL + 1) * (1 - kept), [0]))
    for batch in batches:
        unseen = []
        for r in batch.to_pylist():
            if r["kind"] == "unseen":
                unseen.append(r)
                continue
            before, at = np.unique(_unpacked(r["a"], len(r["b"]), common), return_inverse=True)
            left = np.bincount(at, freed[np.frombuffer(r["b"], np.uint8)]).astype(np.float32)
            taken = np.bincount(at, np.frombuffer(r["c"], np.float32).astype(float) + SMOOTHING)
            yield _batch(_BY_CONTEXT, [(n, before[own], left[own], taken[own], "pairs") for n, own in _dealt(before, buckets)])
        if unseen:
            # the pairs of many slices share a row, or there would soon be a row for each pair
            docs = [np.frombuffer(r["a"], np.uint32) for r in unseen]
            names = np.array([r["part"].split("-") for r in unseen]).astype(np.uint32)
            part, doc = np.repeat(names, [len(d) for d in docs], axis=0), np.concatenate(docs)
            before = np.concatenate([np.frombuffer(r["b"], np.uint64) for r in unseen])
            yield _batch(_BY_CONTEXT, [(n, _planes(np.column_stack([part[own], doc[own]])), before[own], b"", "unseen")
                                       for n, own in _dealt(before, buckets)])


def _weigh_contexts(batches: Iterator[pa.RecordBatch], total: float) -> Iterator[pa.RecordBatch]:
    """For each document, the summed logarithms of the backoff weights of its unseen pairs."""
    for _, rows in _groups(batches, "bucket"):
        pairs = [r for r in rows if r["kind"] == "pairs"]
        empty = [{"a": b"", "b": b"", "c": b""}]
        known, at = np.unique(np.concatenate([np.frombuffer(r["a"], np.uint64) for r in pairs or empty]), return_inverse=True)
        left = np.bincount(at, np.concatenate([np.frombuffer(r["b"], np.float32) for r in pairs or empty]))
        taken = np.bincount(at, np.concatenate([np.frombuffer(r["c"], float) for r in pairs or empty]))
        weight = np.log10((1 + left) / (1 - taken / total))
        unseen = [r for r in rows if r["kind"] == "unseen"]
        if not unseen:
            continue
        places = np.concatenate([_from_planes(r["a"], np.uint32).reshape(-1, 3) for r in unseen])
        sums = _looked_up(known, weight, np.concatenate([np.frombuffer(r["b"], np.uint64) for r in unseen]), 0.0)
        order = np.lexsort(places.T[::-1])
        places, sums = places[order], sums[order]
        new_doc = np.flatnonzero(np.concatenate(([True], (places[1:] != places[:-1]).any(axis=1))))
        places, sums = places[new_doc], np.add.reduceat(sums, new_doc)
        new_part = np.flatnonzero(np.concatenate(([True], (places[1:, :2] != places[:-1, :2]).any(axis=1))))
        yield _batch(_FOUND, [(f"{places[a, 0]}-{places[a, 1]}", places[a:b, 2].copy(), _planes(_rounded(sums[a:b])), b"", "weights")
                              for a, b in zip(new_part, [*new_part[1:], len(places)])])


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model of those for which ``train`` holds.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words by themselves) and ``score``; both are base-10 logarithms.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    common, frequent, counts, tokens, texts = _frequent_words(rows)
    characters = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    buckets = int(characters // (6 * BUCKET_TOKENS)) + 1
    dealt = rows.mapInArrow(lambda batches: _deal_tokens(batches, buckets, common, frequent), _DEALT)
    found = written(_by_bucket(dealt, buckets).mapInArrow(lambda batches: _count_pairs(batches, common, frequent, counts), _FOUND),
                    "word-pairs", partition_by=("kind",), compression="zstd")
    totals = np.zeros(SMALL + 2)
    for r in found.where("kind = 'totals'").select("a").toLocalIterator():
        totals += np.frombuffer(r["a"], np.int64)
    different = totals[-1] + len(frequent)
    total = tokens + SMOOTHING * (different + 1)
    kept = discounts(totals[:-1])

    by_context = found.where("kind IN ('pairs', 'unseen')").mapInArrow(lambda batches: _deal_contexts(batches, buckets, common, kept), _BY_CONTEXT)
    weights = written(_by_bucket(by_context, buckets).mapInArrow(lambda batches: _weigh_contexts(batches, total), _FOUND), "word-weights")
    parts = found.where("kind IN ('ids', 'sums')").unionByName(weights)
    id_field = StructField(id_column, docs.schema[id_column].dataType)
    id_type = to_arrow_type(id_field.dataType)
    small = np.log10(kept * np.arange(1, SMALL + 1))
    longs, doubles = ("n_tokens", "n_known", "train_tokens"), ("base_score", "score")
    schema = StructType([id_field, *(StructField(n, LongType()) for n in longs), *(StructField(n, DoubleType()) for n in doubles)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, same in _groups(batches, "part"):
            own = next(r for r in same if r["kind"] == "ids")
            ids, n_tokens = pa.ipc.open_stream(own["a"]).read_all().column("id").combine_chunks(), np.frombuffer(own["b"], np.int64)
            numbers, logs, weight = np.zeros((SMALL + 2, len(ids))), np.zeros((2, len(ids))), np.zeros(len(ids))
            for r in same:
                if r["kind"] == "ids":
                    continue
                at = np.frombuffer(r["a"], np.uint32)
                if r["kind"] == "sums":
                    numbers[:, at] += _from_planes(r["b"], np.uint32).reshape(-1, len(at))
                    logs[:, at] += _from_rounded(_from_planes(r["c"], np.int64)).reshape(-1, len(at))
                else:
                    weight[at] += _from_rounded(_from_planes(r["b"], np.int64))
            known, of_small, unseen = numbers[0], numbers[1:-1], numbers[-1]
            base, final = logs
            score = final + small @ of_small + weight - unseen * np.log10(total) - np.log10(texts + 1)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(id_type), pa.array(n_tokens), pa.array(known.astype(np.int64)), pa.array(np.full(len(ids), tokens)),
                 pa.array(base - n_tokens * np.log10(total)), pa.array(score)], schema.names)

    return _gathered(parts, "part").mapInArrow(finish, schema)
