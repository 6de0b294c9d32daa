from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from florin.llm import backoff


def by_hand(texts, train):
    tokens = [["<", *(t or "").encode().lower().split(), ">"] for t in texts]
    words, pairs = Counter(), Counter()
    for own, use in zip(tokens, train):
        if use:
            words.update(own[1:])
            pairs.update(zip(own, own[1:]))
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    kept = backoff.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, 7)]))
    after, followers = Counter(), {}
    for (a, b), n in pairs.items():
        after[a] += n
        followers.setdefault(a, {})[b] = n * (kept[n - 1] if n <= 5 else 1)

    def chance(a, b):
        seen, own = followers.get(a, {}), (words[b] + 0.1) / total
        if b in seen:
            return seen[b] / (after[a] + 1)
        left = 1 - sum(seen.values()) / (after[a] + 1)
        return own * left / (1 - sum((words[x] + 0.1) / total for x in seen))

    for a in list(followers)[:20] + ["never"]:
        assert isclose(sum(chance(a, b) for b in [*words, "unknown"]), 1)
    return [(len(own) - 1, sum(words[b] > 0 for b in own[1:]), sum(words.values()), sum(log10((words[b] + 0.1) / total) for b in own[1:]),
             sum(log10(chance(a, b)) for a, b in zip(own, own[1:]))) for own in tokens]


@pytest.mark.parametrize("buckets_of", [2_000_000, 2_000])
def test_scores_equal_a_plain_model(spark, sf0001, monkeypatch, buckets_of):
    monkeypatch.setattr(backoff, "BUCKET_TOKENS", buckets_of)
    texts = [None, "", "the the the", "never-seen words"]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if (r.text or "").isascii()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS train", "1 AS score").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in backoff.score_texts(df, F.col("doc_id") % 5 != 3).collect()}
    expected = by_hand(texts, [i % 5 != 3 for i in range(len(texts))])
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        assert got[i][:3] == row[:3] and np.allclose(got[i][3:], row[3:], rtol=1e-6), i


def test_discounts_are_good_turings_in_spite_of_copies(spark, sf01, monkeypatch):
    given, own = [], backoff.discounts
    monkeypatch.setattr(backoff, "discounts", lambda numbers: given.append(numbers) or own(numbers))
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    backoff.score_texts(docs, F.lit(True))
    pairs = Counter()
    for row in docs.toLocalIterator():
        tokens = ["<", *(row.text or "").encode().lower().split(), ">"]
        pairs.update(zip(tokens, tokens[1:]))
    times = Counter(pairs.values())
    assert list(given[0]) == [times[r] for r in range(1, 7)]
    r = np.arange(1, 7)
    smooth = np.exp(np.polyval(np.polyfit(np.log(r), np.log(given[0]), 1), np.log(r)))
    rest = 6 * smooth[5] / smooth[0]
    assert np.allclose(own(given[0]), (r[1:] * smooth[1:] / (r[:5] * smooth[:5]) - rest) / (1 - rest))


def test_tasks_share_the_buckets_evenly(spark):
    rows = spark.createDataFrame([(n,) for n in range(-40, 40)], "bucket int")
    found = backoff._by_bucket(rows, 40).groupBy(F.spark_partition_id()).agg(F.countDistinct(F.greatest("bucket", -1 - F.col("bucket")))).collect()
    assert len(found) == 14 and max(n for _, n in found) == backoff.BUCKETS_IN_TASK


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in backoff.score_texts(docs, F.lit(False)).collect()) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert backoff.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_common_words_travel_in_two_bytes():
    common = np.sort(backoff.mixed(np.arange(1, 1000, dtype=np.uint64)))
    for words in (common[::3], np.concatenate([common[5:9], [common[2] + np.uint64(1)], common[:2]]), common[:0]):
        data = backoff._packed(words, backoff._numbered(words, common))
        assert len(data) == 2 * len(words) + 8 * (~np.isin(words, common)).sum()
        assert np.array_equal(backoff._unpacked(data, len(words), common), words)
