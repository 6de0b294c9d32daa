"""Mined phrases against plain counting; all texts are made up."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from florin.llm.collocations import _count_marked, collocations
from florin.llm.marks import MARKS, marks_of


def expected(rows, support, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= support and len(key[1]) > 1}
    out = []
    for lang in totals:
        ranked = []
        for (own, phrase), a in found.items():
            inside = any(o == lang and len(longer) > len(phrase) and 100 * b >= 80 * a and
                         any(longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for (o, longer), b in found.items())
            if own != lang or inside:
                continue
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("support, most, shards", [(5, 1000, 4), (9, 12, 2), (3, 1000, 7)])
def test_same_as_plain_counting(spark, support, most, shards):
    rng = random.Random(support)
    words = ["Red", "rose", "é", "tulip", "bulb", "x y", "of", "the", "42"]
    rows = [(rng.choice(["nl", "en", None, "und"]),
             "".join(rng.choice(words[:rng.randint(2, 9)]) + rng.choice([" ", "  ", "\t", " ", " ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))))
            for _ in range(300)]
    rows += [("nl", None), ("nl", ""), (None, " ., "), ("de", "a"), ("nl", "the red rose bulb " * 500)]
    docs = spark.createDataFrame([(lang, text, "clash") for lang, text in rows], "lang string, text string, phrase string").repartition(9)
    got = sorted(tuple(r) for r in collocations(docs, support, most, shards).collect())
    assert got == expected(rows, support, most)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counting_sends_short_keys(spark, monkeypatch):
    sent = []
    monkeypatch.setattr("florin.llm.collocations.marks_of", lambda keys: sent.append(keys.selectExpr("count(*)", "bit_or(key & 4294967040)").first()) or marks_of(keys))
    docs = spark.createDataFrame([("nl", "de rode roos en de rode tulp en de rode roos")] * 9, "lang string, text string")
    assert collocations(docs, support=9).count() > 0
    assert len(sent) == 2 and all(n > 0 and middle == 0 for n, middle in sent)


def test_counting_needs_little_memory():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(500)) for _ in range(1500)]
    batch = pa.record_batch({"lang": ["nl"] * len(texts), "text": texts})
    marks = np.full(MARKS // 64, (1 << 64) - 1, np.uint64)
    tracemalloc.start()
    words = sum(sum(n for size, n in zip(b["words"].to_pylist(), b["times"].to_pylist()) if size == 0) for b in _count_marked([batch], marks))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 750_000 and peak < 100e6, peak
