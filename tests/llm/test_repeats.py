"""Removed repeats against a plain search for every 400-byte string; all texts are made up."""

import random
from collections import Counter

import pytest

from florin.llm.repeats import WINDOW, remove_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + WINDOW] for t in data for i in range(len(t) - WINDOW + 1))
    out = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - WINDOW + 1):
            if seen[text[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def letters(rng, n, alphabet="abcdefghij é\n"):
    return "".join(rng.choice(alphabet) for _ in range(n))


@pytest.mark.parametrize("seed, batches", [(1, 4), (2, 1), (3, 3)])
def test_same_as_plain_search(spark, seed, batches):
    rng = random.Random(seed)
    passages = [letters(rng, n) for n in (380, 399, 400, 401, 450, 700, 1500)]
    texts = [letters(rng, rng.randint(0, 900)) + rng.choice(passages) + letters(rng, rng.randint(0, 500)) for _ in range(60)]
    texts += [rng.choice(passages)[rng.randint(0, 60):] + rng.choice(passages) for _ in range(20)]
    texts += [None, "", "é", "a" * 399, "a" * 401, "ab" * 300, texts[0], texts[0], letters(rng, 3000) * 2, "x" * 700 + "y"]
    near = list(passages[-1])
    near[800] = "#"
    texts += ["".join(near), passages[2]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, digest string").repartition(7)
    rows = {r.id: r for r in remove_repeats(docs, batches=batches).collect()}
    got = [(rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) for i in range(len(texts))]
    assert got == expected(texts)
    assert rows[0].text == texts[0] and rows[0].digest == "clash"


def test_texts_longer_than_a_block(spark):
    rng = random.Random(5)
    passage = letters(rng, 2000)
    texts = [letters(rng, 524000) + passage + letters(rng, 600000), letters(rng, 700) + passage, letters(rng, 5000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: (r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    size = len(passage.encode())
    assert got == {0: (size, 1), 1: (size, 1), 2: (0, 0)}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id int, text string")
    assert remove_repeats(empty).columns == ["id", "text", "n_bytes", "n_removed", "n_spans", "kept"]
    assert remove_repeats(empty).count() == 0
