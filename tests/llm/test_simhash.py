import random

import numpy as np
import pyarrow as pa
import xxhash

from florin.llm import simhash
from florin.llm.components import connected_components


def by_hand(text, shingle=4):
    words = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()
    runs = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_equal_the_definition(spark, sf0001):
    texts = ["", None, "One", "one  two\tthree\n", "a b c d e A B C D É", " x " * 50]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(40).collect()]
    assert simhash.fingerprints_of(pa.array(texts), 4).tolist() == [by_hand(t) for t in texts]


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            values.add(value)
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.fingerprint: r.root for r in simhash.fingerprint_groups(df, 4).collect()}
    mask = (1 << 64) - 1
    expected = roots(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)
    assert {v: found.get(v, v) for v in signed} == expected


def test_documents_get_the_smallest_id(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(7, text), (3, text), (3, text), (None, text), (9, "other words here"), (5, None), (4, ""), (None, "alone at last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint", "'y' AS root")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (4, 4), (5, 4), (7, 3), (9, 9)]
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone at last"), (3, text), (4, ""), (9, "other words here")]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_pivots_never_discard_a_close_pair():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 64, 50, np.uint64, endpoint=False)
    close = values ^ np.uint64(0b1011) << rng.integers(0, 60, 50).astype(np.uint64)
    apart = simhash.pivot_distances(values).astype(int) - simhash.pivot_distances(close)
    assert np.abs(apart).max() <= 4
