import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from florin.llm import packing, tokens
from florin.llm.tokens import read_tokenizer


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name, spark, sf0001):
    rng = random.Random(1)
    letters = "ab 'sS\n\t\r\x85\xa0 　\x1c1٣éß́İΣ.,!ー語😀​<|"
    texts = ["", "a", " <|endoftext|> x", "a<|endoftext|><|startoftext|>\n b"] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    plain = Tokenizer.from_file(path(name))
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    got = [list(memoryview(x).cast("I")) for x in read_tokenizer(path(name)).encode(pa.array(texts))]
    assert got == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_stay_right_when_words_drive_each_other_out(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    monkeypatch.setattr(tokens, "_ROOM", 3000)
    rng, plain = random.Random(2), Tokenizer.from_file(path(name))
    memory = tokens._Memory(open(path(name), encoding="utf-8").read())
    monkeypatch.setattr(tokens, "_memory", lambda content: memory)
    encoder = read_tokenizer(path(name))
    for texts in ([" "], ["\u3000"], *([" ".join("".join(rng.choices("abé\0. ", k=4)) for _ in range(200))] for _ in range(20))):
        assert list(memoryview(encoder.encode(pa.array(texts))[0]).cast("I")) == plain.encode(texts[0], add_special_tokens=False).ids


@pytest.mark.parametrize("histogram", [{}, {7: 1}, {100: 3, 1: 1000}, {n: 1 + n * 7919 % 13 for n in range(1, 100)},
                                       {51: 10_000_000, 49: 3_000_000, 2: 5}, {34: 1_000_001, 33: 5}])
def test_plans_hold_every_piece_and_waste_little(histogram):
    plan = packing.plan_sequences(histogram, 100)
    held = Counter()
    for filling in plan:
        assert filling.sequences > 0 and sum(length * n for length, n in filling.pieces.items()) <= 100
        for length, n in filling.pieces.items():
            held[length] += n * filling.sequences
    assert held == Counter(histogram)
    least = max(-(-sum(length * n for length, n in histogram.items()) // 100), sum(n for length, n in histogram.items() if length > 50),
                -(-sum(n for length, n in histogram.items() if length > 33) // 2))
    assert sum(f.sequences for f in plan) <= least * 1.01 + 1


@pytest.mark.parametrize("seed", range(5))
def test_dearest_fillings_equal_those_of_a_full_search(seed):
    chance = np.random.default_rng(seed)
    lengths = np.sort(chance.choice(np.arange(3, 20), 5, replace=False))
    worth = chance.random(5) * lengths
    prices = packing.Prices(worth, lengths, 40, chance, about=0.0)
    fillings = [n for n in itertools.product(*(range(40 // int(k) + 1) for k in lengths)) if lengths @ n <= 40]
    assert prices.best[40] == pytest.approx(max(worth @ n for n in fillings))
    for first in range(5):
        pieces, room = prices.filling(first)
        assert room == 40 - sum(lengths[k] * n for k, n in pieces.items()) >= 0 and pieces[first]
        assert sum(worth[k] * n for k, n in pieces.items()) == pytest.approx(max(worth @ n for n in fillings if n[first]))


@pytest.mark.parametrize("copies", [1, 1000])
def test_the_program_places_nearly_all_tokens(copies):
    chance = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(chance.lognormal(5.5, 0.9, 10_000).astype(int) + 5, 1023), return_counts=True)
    histogram = dict(zip(lengths.tolist(), (counts * copies).tolist()))
    tokens = sum(length * n for length, n in histogram.items())
    placed = sum(f.sequences * length * n for f in packing.solve_configurations(histogram, 1024) for length, n in f.pieces.items())
    assert placed >= 0.95 * tokens
    assert sum(f.sequences for f in packing.plan_sequences(histogram, 1024)) <= tokens / 1024 * 1.001 + 1


def test_sequences_are_filled_without_gaps(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "word " * 9000, "x")], docs.schema)
    docs = docs.withColumn("length", docs.lang).union(odd.withColumn("length", odd.lang))
    encoder = read_tokenizer(path("word_bpe_49k.json"))
    got = packing.pack(docs, encoder, 1, 512).collect()
    rows = Counter()
    for r in docs.collect():
        ids = encoder.encode(pa.array([r.text], pa.string()))[0] + (1).to_bytes(4, "little")
        rows.update((r.doc_id, k // 2048, k // 4, len(ids[k:k + 2048]) // 4, zlib.crc32(ids[k:k + 2048])) for k in range(0, len(ids), 2048))
    assert Counter(tuple(r)[:5] for r in got) == rows
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and len(filled) <= sum(filled.values()) / 512 * 1.02 + 1
    assert packing.pack(docs.limit(0), encoder, 1).count() == 0
