import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from florin.llm import token_files
from florin.llm.tokens import read_tokenizer


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 40_000])
def test_blocks_give_back_all_ids(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 16, n), np.tile([5, 9, 65_535, 0], n)[:n], rng.zipf(1.5, n) % 50_257, np.zeros(n, int), np.full(n, 65_535)):
        blocks = token_files.encode(ids)
        assert (token_files.decode(blocks, n) == ids).all()
        if n > 1024 and len(set(ids)) < 5:
            assert sum(map(len, blocks)) < n / 5


@pytest.mark.parametrize("ids", [np.random.default_rng(1).permutation(1 << 16), np.random.default_rng(2).integers(0, 1 << 16, (1 << 20) + 300)])
def test_ids_that_nothing_foretells(ids):
    blocks = token_files.encode(ids)
    assert len(blocks) == -(-len(ids) // token_files.BLOCK) and (token_files.decode(blocks, len(ids)) == ids).all()


def test_ids_of_texts_take_less_room_than_deflated_and_little_time(sf01):
    texts = pq.read_table(f"{sf01}/documents.parquet", columns=["text"]).column("text").combine_chunks().slice(0, 1000)
    encoder = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.frombuffer(b"".join(encoder.encode(texts)), "<u4")
    begun = time.process_time()
    blocks = token_files.encode(ids)
    assert (token_files.decode(blocks, len(ids)) == ids).all()
    assert time.process_time() - begun < 1.2e-6 * len(ids)
    assert sum(map(len, blocks)) < len(zlib.compress(ids.astype("<u2").tobytes()))


def test_files_hold_every_document_in_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(None, "x"), (3, None), (-5, "word " * 3000)], docs.schema)).withColumn("start", F.lit("x"))
    encoder = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_tokens(docs, encoder, 0)
    got = token_files.read_tokens(files).collect()
    expected = {(r.doc_id, encoder.encode(pa.array([r.text], pa.string()))[0] + bytes(4)) for r in docs.collect()}
    assert len(got) == docs.count() and {(r.doc_id, bytes(r.tokens)) for r in got} == expected
    at, last = 0, -10
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and 4 * r.n_tokens == len(r.tokens) and last <= (-9 if r.doc_id is None else r.doc_id)
        at, last = at + r.n_tokens, -10 if r.doc_id is None else r.doc_id
    stored = files.selectExpr("sum(aggregate(blocks, 0L, (n, b) -> n + length(b)))").first()[0]
    assert stored < 2 * at
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), encoder, 0)).count() == 0


def test_damage_is_found(spark):
    encoder = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_tokens(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), encoder, 0)
    broken = files.withColumn("checksums", F.array(F.lit(zlib.crc32(b"other"))).cast("array<long>"))
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(broken).collect()
