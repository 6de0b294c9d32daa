"""From raw documents to packed training sequences, in five stored stages.

Every stage works on all rows that the one before it kept, and writes its result as
Parquet before the next one begins, so a lost executor repeats one stage at most. Rows
come through whole: a stage drops documents or keeps them, and changes none. Only the last
stage returns other columns, the places of the documents' pieces in token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin.llm import boosting, decontamination, packing, simhash, toxicity
from florin.llm.storage import written
from florin.llm.tokens import read_tokenizer
from florin.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are likelier toxic than not."""
    field = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.add_toxicity(docs, field, name="_toxicity", spans_name="_spans").where("_toxicity < 0.5").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are likelier poor than good."""
    model = boosting.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return boosting.add_quality(docs, model, name="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked: that with the smallest id."""
    return simhash.first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    texts = docs.select(F.md5("text").alias("digest"), "text")
    found = decontamination.contamination(texts, read_table(spark, sf_dir, "benchmark"), "digest")
    leaked = found.where("n_hit > 0").select("digest").distinct()
    return docs.join(leaked, F.md5(docs.text) == leaked.digest, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces in sequences of 4096 tokens."""
    encoder = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, encoder, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
