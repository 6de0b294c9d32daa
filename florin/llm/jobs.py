"""The text operators applied to the stored tables under ``root``.

Each function reads whole tables and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from florin.llm import backoff, boosting, collocations, decontamination, languages, main_text, negatives, packing, repeats, rules, simhash, token_files, toxicity
from florin.llm.storage import written
from florin.llm.tokens import read_tokenizer
from florin.tables import read_table


def share_of_ids(parts: int, part: int) -> Column:
    """True for a fixed part of all document ids, chosen by their checksum; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned without a fifth of the labels, and its toxic spans."""
    docs, held_out = read_table(spark, root, "documents").select("doc_id", "text"), share_of_ids(5, 0)
    field = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = toxicity.add_toxicity(docs, field)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned without a third of the labels."""
    docs, held_out = read_table(spark, root, "documents").select("doc_id", "text"), share_of_ids(3, 1)
    model = boosting.fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return boosting.add_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each saved page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.add_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of each document, learned without a third of them."""
    docs, held_out = read_table(spark, root, "documents").select("doc_id", "lang", "text"), share_of_ids(3, 1)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = languages.fit_languages(docs.where(~held_out), path)
    return languages.add_language(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many words of them."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest document id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts for each document, a fixed base rule on them, and the verdict of learned rules."""
    counted = written(rules.text_statistics(read_table(spark, root, "documents").select("doc_id", "text")), "text-statistics")
    learned = rules.learn_rules(counted, read_table(spark, root, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & learned.keeps()).alias("kept"), learned.verdict().alias("rule"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens; token 1 ends a document."""
    encoder = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(read_table(spark, root, "documents"), encoder, end_id=1)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a backoff model of nine tenths of the documents finds each document."""
    held_out = share_of_ids(10, 0)
    scored = backoff.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from the files written for them."""
    encoder = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_tokens(read_table(spark, root, "documents"), encoder, end_id=0)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language that occur 30 times or more."""
    return collocations.collocations(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 400 bytes that begin anywhere else, and what stays without it."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one in a hundred vectors, with the label of one in seven moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(read_table(spark, root, "embeddings"), F.col("id") % 100 == 0, moved)
