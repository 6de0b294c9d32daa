"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def about(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """All of ``df`` if it has at most ``rows`` rows, else about so many, the same ones on every run."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(_PARTS)) < int(share * _PARTS))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str, text_column: str,
                   rows: int) -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of about ``rows`` labelled documents.

    Labels are sampled first, so the side that is broadcast has a known bound and no
    text is shuffled. Null and repeated labels of an id are left out.
    """
    chosen = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    chosen = about(chosen, rows, "id").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen.where("label = other").drop("other")), "id").select("text", "label")
