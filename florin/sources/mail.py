"""Landed mailbox messages: choosing deliveries and decoding their attachments.

A message row holds its attachments as ``array<struct<name, content_bytes>>``
(base64 text). Choosing and decoding are array expressions on the message
row itself, so they need no shuffle; only "the newest n per folder" ranks,
and Spark limits that rank within each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florin.functions.text import contains_ci

ATTACHMENT_COLUMNS = ["message_id", "pos", "name", "content", "ok"]


def messages_once(messages: DataFrame) -> DataFrame:
    """Each message once; rows sharing a message_id are copies."""
    return messages.dropDuplicates(["message_id"])


def _sender():
    return F.lower(F.col("sender.email_address.address"))


def delivery_filter(senders, keyword: str | None) -> F.Column:
    """Allowed sender (case ignored), keyword in subject or preview if one is set, attachments."""
    cond = F.coalesce(_sender().isin(*[s.lower() for s in senders]), F.lit(False))
    if keyword:
        cond = cond & (contains_ci("subject", keyword) | contains_ci("body_preview", keyword))
    return cond & F.coalesce(F.col("has_attachments"), F.lit(False))


def select_messages(messages: DataFrame, folder: str, newest: int, senders,
                    keyword: str | None = None) -> DataFrame:
    """The folder's ``newest`` messages first, and only then the delivery filter:
    a newest message that fails leaves the folder without a delivery."""
    once = messages_once(messages).filter(F.col("folder") == folder)
    rank = F.row_number().over(Window.partitionBy("folder")
                               .orderBy(F.col("received_at").desc(), F.col("message_id").asc()))
    return (once.withColumn("_rank", rank).filter(F.col("_rank") <= newest)
            .filter(delivery_filter(senders, keyword)).drop("_rank"))


def _indexed_attachments():
    return F.transform(F.coalesce(F.col("attachments"),
                                  F.array().cast("array<struct<name:string,content_bytes:string>>")),
                       lambda a, i: F.struct(i.alias("pos"), a["name"].alias("name"),
                                             a["content_bytes"].alias("content_bytes")))


def _decoded(df: DataFrame) -> DataFrame:
    content = F.try_to_binary(F.col("content_bytes"), F.lit("base64"))
    return df.select("message_id", F.col("pos").cast("int").alias("pos"), "name",
                     content.alias("content"), content.isNotNull().alias("ok"))


def last_attachment(messages: DataFrame, prefix: str) -> DataFrame:
    """Per message, the last attachment whose lower-cased name starts with ``prefix``."""
    matching = F.filter(_indexed_attachments(),
                        lambda a: F.coalesce(F.lower(a["name"]).startswith(prefix.lower()),
                                             F.lit(False)))
    picked = messages.select("message_id", F.try_element_at(matching, F.lit(-1)).alias("a")).filter(
        F.col("a").isNotNull())
    return _decoded(picked.select("message_id", "a.*"))


def attachments_with_extension(messages: DataFrame, extensions) -> DataFrame:
    """Every attachment whose extension (after the last '.', lower-cased) is listed."""
    def ok(a):
        ext = F.lower(F.regexp_extract(a["name"], r"\.([^.]*)\z", 1))
        return F.coalesce(a["name"].contains(".") & ext.isin(*extensions), F.lit(False))
    return _decoded(messages.select("message_id", F.inline(F.filter(_indexed_attachments(), ok))))
