"""Jobs over landed mailbox messages (``messages`` under ``root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin import presets as P
from florin.plans import feeds
from florin.plans import mail_feeds as M
from florin.session import stored_dir, today
from florin.sinks.files import write_batches
from florin.sinks.tables import replace_table, store_and_reload
from florin.sources import feeds as feed_sources
from florin.sources import mail
from florin.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def select_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = _messages(spark, root)
    veiling = mail.select_messages(msgs, P.VEILING_FOLDER, P.VEILING_NEWEST,
                                   P.VEILING_SENDERS, P.VEILING_KEYWORD)
    bulb = mail.select_messages(msgs, P.BULB_FOLDER, P.BULB_NEWEST, P.BULB_SENDERS)
    return veiling.unionByName(bulb).select("folder", "message_id", "received_at")


def extract_feed_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Decoded feed attachments; undecodable ones are quarantined with message id and name."""
    atts = M.feed_attachments(_messages(spark, root))
    out = stored_dir(spark, root, "feed-attachments")
    stored = store_and_reload(atts, f"{out}/attachments")
    replace_table(stored.filter(~F.col("ok")).select("message_id", "pos", "name"),
                  f"{out}/quarantine")
    return stored


def read_two_header_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the parsed veiling files; rejected files go to a rejects table."""
    msgs = _messages(spark, root)
    out = stored_dir(spark, root, "veiling-parse")
    replace_table(M.veiling_rejects(msgs), f"{out}/rejects")
    return feed_sources.two_header_cells(M.parsed_veiling(msgs))


def repair_scientific_ids(spark: SparkSession, root: str) -> DataFrame:
    return M.repaired_cells(feed_sources.two_header_cells(M.parsed_veiling(_messages(spark, root))))


def pad_kvk(spark: SparkSession, root: str) -> DataFrame:
    return M.padded_kvk_cells(feed_sources.two_header_cells(M.parsed_veiling(_messages(spark, root))))


def _veiling_batches(spark: SparkSession, root: str) -> DataFrame:
    return M.cleaned_veiling_batches(M.parsed_veiling(_messages(spark, root)))


def clean_gln_mutations(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Clean every veiling file; write a ';' snapshot of each batch under the day of the run
    (files of at most 65,535 rows), the removed ids and the violations; return kept rows."""
    batches = _veiling_batches(spark, root)
    out = stored_dir(spark, root, "veiling-clean")
    stored = store_and_reload(batches, f"{out}/batches")
    write_batches(M.veiling_wide(stored), f"{out}/snapshots/{run_date or today()}", ("message_id",), "row_no", P.MAX_ROWS_PER_FILE)
    replace_table(M.veiling_removed_ids(stored), f"{out}/removed_ids")
    replace_table(M.veiling_violations(stored), f"{out}/violations")
    return M.veiling_kept(stored)


def gln_mutation_removed_ids(spark: SparkSession, root: str) -> DataFrame:
    return M.veiling_removed_ids(_veiling_batches(spark, root))


def gln_mutation_violations(spark: SparkSession, root: str) -> DataFrame:
    return M.veiling_violations(_veiling_batches(spark, root))


def drop_empty_attachment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty cells of the bulb CSV files; unreadable or non-csv files go to rejects."""
    msgs = _messages(spark, root)
    out = stored_dir(spark, root, "bulb-parse")
    replace_table(M.bulb_rejects(msgs), f"{out}/rejects")
    return M.bulb_cells(msgs)


def merge_bulb_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Merged bulb table, written in its fixed 22-column order."""
    out = stored_dir(spark, root, "bulb-merged")
    # The parsed cells feed several branches; storing them once keeps the
    # Python parse to a single pass and cuts the lineage.
    cells = store_and_reload(M.bulb_cells(_messages(spark, root)), f"{out}/cells")
    merged = store_and_reload(M.merge_bulb(cells).select("message_id", "pos", "row_no", *P.BULB_COLUMNS),
                              f"{out}/merged")
    return merged.select(
        "message_id", "pos", "row_no", "GLN", "Bedrijfsnaam", "company_level_code",
        "company_role_code", "KvK", "Straat", "Postcode")


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violation rows per feed and overall, and rows removed for expiry; always four rows."""
    mutations = read_table(spark, root, "gln_mutations")
    c_rows = feeds.clean_companies(feeds.company_rows(mutations))
    l_rows = feeds.clean_locations(feeds.location_rows(mutations))
    work = stored_dir(spark, root, "violation-summary")
    batches = store_and_reload(_veiling_batches(spark, root), f"{work}/veiling")
    counts = (
        feeds.company_violations(c_rows).select(F.lit("company").alias("feed"), F.lit(0).alias("r"))
        .unionByName(feeds.location_violations(l_rows).select(F.lit("location").alias("feed"),
                                                              F.lit(0).alias("r")))
        .unionByName(M.veiling_violations(batches).select(F.lit("plantion").alias("feed"),
                                                          F.lit(0).alias("r")))
        .unionByName(M.veiling_removed_ids(batches).select(F.lit("plantion").alias("feed"),
                                                           F.lit(1).alias("r")))
    )
    one = counts.agg(*[
        F.count(F.when((F.col("feed") == f) & (F.col("r") == 0), 1)).alias(f"e_{f}")
        for f in ("company", "location", "plantion")], F.count(F.when(F.col("r") == 1, 1)).alias("rm"))
    return one.selectExpr(
        "stack(4, 'company', e_company, 0L, 'location', e_location, 0L, 'plantion', e_plantion, rm,"
        " 'all', e_company + e_location + e_plantion, rm) as (feed, errors, removed)").select(
        "feed", F.col("errors").cast("bigint").alias("errors"),
        F.col("removed").cast("bigint").alias("removed"))
