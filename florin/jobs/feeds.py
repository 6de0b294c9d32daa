"""Feed jobs over the landed mutation table ``gln_mutations`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin import presets as P
from florin.operators import history, register
from florin.plans import feeds
from florin.session import shared_dir, stored_dir, today
from florin.sinks.files import write_batches
from florin.sinks.tables import current_table, replace_table, store_and_reload
from florin.sources.deliveries import discover_files as _discover, select_daily_drop as _drop
from florin.tables import read_table

COMPANY_OUT = ["source_file", "row_idx", "GLN_company_address_code", "company_name",
               "Sector_code", "FH_registration_nr", "expiry_date"]
LOCATION_OUT = ["source_file", "row_idx", "GLN_company_address_code",
                "postal_identification_code", "street_number", "expiry_date", "status"]


def _mutations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gln_mutations")


def _deliver(rows: DataFrame, out: str, run_date: str | None, *parts: str) -> None:
    """Separate delivery files for each feed file, under the day of the run; other days stay."""
    batch = F.regexp_replace("source_file", "[^A-Za-z0-9._-]+", "-").alias("batch")
    write_batches(rows.select(batch, *parts, "row_idx", *P.FEED_COLUMNS), f"{out}/files/{run_date or today()}",
                  ("batch", *parts), "row_idx", P.MAX_ROWS_PER_FILE)


def clean_companies(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Clean company rows and deliver them, all 26 columns in files of their own for each
    feed file, with violations and input checks stored beside them; returns the cleaned rows."""
    out = stored_dir(spark, root, "company-delivery")
    # The de-duplicated input feeds six outputs: shuffle it once and keep it.
    rows = store_and_reload(feeds.company_rows(_mutations(spark, root)), f"{out}/input")
    cleaned = feeds.clean_companies(rows)
    stored = store_and_reload(cleaned.select("source_file", "row_idx", *P.FEED_COLUMNS), f"{out}/rows")
    _deliver(stored, out, run_date)
    replace_table(feeds.company_violations(cleaned), f"{out}/violations")
    replace_table(feeds.delimiter_cells(rows), f"{out}/delimiter_cells")
    replace_table(feeds.required_address(rows), f"{out}/required_address")
    replace_table(feeds.kvk_check(rows), f"{out}/kvk")
    replace_table(feeds.duplicate_registrations(rows), f"{out}/duplicates")
    return stored.select(*COMPANY_OUT)


def company_feed_violations(spark: SparkSession, root: str) -> DataFrame:
    rows = feeds.company_rows(_mutations(spark, root))
    return feeds.company_violations(feeds.clean_companies(rows))


def find_delimiter_cells(spark: SparkSession, root: str) -> DataFrame:
    return feeds.delimiter_cells(feeds.company_rows(_mutations(spark, root)))


def check_required_address(spark: SparkSession, root: str) -> DataFrame:
    return feeds.required_address(feeds.company_rows(_mutations(spark, root)))


def check_kvk(spark: SparkSession, root: str) -> DataFrame:
    return feeds.kvk_check(feeds.company_rows(_mutations(spark, root)))


def find_duplicate_registrations(spark: SparkSession, root: str) -> DataFrame:
    return feeds.duplicate_registrations(feeds.company_rows(_mutations(spark, root)))


def clean_locations(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Clean location rows; deliver active and ended rows as separate files for each
    feed file with the violations beside them; returns the cleaned rows."""
    out = stored_dir(spark, root, "location-delivery")
    cleaned = feeds.clean_locations(feeds.location_rows(_mutations(spark, root)))
    stored = store_and_reload(cleaned.select("source_file", "row_idx", *P.FEED_COLUMNS, "status"), f"{out}/rows")
    _deliver(stored, out, run_date, "status")
    replace_table(feeds.location_violations(stored), f"{out}/violations")
    return stored.select(*LOCATION_OUT)


def location_feed_violations(spark: SparkSession, root: str) -> DataFrame:
    return feeds.location_violations(feeds.clean_locations(feeds.location_rows(_mutations(spark, root))))


def deliver_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the deliveries partitioned by feed and status, at most 65,535 rows
    per file, and report rows and the least number of files per delivery."""
    out = stored_dir(spark, root, "feed-deliveries")
    delivered = store_and_reload(feeds.deliveries(_mutations(spark, root)), f"{out}/rows")
    feeds.write_deliveries(delivered, f"{out}/files")
    return feeds.delivery_counts(delivered)


def select_daily_drop(spark: SparkSession, root: str) -> DataFrame:
    files = feeds.daily_drop_files(_mutations(spark, root))
    return _drop(files, [P.COMPANY_FEED, P.LOCATION_FEED])


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    return _discover(_mutations(spark, root).select("source_file"))


def _register_input(mutations: DataFrame) -> DataFrame:
    return feeds.company_rows(mutations).unionByName(feeds.location_rows(mutations))


def upsert_gln_register(spark: SparkSession, root: str) -> DataFrame:
    """Fold all company and location deliveries into a stored register state;
    rows without a valid 13-digit GLN are quarantined beside it."""
    keyed, quarantined = register.mutations_by_gln(_register_input(_mutations(spark, root)))
    out = stored_dir(spark, root, "gln-register")
    replace_table(quarantined, f"{out}/quarantine")
    state = store_and_reload(register.merge_state(current_table(spark, f"{out}/state"), keyed), f"{out}/state")
    return register.register_view(state).select(
        "gln", "source_file", "row_idx", "company_name", "change_date_time")


def _register_history(spark: SparkSession, root: str) -> DataFrame:
    keyed, _ = register.mutations_by_gln(_register_input(_mutations(spark, root)))
    out = f"{stored_dir(spark, root, 'gln-register')}/history"
    return store_and_reload(history.merge_history(current_table(spark, out), keyed), out)


def gln_register_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all company and location deliveries into the stored history, and return
    the periods in which each location stood in the register."""
    return history.periods(_register_history(spark, root))


def register_growth(spark: SparkSession, root: str) -> DataFrame:
    """Locations in the register at the end of each month, and those that joined and left."""
    span = _register_input(_mutations(spark, root)).agg(F.min("file_modified"), F.max("file_modified")).first()
    if span[0] is None:
        return spark.createDataFrame([], "month string, active bigint, joined bigint, left_register bigint")
    months = history.month_starts(span[0].date(), span[1].date())
    return history.growth_by_month(history.periods(_register_history(spark, root)), months)


def gln_organisation_roots(spark: SparkSession, root: str) -> DataFrame:
    keyed, _ = register.mutations_by_gln(_register_input(_mutations(spark, root)))
    reg = register.register_view(register.winners(keyed))
    shared_dir(spark)
    return register.organisation_roots(spark, register.parent_links(reg))


def approx_distinct_gln_per_requester(spark: SparkSession, root: str) -> DataFrame:
    rows = _mutations(spark, root).filter(
        F.col("GLN_code_requester").isNotNull() & (F.col("GLN_code_requester") != ""))
    return register.distinct_per_group(rows, "GLN_code_requester", "GLN_company_address_code")


def feed_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return feeds.quality_trend(feeds.violation_counts_per_file(_mutations(spark, root)))
