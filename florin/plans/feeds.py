"""Company and location feed pipelines over landed mutation rows.

Input rows carry ``source_file``, ``row_idx`` and ``file_modified`` plus the 26
text feed columns. Each delivered file is one batch. Rows that repeat a
(source_file, row_idx) are exact copies and count once.

The order of steps matters: company rows are validated after their edits, so
field rules never see an expiry date that was cleared; location rows get
their postcode and street-number defaults before validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florin import presets as P
from florin.functions.text import file_name
from florin.operators import cleaning, quality

ROW_KEYS = ["source_file", "row_idx"]
VIOLATION_COLUMNS = ["source_file", "row_idx", "column", "rule", "value", "message"]


def company_rows(mutations: DataFrame) -> DataFrame:
    """Rows of delivered company files, each (file, row) once, before edits."""
    return cleaning.dedupe_rows(cleaning.feed_files(mutations, P.COMPANY_FEED), ROW_KEYS)


def location_rows(mutations: DataFrame) -> DataFrame:
    return cleaning.dedupe_rows(cleaning.feed_files(mutations, P.LOCATION_FEED), ROW_KEYS)


def clean_companies(rows: DataFrame) -> DataFrame:
    """Sector code 1 everywhere; FH number and expiry cleared on ended rows; no row dropped."""
    return cleaning.clear_on_expiry(rows.withColumn("Sector_code", F.lit("1")))


def company_violations(cleaned: DataFrame) -> DataFrame:
    return quality.validate_fields(cleaned, P.COMPANY_RULES, ROW_KEYS, "row_idx",
                                   strip_dot_zero=True)


def clean_locations(rows: DataFrame) -> DataFrame:
    """Per file, default all-empty postcodes and street numbers to '0'; add status in/uit."""
    defaulted = cleaning.default_if_all_empty(
        rows, ["postal_identification_code", "street_number"], "source_file")
    return cleaning.status_by_expiry(defaulted)


def location_violations(cleaned: DataFrame) -> DataFrame:
    return quality.validate_fields(cleaned, P.LOCATION_RULES, ROW_KEYS, "row_idx",
                                   strip_dot_zero=True)


def delimiter_cells(rows: DataFrame) -> DataFrame:
    return quality.find_delimiter_cells(rows, P.FEED_COLUMNS, ROW_KEYS)


def required_address(rows: DataFrame) -> DataFrame:
    return quality.check_required_if(
        rows, "GLN_company_address_code",
        ["street_name", "street_number", "postal_identification_code", "city_name"], ROW_KEYS)


def kvk_check(rows: DataFrame) -> DataFrame:
    return quality.check_kvk(rows, "chamber_registration_number", ROW_KEYS)


def duplicate_registrations(rows: DataFrame) -> DataFrame:
    return (quality.find_duplicates(rows, "FH_registration_nr", "source_file")
            .select("source_file", "row_idx", "FH_registration_nr"))


def deliveries(mutations: DataFrame) -> DataFrame:
    """Cleaned company rows as (company, all) and location rows as (location, in|uit)."""
    companies = (clean_companies(company_rows(mutations))
                 .withColumns({"feed": F.lit("company"), "status": F.lit("all")}))
    locations = clean_locations(location_rows(mutations)).withColumn("feed", F.lit("location"))
    cols = ["feed", "status", *ROW_KEYS, *P.FEED_COLUMNS]
    return companies.select(*cols).unionByName(locations.select(*cols))


def write_deliveries(delivered: DataFrame, out_dir: str,
                     max_rows: int = P.MAX_ROWS_PER_FILE) -> None:
    """One folder per (feed, status), files of at most ``max_rows`` rows, 26 columns in order."""
    (delivered.select("feed", "status", *P.FEED_COLUMNS).write.mode("overwrite").partitionBy("feed", "status")
     .option("maxRecordsPerFile", max_rows).option("header", True).option("sep", ";")
     .csv(out_dir))


def delivery_counts(delivered: DataFrame, max_rows: int = P.MAX_ROWS_PER_FILE) -> DataFrame:
    return (delivered.groupBy("feed", "status").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("files", F.ceil(F.col("rows") / F.lit(max_rows)).cast("bigint")))


def counts_per_file(rows: DataFrame, violations: DataFrame, feed: str) -> DataFrame:
    """Per file of one feed: rows, violation rows and rows with at least one violation."""
    row_counts = rows.groupBy("source_file").agg(
        F.countDistinct("row_idx").alias("rows"),
        F.max("file_modified").alias("file_modified"))
    viol = violations.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("violations"),
        F.countDistinct("row_idx").alias("bad_rows"))
    return (row_counts.join(viol, "source_file", "left")
            .select("source_file", F.lit(feed).alias("feed"), "rows",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                    "file_modified"))


def violation_counts_per_file(mutations: DataFrame) -> DataFrame:
    """Per company or location file: rows, violations and rows with a violation.

    Every row keeps its file key, so the counts of a file depend only on that
    file: a stream of whole files can compute them batch by batch.
    """
    c_rows = clean_companies(company_rows(mutations))
    l_rows = clean_locations(location_rows(mutations))
    return (counts_per_file(c_rows, company_violations(c_rows), "company")
            .unionByName(counts_per_file(l_rows, location_violations(l_rows), "location")))


def quality_trend(per_file: DataFrame) -> DataFrame:
    """Per feed and month of file_modified: files, rows, violations, bad rows and bad share."""
    return (per_file.groupBy("feed", F.date_format("file_modified", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                 F.sum("violations").alias("violations"), F.sum("bad_rows").alias("bad_rows"))
            .withColumn("bad_share", F.when(F.col("rows") > 0, F.col("bad_rows") / F.col("rows"))
                        .otherwise(F.lit(0.0)).cast("double")))


def daily_drop_files(mutations: DataFrame) -> DataFrame:
    """Distinct delivered files with their modification time."""
    return mutations.select("source_file", "file_modified").distinct()


def feed_of(path_col: str = "source_file"):
    name = F.lower(file_name(path_col))
    return (F.when(name.contains(f"{P.COMPANY_FEED}_"), F.lit("company"))
            .when(name.contains(f"{P.LOCATION_FEED}_"), F.lit("location")))
