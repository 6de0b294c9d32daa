"""Dashboard jobs: subscription revenue measures and timesheet status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin import presets as P
from florin.functions.durations import seconds_to_hours
from florin.operators import metrics as Mx
from florin.operators import timesheets as T
from florin.session import stored_dir
from florin.sinks.tables import replace_table, store_and_reload
from florin.sources.timesheet_reports import read_timesheet_reports
from florin.tables import read_table


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def subscriptions_per_country(spark: SparkSession, root: str) -> DataFrame:
    return Mx.count_by(_subs(spark, root), "landcode", P.UNKNOWN_COUNTRY, out="subscriptions")


def top_services(spark: SparkSession, root: str) -> DataFrame:
    return Mx.top_values(_subs(spark, root), "naam_dienst", P.TOP_SERVICES, out="subscriptions")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return Mx.histogram(spark, _subs(spark, root), "netto_prijs", P.HISTOGRAM_BINS)


def service_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Mx.group_distribution(_subs(spark, root), "naam_dienst", "netto_prijs",
                                 P.MIN_SERVICE_ROWS).select("subscription_id", "naam_dienst",
                                                            "netto_prijs")


def service_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return Mx.exact_quartiles(_subs(spark, root), "naam_dienst", "netto_prijs", P.MIN_SERVICE_ROWS)


def approx_service_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return Mx.approx_quartiles(_subs(spark, root), "naam_dienst", "netto_prijs", P.MIN_SERVICE_ROWS)


def new_subscriptions_per_month(spark: SparkSession, root: str) -> DataFrame:
    return Mx.count_by_month(_subs(spark, root), "startdatum", "subscriptions")


def revenue_per_relation_type(spark: SparkSession, root: str) -> DataFrame:
    return Mx.sum_over_domain(_subs(spark, root), "relatietype", "netto_prijs", P.RELATION_TYPES,
                              P.RELATION_ADJUSTMENTS, out_key="relatietype")


def revenue_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One nested row: the six measures and the generation time.

    Every measure is small (per country, per month, per service, 30 bins, 10
    services, 3 relation types); the per-service prices behind the box plots
    are summarised as five-number quartiles rather than listed.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.collect_list(F.struct(*df.columns)).alias(name))

    parts = [
        packed(subscriptions_per_country(spark, root), "per_country"),
        packed(top_services(spark, root), "top_services"),
        packed(price_histogram(spark, root), "price_histogram"),
        packed(approx_service_price_quartiles(spark, root), "service_prices"),
        packed(new_subscriptions_per_month(spark, root), "per_month"),
        packed(revenue_per_relation_type(spark, root), "per_relation_type"),
    ]
    # Each part is one row; a constant key joins them into one row.
    out = parts[0].withColumn("_k", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_k", F.lit(1))), "_k")
    return out.drop("_k").withColumn("generated_at", F.current_timestamp())


# Timesheets ---------------------------------------------------------------

def _entries(spark: SparkSession, root: str) -> DataFrame:
    return T.with_hours(read_table(spark, root, "timesheets"))


def durations_to_hours(spark: SparkSession, root: str) -> DataFrame:
    return _entries(spark, root).select("entry_id", seconds_to_hours("seconds").alias("hours"))


def tag_timesheet_categories(spark: SparkSession, root: str) -> DataFrame:
    return _entries(spark, root).select("entry_id", "sick", "leave", "overtime")


def hours_per_task(spark: SparkSession, root: str) -> DataFrame:
    return T.hours_per_task(_entries(spark, root))


def hours_per_person(spark: SparkSession, root: str) -> DataFrame:
    return T.hours_per_person(_entries(spark, root))


def timesheet_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return T.category_totals(_entries(spark, root)).select(
        "total_hours", "sick_hours", "leave_hours", "overtime_hours", "sick_pct")


def timesheet_status(spark: SparkSession, root: str) -> DataFrame:
    """Status tiles; publishes the per-person tables and the rounded per-task hours beside them.

    The entries are read once: one grouping-sets aggregation gives the
    person, task and overall sums, stored as a small table from which the
    three outputs are derived."""
    out = stored_dir(spark, root, "timesheet-status")
    measures = store_and_reload(T.report_measures(_entries(spark, root)), f"{out}/measures")
    replace_table(T.person_hours_of(measures), f"{out}/per_person", ["category"])
    replace_table(T.task_hours_of(measures).withColumn("hours", F.bround("hours", 2)),
                  f"{out}/per_task")
    return T.status_tiles(T.category_totals_of(measures))


def timesheet_report_measures(spark: SparkSession, root: str) -> DataFrame:
    """Hours in total and per category, for all entries, each person and each task."""
    return T.measures_table(T.report_measures(_entries(spark, root)))


def load_timesheet_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered timesheet report into the stored hours table, and record
    the reports that lack a task or duration column with the reason."""
    out = stored_dir(spark, root, "timesheet-reports")
    read = store_and_reload(read_timesheet_reports(read_table(spark, root, "timesheet_reports")), f"{out}/read")
    replace_table(read.filter(F.col("refused").isNotNull()).select("path", F.col("refused").alias("reason")), f"{out}/refused")
    return store_and_reload(read.filter(F.col("refused").isNull()).drop("refused"), f"{out}/hours")


def fill_down_report_cells(spark: SparkSession, root: str) -> DataFrame:
    sheets = read_table(spark, root, "timesheets")
    return T.fill_down(sheets, ["klant", "project", "afdeling"], "source_file", "row_idx").select(
        "entry_id", "klant", "project", "afdeling")


def monthly_hours_by_person_task(spark: SparkSession, root: str) -> DataFrame:
    return T.monthly_hours(_entries(spark, root))
