"""Dated history of the GLN register, and its growth month by month.

Each mutation of a GLN holds from its change time until the next one. The history keeps
one row for each GLN and change time, the ended ones too, with the time of its successor.
A delivery is merged by reworking the GLNs it names and no others: their stored rows and
the incoming mutations are reduced to one row for each change time, and their ends are
set anew. The greatest mutation of a change time wins, which doesn't depend on the order
of arrival, so late or repeated deliveries give the same history.

A GLN has one row at most for each change time, which names a minute, so even a GLN with
a third of all mutations stays a small group once these are reduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florin.operators.cleaning import expired

_WINNER = ["file_modified", "source_file", "row_idx", "company_name", "expiry_date"]
HISTORY_COLUMNS = ["gln", "valid_from", "valid_to", *_WINNER]


def _with_ends(moments: DataFrame) -> DataFrame:
    """One row for each GLN and ``valid_from``, with ``valid_to`` taken from the next one."""
    best = F.max(F.struct(*_WINNER))
    single = moments.groupBy("gln", "valid_from").agg(best.alias("_w")).select("gln", "valid_from", "_w.*")
    following = Window.partitionBy("gln").orderBy(F.col("valid_from").asc_nulls_first())
    return single.withColumn("valid_to", F.lead("valid_from").over(following)).select(*HISTORY_COLUMNS)


def merge_history(history: DataFrame | None, keyed_mutations: DataFrame) -> DataFrame:
    """Fold mutations with a valid ``gln`` into the stored history (None: there is none yet)."""
    incoming = keyed_mutations.select("gln", F.col("change_date_time").alias("valid_from"), *_WINNER)
    if history is None:
        return _with_ends(incoming)
    touched = incoming.select("gln").distinct()
    reworked = _with_ends(history.join(touched, "gln", "left_semi").select(*incoming.columns).unionByName(incoming))
    return history.join(touched, "gln", "left_anti").select(*HISTORY_COLUMNS).unionByName(reworked)


def periods(history: DataFrame) -> DataFrame:
    """Periods in which a location stood in the register: mutations that ended it are left out."""
    return history.filter(~expired("expiry_date")).drop("expiry_date", "file_modified")


def _next_month(month: dt.date) -> dt.date:
    return dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of all months from that of ``first`` to that of ``last``."""
    months = [first.replace(day=1)]
    while _next_month(months[-1]) <= last:
        months.append(_next_month(months[-1]))
    return months


def growth_by_month(register_periods: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per month, the locations at its end and those that joined and left since the month before.

    A period covers the month ends between its two times, a run of consecutive months.
    Runs of a GLN that follow each other without a gap are one stay, so only the gaps
    between them count as leaving and joining. All else is a sum over a few months.
    """
    spark = register_periods.sparkSession
    # ends[0] closes the month before the first, which is needed to tell who joined in it.
    ends = [m.strftime("%Y%m") for m in [*months, _next_month(months[-1])]]

    def months_ended(time):
        return F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= time))

    runs = register_periods.select(
        "gln", F.when(F.col("valid_from").isNull(), 0).otherwise(months_ended(F.col("valid_from"))).alias("first"),
        F.when(F.col("valid_to").isNull(), len(ends)).otherwise(months_ended(F.col("valid_to"))).alias("after"),
    ).filter("first < after")
    by_gln = Window.partitionBy("gln").orderBy("first")
    steps = runs.select("first", "after", F.lag("after").over(by_gln).alias("left"), F.lead("first").over(by_gln).alias("back"))
    joined = steps.filter("left is null or left < first").groupBy(F.col("first").alias("n")).agg(F.count("*").alias("joined"))
    gone = steps.filter("back is null or back > after").groupBy(F.col("after").alias("n")).agg(F.count("*").alias("gone"))
    calendar = spark.createDataFrame([(n, f"{m:%Y-%m}" if m else None) for n, m in enumerate([None, *months])],
                                     "n int, month string")
    counts = calendar.join(joined, "n", "left").join(gone, "n", "left").na.fill(0, ["joined", "gone"])
    # One row for each month.
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("active", F.sum(F.col("joined") - F.col("gone")).over(so_far)).filter("n > 0").select(
        "month", "active", "joined", F.col("gone").alias("left_register"))
