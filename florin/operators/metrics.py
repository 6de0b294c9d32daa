"""Aggregations behind the revenue dashboard.

All measures are hash aggregates with map-side partial aggregation; only
their small results (one row per country, month, service or bin) move.
Whole-table statistics (histogram range, global totals) are one-row
aggregates used as scalar subqueries or unpivoted with ``stack``, never a
global window or a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin.functions.text import strip_ws
from florin.operators.ordering import with_running_total


def count_by(df: DataFrame, key: str, null_label: str, out: str = "count") -> DataFrame:
    """Rows per exact key value, with null counted under ``null_label``."""
    k = F.coalesce(F.col(key), F.lit(null_label)).alias(key)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(out))


def top_values(df: DataFrame, column: str, k: int, out: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values; ties by value ascending (binary order)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    top = counts.orderBy(F.col(out).desc(), F.col(column).asc()).limit(k)
    ranked = top.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col(out)).alias("_neg"), F.col(column).alias("_v"), F.col(out).alias("_c")))).alias("_a"))
    return ranked.select(F.posexplode("_a").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e._v").alias(column), F.col("_e._c").alias(out))


def histogram(spark: SparkSession, df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over non-null, non-NaN values; every bin listed.

    lower_i = lo + i * (hi - lo) / bins; a value is in bin i when
    lower_i <= x < upper_i, the maximum in the last bin. A constant column
    spans lo - 0.5 .. hi + 0.5; no values span 0 .. 1.
    """
    x = F.col(column)
    vals = df.select(x.cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo_raw, hi_raw = stats.select("lo").scalar(), stats.select("hi").scalar()
    lo = (F.when(lo_raw.isNull(), F.lit(0.0)).when(lo_raw == hi_raw, lo_raw - 0.5)
          .otherwise(lo_raw))
    hi = (F.when(hi_raw.isNull(), F.lit(1.0)).when(lo_raw == hi_raw, hi_raw + 0.5)
          .otherwise(hi_raw))

    def lower(i):
        return lo + i * (hi - lo) / bins

    guess = F.least(F.greatest(F.floor((F.col("x") - lo) * bins / (hi - lo)), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    # Settle the float guess against the exact edge formula.
    b = (F.when((guess > 0) & (F.col("x") < lower(guess)), guess - 1)
         .when((guess < bins - 1) & (F.col("x") >= lower(guess + 1)), guess + 1)
         .otherwise(guess))
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lower(F.col("bin")).cast("double").alias("lower"),
                    lower(F.col("bin") + 1).cast("double").alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def eligible_groups(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Non-null keys with at least ``min_rows`` rows (rows with null values count)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_rows).select(key))


def group_distribution(df: DataFrame, key: str, value: str, min_rows: int) -> DataFrame:
    """Non-null values of every eligible group, in long form."""
    groups = eligible_groups(df, key, min_rows)
    return df.filter(F.col(value).isNotNull()).join(groups, key, "left_semi")


def exact_quartiles(df: DataFrame, key: str, value: str, min_rows: int,
                    probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """n, min, linear-interpolated quantiles and max per eligible group.

    Values are first reduced to (group, value, count), so a hot group
    contributes one row per distinct value, not per row. A running count in
    (group, value) order, computed as a parallel prefix sum over a range-
    partitioned sort (no window holds a whole group), gives each value its
    rank range within its group; the values at ranks floor(h) and ceil(h),
    h = p * (n - 1), are then picked by conditional aggregates.
    """
    vals = group_distribution(df, key, value, min_rows)
    distinct = vals.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    running = with_running_total(distinct, [F.col(key), F.col(value)], "_c", "_r")
    starts = running.groupBy(key).agg(F.min(F.col("_r") - F.col("_c")).alias("_base"))
    ranked = (running.join(starts, key)
              .withColumn("_hi", F.col("_r") - F.col("_base") - 1)
              .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))
    sizes = vals.groupBy(key).agg(F.count(F.lit(1)).alias("n_prices"),
                                  F.min(value).alias("min_v"), F.max(value).alias("max_v"))
    joined = ranked.join(sizes, key)
    aggs = []
    for i, p in enumerate(probabilities):
        h = F.lit(p) * (F.col("n_prices") - 1)
        for side, pos in (("f", F.floor(h)), ("c", F.ceil(h))):
            hit = (F.col("_lo") <= pos) & (pos <= F.col("_hi"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
    picked = joined.groupBy(key).agg(F.first("n_prices").alias("n_prices"),
                                     F.first("min_v").alias("min_v"),
                                     F.first("max_v").alias("max_v"), *aggs)
    out = [key, "n_prices", F.col("min_v").alias("min_price")]
    names = ["q1", "median", "q3"]
    for i, p in enumerate(probabilities):
        h = F.lit(p) * (F.col("n_prices") - 1)
        frac = h - F.floor(h)
        out.append((F.col(f"_f{i}") + frac * (F.col(f"_c{i}") - F.col(f"_f{i}")))
                   .cast("double").alias(names[i]))
    out.append(F.col("max_v").alias("max_price"))
    return picked.select(*out)


def approx_quartiles(df: DataFrame, key: str, value: str, min_rows: int,
                     accuracy: int = 10000) -> DataFrame:
    """n, min, approximate quartiles (rank error about n / accuracy) and max per eligible group.

    ``percentile_approx`` keeps a bounded-size summary per group, so even a
    group holding a third of all rows never gathers its values.
    """
    vals = group_distribution(df, key, value, min_rows)
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_prices"), F.min(value).alias("min_price"),
        q.alias("_q"), F.max(value).alias("max_price"),
    ).select(key, "n_prices", "min_price", F.col("_q")[0].alias("q1"),
             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_price")


def count_by_month(df: DataFrame, date_col: str, out: str) -> DataFrame:
    """Rows per 'yyyy-MM' month (null dates form one null month); no gap filling."""
    return (df.groupBy(F.date_format(date_col, "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias(out)))


def sum_over_domain(df: DataFrame, key: str, value: str, domain, adjustments: dict,
                    out_key: str, out: str = "total") -> DataFrame:
    """Money totals for exactly the ``domain`` keys (lower-cased, stripped), 0 when
    absent, plus fixed adjustments. One aggregate row, unpivoted with ``stack``."""
    k = F.lower(strip_ws(key))
    money = F.col(value).cast("decimal(18,2)")
    one = df.agg(*[F.sum(F.when(k == d, money)).alias(f"_s{i}") for i, d in enumerate(domain)])
    pairs = ", ".join(f"'{d}', _s{i}" for i, d in enumerate(domain))
    rows = one.selectExpr(f"stack({len(domain)}, {pairs}) as ({out_key}, _sum)")
    adj = F.lit(0)
    for d, a in adjustments.items():
        adj = F.when(F.col(out_key) == d, F.lit(a)).otherwise(adj)
    return rows.select(out_key, (F.coalesce("_sum", F.lit(0)) + adj).cast("decimal(18,2)").alias(out))
