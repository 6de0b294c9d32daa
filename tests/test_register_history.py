"""Register history and growth on made-up mutations, delivered in any order."""

import datetime as dt
import itertools

import pytest

from florin.operators import history, register

COLUMNS = ("gln string, change_date_time string, file_modified timestamp, source_file string, row_idx bigint, "
           "company_name string, expiry_date string")
DAY = dt.datetime(2024, 3, 1)
DELIVERIES = [
    [("1", "202401010000", DAY, "a", 0, "first", None), ("2", None, DAY, "a", 1, "undated", "")],
    [("1", "202403010000", DAY, "b", 0, "gone", "20240301"), ("2", "202402010000", DAY, "b", 1, "dated", " ")],
    [("1", "202402010000", DAY, "c", 0, "late", None), ("1", "202402010000", DAY, "c", 1, "later row", None),
     ("1", "202404010000", DAY, "c", 2, "back", None)],
]
EXPECTED = [
    ("1", "202401010000", "202402010000", "first"), ("1", "202402010000", "202403010000", "later row"),
    ("1", "202404010000", None, "back"), ("2", None, "202402010000", "undated"), ("2", "202402010000", None, "dated"),
]


def periods(df):
    return sorted((tuple(r) for r in history.periods(df).select("gln", "valid_from", "valid_to", "company_name").collect()),
                  key=lambda r: (r[0], r[1] or ""))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_deliveries_in_any_order_give_the_same_history(spark, order):
    merged = None
    for n in [*order, order[0]]:    # the first one arrives twice
        delivery = spark.createDataFrame(DELIVERIES[n], COLUMNS)
        merged = history.merge_history(merged, delivery).checkpoint()
    assert periods(merged) == EXPECTED


def test_open_periods_are_the_register(spark):
    rows = spark.createDataFrame([r for d in DELIVERIES for r in d], COLUMNS)
    state = rows.selectExpr("*", "'' as GLN_company_address_code_organisation")
    current = register.register_view(register.winners(state)).select("gln", "source_file", "row_idx").collect()
    opened = history.periods(history.merge_history(None, rows)).filter("valid_to is null").select("gln", "source_file", "row_idx")
    assert sorted(current) == sorted(opened.collect())


def test_growth(spark):
    rows = spark.createDataFrame([r for d in DELIVERIES for r in d], COLUMNS)
    months = history.month_starts(dt.date(2024, 1, 31), dt.date(2024, 4, 1))
    got = history.growth_by_month(history.periods(history.merge_history(None, rows)), months).orderBy("month")
    # GLN 2 has always been there; GLN 1 joins in January, leaves in March and is back in April.
    assert [tuple(r) for r in got.collect()] == [
        ("2024-01", 2, 1, 0), ("2024-02", 2, 0, 0), ("2024-03", 1, 0, 1), ("2024-04", 2, 1, 0)]


def test_month_starts_pass_the_turn_of_the_year():
    assert history.month_starts(dt.date(2023, 11, 30), dt.date(2024, 1, 1)) == [
        dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
