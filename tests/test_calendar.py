"""Calendar and daily-series edge cases: leap day, month and year ends, ISO week 53,
and days present on one side of the cash flow only."""

from __future__ import annotations

import datetime as dt

from ledgerlake.plans.dims import dim_date
from ledgerlake.plans.features import daily_cashflow, ftr_seasonality

D = dt.date


def test_calendar_edges(spark):
    cal = {r["date"]: r for r in dim_date(spark, D(2020, 12, 28), D(2024, 3, 1)).collect()}
    assert cal[D(2021, 1, 3)]["iso_week"] == 53 and cal[D(2021, 1, 3)]["iso_weekday"] == 7
    assert cal[D(2021, 1, 4)]["iso_week"] == 1 and cal[D(2021, 1, 4)]["iso_weekday"] == 1
    assert cal[D(2024, 2, 29)]["is_month_end"] and not cal[D(2024, 2, 28)]["is_month_end"]
    assert cal[D(2023, 12, 31)]["is_month_end"] and cal[D(2023, 12, 31)]["day_of_year"] == 365
    assert cal[D(2024, 2, 29)]["date_key"] == 20240229 and cal[D(2023, 12, 30)]["is_weekend"]
    assert len(cal) == (D(2024, 3, 1) - D(2020, 12, 28)).days + 1


def test_holiday_repeats_do_not_duplicate_days(spark):
    # a made-up seed with a repeated holiday row
    maps = spark.createDataFrame([("holiday", "2024-09-02", "National Day", "solar"),
                                  ("holiday", "2024-09-02", "National Day", "solar"),
                                  ("channel", "CH01", "RETAIL", "offline")],
                                 "map_name string, source_code string, target_code string, attribute string")
    cal = dim_date(spark, D(2024, 9, 1), D(2024, 9, 3), maps).collect()
    assert len(cal) == 3
    assert [r["holiday_name"] for r in sorted(cal, key=lambda r: r["date"])] == [None, "National Day", None]


def test_cashflow_days_on_one_side_only(spark):
    bank = spark.createDataFrame(
        [("a", D(2024, 1, 1), "in", 100.0, 0.0), ("b", D(2024, 1, 2), "out", 0.0, 40.0),
         ("c", D(2024, 1, 3), "in", 10.0, 0.0), ("d", D(2024, 1, 3), "out", 0.0, 15.0),
         ("e", D(2024, 1, 4), None, 0.0, 0.0), ("f", None, "in", 5.0, 0.0)],
        "txn_id string, txn_date date, direction string, inflow_vnd double, outflow_vnd double")
    season = ftr_seasonality(dim_date(spark, D(2024, 1, 2), D(2024, 1, 31)))
    rows = {r["ds"]: r for r in daily_cashflow(bank, season).collect()}
    assert set(rows) == {D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)}
    assert rows[D(2024, 1, 1)]["total_cash_out"] == 0.0 and rows[D(2024, 1, 1)]["y"] == 100.0
    assert rows[D(2024, 1, 2)]["total_cash_in"] == 0.0 and rows[D(2024, 1, 2)]["y"] == -40.0
    assert rows[D(2024, 1, 3)]["y"] == -5.0
    assert rows[D(2024, 1, 1)]["is_weekend"] is None      # outside the calendar
    assert rows[D(2024, 1, 2)]["is_weekend"] is False
