"""The demand forecast covers every pair and day, and errs less than repeating the week before."""

from __future__ import annotations

import datetime

import pytest
from builders import data_dir

from clickpath.operators.forecast import forecast_demand
from clickpath.sources.tables import read_daily_counts

COUNTS = "count_date string, category_id string, action_type string, n long"


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_week_before(spark, name):
    stored = read_daily_counts(spark, data_dir(name))
    expected, errors = forecast_demand(stored)
    rows, by_type = expected.collect(), errors.collect()
    assert len(rows) == 7 * stored.select("category_id", "action_type").distinct().count()
    assert len({(r.category_id, r.action_type, r.forecast_date) for r in rows}) == len(rows) and min(r.expected_n for r in rows) >= 0
    assert len(by_type) == 3 and sum(r.forecast_error for r in by_type) < sum(r.repeat_error for r in by_type)


def test_weekly_pattern_goes_on_and_odd_rows_do_not_count(spark):
    """Made-up counts: 70 on the first day of each week, else 7, and nothing on the last day."""
    monday = datetime.date(2024, 1, 1)
    rows = [(str(monday + datetime.timedelta(days=i)), "5", "click", 70 if i % 7 == 0 else 7) for i in range(28) if i % 7 < 6]
    rows += [("2024-01-28", "6", "pay", 0), rows[0], ("2024-02-30", "5", "click", 999), ("soon", "8", "click", 1)]
    expected, errors = forecast_demand(spark.createDataFrame(rows, COUNTS))
    got = {(r.category_id, r.forecast_date): r.expected_n for r in expected.collect()}
    assert [got["5", f"2024-{d}"] for d in ("01-29", "01-30", "02-03", "02-04")] == pytest.approx([70, 7, 7, 0])
    assert len(got) == 14 and got["6", "2024-02-04"] == 0
    assert {r.action_type: (round(r.forecast_error, 6), r.repeat_error) for r in errors.collect()} == {"click": (0, 0), "pay": (0, 0)}


def test_short_or_empty_history(spark):
    expected, errors = forecast_demand(spark.createDataFrame([("2024-01-01", "5", "click", 3)], COUNTS))
    assert [r.expected_n for r in expected.collect()] == [3.0] * 7 and errors.collect() == []
    expected, errors = forecast_demand(spark.createDataFrame([], COUNTS))
    assert expected.collect() == [] and errors.collect() == []
