"""Forecast of daily event counts from the stored history, and its test against repeating the week before.

A category's count on a coming day is its recent daily mean times a weekday factor. The factor is learned from all
categories of an action type together, since most categories have too few events for a weekly pattern of their own. Days without a row
count 0: they add nothing to a sum but count as days of the mean.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.categories import distinct_stored_counts
from clickpath.session import shared_dir

PAIR = ["category_id", "action_type"]
# Weight of a week's counts against those of the week after it.
FADING = 0.8


def dated_counts(stored: DataFrame) -> DataFrame:
    """Stored counts added up by pair and real ``day``; exact repeats count once, other dates are left out."""
    day = F.when(F.col("count_date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("count_date").try_cast("date"))
    rows = distinct_stored_counts(stored).select(day.alias("day"), *PAIR, "n").where(F.col("day").isNotNull())
    return rows.groupBy("day", *PAIR).agg(F.sum("n").alias("n"))


def stored_span(counts: DataFrame) -> tuple[datetime.date, datetime.date]:
    """First and last day of the counts; an empty table gets any one day."""
    some = F.lit(datetime.date(1970, 1, 1))
    return tuple(counts.agg(F.coalesce(F.min("day"), some), F.coalesce(F.max("day"), some)).first())


def forecast_counts(counts: DataFrame, first: datetime.date, last: datetime.date, days: int = 7) -> DataFrame:
    """Expected count of every pair on each of the ``days`` after ``last``, learned from the days ``first`` to ``last``."""
    weights = [FADING ** (age // 7) for age in range((last - first).days + 1)]
    # Days that share a weekday have the same age modulo 7.
    on_weekday = F.array(*[F.lit(float(sum(weights[i::7]))) for i in range(7)])
    age = F.date_diff(F.lit(last), "day")
    seen = counts.where(F.col("day").between(first, last))
    faded = seen.select(*PAIR, (age % 7).alias("weekday"), (F.col("n") * F.pow(F.lit(FADING), F.floor(age / 7))).alias("n"))
    means = faded.groupBy(*PAIR).agg((F.sum("n") / sum(weights)).alias("mean"))
    whole = F.sum("n").over(Window.partitionBy("action_type")) / sum(weights)
    totals = faded.groupBy("action_type", "weekday").agg(F.sum("n").alias("n"))
    factors = totals.select("action_type", "weekday", (F.col("n") / F.get(on_weekday, F.col("weekday")) / F.nullif(whole, F.lit(0.0))).alias("factor"))
    ahead = means.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")).withColumn("weekday", F.pmod(-F.col("ahead"), F.lit(7)))
    # A weekday that the history lacks has no factor; one without events has factor 0.
    factor = F.when(F.get(on_weekday, F.col("weekday")) > 0, F.coalesce("factor", F.lit(0.0))).otherwise(1.0)
    expected = F.greatest(F.col("mean") * factor, F.lit(0.0))
    day = F.date_add(F.lit(last), F.col("ahead"))
    return ahead.join(factors, ["action_type", "weekday"], "left").select(*PAIR, day.alias("day"), expected.alias("expected_n"))


def forecast_errors(counts: DataFrame, first: datetime.date, last: datetime.date, days: int = 7) -> DataFrame:
    """Absolute errors by action type on the last ``days``: of the forecast from the days before, and of repeating the counts of a week earlier.

    Without two such periods of history there is nothing to compare, and no row.
    """
    start = last - datetime.timedelta(days=days)
    if (start - first).days + 1 < days:
        return counts.sparkSession.createDataFrame([], "action_type string, forecast_error double, repeat_error double")
    none = F.lit(0.0)
    actual = counts.where(F.col("day") > start).select(*PAIR, "day", F.col("n").alias("n"), none.alias("expected"), none.alias("repeated"))
    expected = forecast_counts(counts, first, start, days).select(*PAIR, "day", none.alias("n"), F.col("expected_n").alias("expected"), none.alias("repeated"))
    moved = F.date_add("day", days)
    earlier = counts.where((moved > start) & (moved <= last))
    repeated = earlier.select(*PAIR, moved.alias("day"), none.alias("n"), none.alias("expected"), F.col("n").alias("repeated"))
    sums = actual.unionByName(expected).unionByName(repeated).groupBy(*PAIR, "day").agg(*[F.sum(c).alias(c) for c in ("n", "expected", "repeated")])
    return sums.groupBy("action_type").agg(
        F.sum(F.abs(F.col("n") - F.col("expected"))).alias("forecast_error"), F.sum(F.abs(F.col("n") - F.col("repeated"))).alias("repeat_error")
    )


def forecast_demand(stored: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """The forecast for the ``days`` after the stored counts, and the errors of the same method on their last ``days``."""
    shared_dir(stored.sparkSession)
    counts = dated_counts(stored).checkpoint()
    first, last = stored_span(counts)
    coming = forecast_counts(counts, first, last, days)
    return coming.select(*PAIR, F.date_format("day", "yyyy-MM-dd").alias("forecast_date"), "expected_n"), forecast_errors(counts, first, last, days)
