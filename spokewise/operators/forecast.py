"""Trips to expect per station and hour of day in a coming month.

A station's own count in one hour of one month is mostly chance. So the forecast
mixes four plain estimates, each of which spreads the trips expected in the whole
network: by the counts of the month before, by all earlier counts, and by a station's
share (of the last month or of all months) times the hour's share of the day. How much
each one counts is fitted on up to a year of earlier months, each forecast from the
months before it. Trips are counted once per station, month and hour. The counts of a
station then become one row, from which each estimate follows without another grouping.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokewise.operators.joins import bounded_broadcast, materialize

#: Earlier months that the mix is fitted on, at most.
FITTED_MONTHS = 12
ESTIMATES = ("by_last", "by_all", "by_all_share", "by_last_share")
#: Pulls the fitted weights to an equal mix when there is little to fit them on.
RIDGE = 1e-3
#: Counts that one task turns into rows of stations, so that its memory stays the same with more stations.
COUNTS_PER_TASK = 500_000


def month_number(day: date | Column) -> int | Column:
    """Months since year 0, so that neighbours differ by one."""
    if isinstance(day, date):
        return day.year * 12 + day.month - 1
    return F.year(day) * 12 + F.month(day) - 1


def _days(month: int) -> int:
    start, end = (date(m // 12, m % 12 + 1, 1) for m in (month, month + 1))
    return (end - start).days


def network_total(totals: dict[int, int], month: int) -> float:
    """Trips to expect in all: those of the month before, and the season's turn a year ago.

    ``totals`` has the trips of each earlier month. Its first month may have begun
    before the data did, so it says nothing about the season.
    """
    last = totals.get(month - 1, 0)
    if not last:
        earlier = [n for m, n in totals.items() if m < month]
        return sum(earlier) / max(1, month - min(totals)) if earlier else 0.0
    before, then = totals.get(month - 13, 0), totals.get(month - 12, 0)
    if before and then and month - 13 > min(totals):
        return last * then / before
    return last * _days(month) / _days(month - 1)


def demand_forecast(matched: DataFrame, keys: DataFrame, month: date) -> DataFrame:
    """``short_name, start_hour, expected_trips``: 24 rows for each of ``keys``.

    ``matched`` has ``short_name, ts``; trips of the month or later are not looked at.
    Without any earlier trip nothing is expected.
    """
    target = month_number(month)
    counts = materialize(matched.where(F.col("ts") < F.lit(month)).groupBy(
        "short_name", month_number(F.col("ts")).alias("month"), F.hour("ts").alias("hour")).agg(F.count("*").alias("n")))
    # 24 rows per month, so always small.
    network = counts.groupBy("month", "hour").agg(F.sum("n").alias("n"), F.count("*").alias("counts")).collect()
    if not network:
        return keys.select("short_name", F.explode(_hours()).alias("start_hour")).withColumn("expected_trips", F.lit(0.0))
    fitted = range(max(min(row.month for row in network) + 1, target - FITTED_MONTHS), target)
    months = range(fitted.start - 1, target + 2)
    tasks = 1 + sum(row.counts for row in network) // COUNTS_PER_TASK
    stations = materialize(_earlier_trips(counts.repartition(tasks, "short_name"), months))
    known = _estimates(stations, _network(network, [*fitted, target], months)).where(F.col("month") < target)
    expected = sum(F.col(name) * weight for name, weight in zip(ESTIMATES, _weights(known), strict=True))
    coming = _estimates(keys.select("short_name").join(stations, "short_name", "left"), _network(network, [target], months))
    return coming.select("short_name", "start_hour", F.greatest(expected, F.lit(0.0)).alias("expected_trips"))


def _hours() -> Column:
    return F.sequence(F.lit(0), F.lit(23))


def _earlier_trips(counts: DataFrame, months: range) -> DataFrame:
    """A row per station: its trips before each of ``months``, in all (``own``) and by hour (``hours``).

    ``counts`` are partitioned by station, so no task groups more than its own partition.
    """
    names = [f"before_{m}" for m in months]
    by_hour = counts.groupBy("short_name", "hour").agg(*[
        F.sum(F.when(F.col("month") < m, F.col("n")).otherwise(0)).alias(name) for m, name in zip(months, names, strict=True)])
    return by_hour.groupBy("short_name").agg(
        F.array(*[F.sum(name) for name in names]).alias("own"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.array(*names)))).alias("hours"))


def _network(counts: list[Row], wanted: list[int], months: range) -> Column:
    """An array with what the whole network says about each month of ``wanted``.

    ``at`` is the month's place in ``months``; ``hour_share`` is of all earlier trips.
    """
    totals: Counter[int] = Counter()
    for row in counts:
        totals[row.month] += row.n
    found = []
    for month in wanted:
        past: Counter[int] = Counter()
        for row in counts:
            if row.month < month:
                past[row.hour] += row.n
        found.append(F.struct(
            F.lit(month).alias("month"), F.lit(months.index(month)).alias("at"),
            F.lit(float(network_total(totals, month))).alias("total"),
            F.lit(totals[month - 1]).cast("long").alias("last"), F.lit(past.total()).cast("long").alias("past"),
            F.array(*[F.lit(past[hour] / max(1, past.total())) for hour in range(24)]).alias("hour_share")))
    return F.array(*found)


def _estimates(stations: DataFrame, network: Column) -> DataFrame:
    """The four estimates and the true count ``n`` per station, month of ``network`` and hour."""
    rows = stations.withColumn("of", F.explode(network)).withColumn("start_hour", F.explode(_hours()))
    here = F.try_element_at("hours", F.col("start_hour"))

    def before(trips: Column, later: int = 0) -> Column:
        return F.coalesce(F.get(trips, F.col("of.at") + later), F.lit(0))

    def share(part: Column, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, F.col(whole)), F.lit(0.0))

    def last(trips: Column) -> Column:
        return before(trips) - before(trips, -1)

    total, hour_share = F.col("of.total"), F.get("of.hour_share", F.col("start_hour"))
    return rows.select(
        "short_name", "of.month", "start_hour", (before(here, 1) - before(here)).alias("n"),
        (total * share(last(here), "of.last")).alias("by_last"),
        (total * share(before(here), "of.past")).alias("by_all"),
        (total * share(before(F.col("own")), "of.past") * hour_share).alias("by_all_share"),
        (total * share(last(F.col("own")), "of.last") * hour_share).alias("by_last_share"))


def _weights(known: DataFrame) -> list[float]:
    """The mix of estimates with the least squared error, from sums of products."""
    size = len(ESTIMATES)
    sums = known.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in ESTIMATES for b in (*ESTIMATES, "n")]).first()
    table = np.array(sums, float).reshape(size, size + 1)
    products, truth = table[:, :size], table[:, size]
    pull = RIDGE * np.trace(products) / size or 1.0
    return np.linalg.solve(products + pull * np.eye(size), truth + pull / size).tolist()


def forecast_errors(forecast: DataFrame, matched: DataFrame, month: date) -> DataFrame:
    """One row: ``month, trips`` and the squared errors of the forecast and of two plain ones.

    The plain forecasts repeat the month before (``last_month_error``) and the mean day
    of all earlier trips (``mean_day_error``). No row if the month has no trips yet.
    """
    number, start = month_number(F.col("ts")), F.lit(month)
    end = F.add_months(start, 1)
    counts = materialize(matched.where(F.col("ts") < end).groupBy("short_name", F.hour("ts").alias("start_hour")).agg(
        F.count_if(F.col("ts") >= start).alias("n"), F.count_if(number == month_number(month) - 1).alias("last"),
        F.count_if(F.col("ts") < start).alias("past"), F.min("ts").alias("first")))
    first = counts.agg(F.min("first")).first()[0]
    days = max(1, (month - first.date()).days) if first else 1
    rows = forecast.join(bounded_broadcast(counts), ["short_name", "start_hour"], "left").fillna(0, ["n", "last", "past"])

    def error(of: Column) -> Column:
        return F.sum(F.pow(of - F.col("n"), 2))

    return rows.agg(
        F.sum("n").alias("trips"), error(F.col("expected_trips")).alias("forecast_error"),
        error(F.col("last")).alias("last_month_error"),
        error(F.col("past") * (_days(month_number(month)) / days)).alias("mean_day_error")).where("trips > 0").select(
        F.lit(month).alias("month"), "*")
