"""Turning points in training volume: phases of months with a level of their own."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.activities import hours_sum

MIN_MONTHS = 3
# Costs this close, as a share of the whole deviation, count as equal.
SAME_COST = 1e-9


def phase_cuts(hours: np.ndarray, min_months: int = MIN_MONTHS) -> list[int]:
    """Where the phases of a monthly series begin, at least total cost.

    The cost of a phase is its squared deviation from its mean, and a fixed
    price that grows with the whole series' deviation, so that a new phase must
    explain more than chance. The best cuts of every rest of the series are
    found from its end; prefix sums give the deviation of any phase at once. Of
    equal cost, the fewest phases and then the earliest cuts count.
    """
    n = len(hours)
    level = hours - hours.mean()
    if n < 2 * min_months or np.ptp(hours) <= SAME_COST * np.abs(hours).max():
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level**2))
    price = squares[-1] * math.log(n) / n
    cost, phases, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for begin in range(n - min_months, -1, -1):
        ends = np.arange(begin + min_months, n + 1)
        deviation = squares[ends] - squares[begin] - (sums[ends] - sums[begin]) ** 2 / (ends - begin)
        total = deviation + price + cost[ends]
        best = ends[total <= total.min() + SAME_COST * squares[-1]]
        end = best[phases[best].argmin()]
        cost[begin], phases[begin], following[begin] = total.min(), phases[end] + 1, end
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


# The best cost of the rest of a series from month i on, its number of phases and
# where its first phase ends. ``best`` has these for all later months, the last first.
BEST = f"""
    transform(array(transform(sequence(i + {MIN_MONTHS}, n), e -> struct(
        squares[e] - squares[i] - pow(sums[e] - sums[i], 2) / (e - i) + squares[n] * ln(n) / n + best[n - e].cost AS cost,
        best[n - e].phases + 1 AS phases, e AS following
    ))), ends -> transform(array(array_min(ends.cost)), least -> struct(
        least AS cost,
        array_min(transform(filter(ends, x -> x.cost <= least + {SAME_COST}D * squares[n]), x -> struct(x.phases, x.following))) AS first
    ))[0])[0]
"""


def _cuts(series: DataFrame) -> DataFrame:
    """Add ``cuts``, as ``phase_cuts`` finds them, to rows with ``hours``, an array."""
    running = "aggregate({}, array(0D), (a, x) -> concat(a, array(element_at(a, -1) + x)))"
    level = series.selectExpr("*", "size(hours) AS n", "aggregate(hours, 0D, (a, x) -> a + x) / size(hours) AS mean")
    level = level.selectExpr("*", "transform(hours, x -> x - mean) AS level")
    level = level.selectExpr("*", f"{running.format('level')} AS sums", f"{running.format('transform(level, x -> x * x)')} AS squares")
    none = "struct(double('infinity') AS cost, 0 AS phases, 0 AS following)"
    step = f"transform(array({BEST}), x -> struct(x.cost AS cost, x.first.phases AS phases, x.first.following AS following))[0]"
    best = level.selectExpr("*", f"""
        if(n < {2 * MIN_MONTHS} OR array_max(hours) - array_min(hours) <= {SAME_COST}D * array_max(transform(hours, x -> abs(x))), NULL,
        aggregate(sequence(n - 1, 0, -1), array(struct(0D AS cost, 0 AS phases, n AS following)),
            (best, i) -> concat(best, array(if(i + {MIN_MONTHS} > n, {none}, {step}))))) AS best
    """)
    later = "aggregate(slice(sequence(1, best[n].phases), 2, n), array(0), (a, x) -> concat(a, array(best[n - element_at(a, -1)].following)))"
    return best.selectExpr("*", f"if(best IS NULL, array(0), {later}) AS cuts").drop("mean", "level", "sums", "squares", "best")


def training_phases(activities: DataFrame) -> DataFrame:
    """The phases of every athlete's monthly training hours, one row each.

    Months run from the first to the last with an activity; those without one
    count as 0 hours. A phase lasts three months or more. Activities without a
    start time are left out. Hours are summed up per month first, so an
    athlete's series is bounded by the calendar, not by the activities.
    """
    monthly = activities.where("date IS NOT NULL").groupBy("athlete_id", F.expr("year * 12 + month - 1").alias("month")).agg(hours_sum().alias("hours"))
    series = monthly.groupBy("athlete_id").agg(F.array_sort(F.collect_list(F.struct("month", "hours"))).alias("series"))
    series = series.selectExpr("athlete_id", "map_from_entries(series) AS active", "series[0].month AS first", "element_at(series, -1).month AS last")
    cuts = _cuts(series.selectExpr("athlete_id", "first", "transform(sequence(first, last), m -> coalesce(active[m], 0D)) AS hours"))
    parts = cuts.selectExpr("*", "transform(cuts, (c, k) -> slice(hours, c + 1, coalesce(get(cuts, k + 1), n) - c)) AS parts")
    means = parts.selectExpr("*", "transform(parts, p -> aggregate(p, 0D, (a, x) -> a + x) / size(p)) AS means")
    found = means.selectExpr("athlete_id", "first", "cuts", "parts", "means", "explode(sequence(0, size(cuts) - 1)) AS k")
    return found.selectExpr(
        "athlete_id", "make_date(cast((first + cuts[k]) div 12 AS int), cast((first + cuts[k]) % 12 + 1 AS int), 1) AS phase_start",
        "size(parts[k]) AS months", "means[k] AS mean_hours", "if(k > 0, means[k - 1], NULL) AS previous_mean_hours",
    )
