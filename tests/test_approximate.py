"""Approximate results checked against exact brute force within their bounds."""

import math

from pyspark.sql import functions as F

from stridelake.plans import common, population
from stridelake.operators.review import annual_totals, daily_calories


def _rank_ok(values, q, p):
    n = len(values)
    lo, hi = p * n - 0.01 * n - 1, p * n + 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == q]
    return any(lo <= r <= hi for r in ranks)


def test_daily_active_athletes_within_five_percent(spark, sf001):
    est = {r["date"]: r["athletes_est"] for r in population.approx_daily_active_athletes(spark, sf001).collect()}
    acts = common.activities(spark, sf001)
    exact = {r["date"]: r["n"] for r in acts.groupBy("date").agg(F.countDistinct("athlete_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_annual_hours_quantiles_rank_bound(spark, sf001):
    got = population.approx_annual_hours_quantiles(spark, sf001).collect()
    totals = annual_totals(common.activities(spark, sf001)).collect()
    by_year = {}
    for r in totals:
        by_year.setdefault(r["year"], []).append(r["hours"])
    assert len(got) == 5 * len(by_year)
    for r in got:
        assert r["n"] == len(by_year[r["year"]])
        assert _rank_ok(by_year[r["year"]], r["hours_q"], r["p"])


def test_approx_box_stats_rank_bound(spark, sf001):
    got = population.approx_calorie_box_stats(spark, sf001).collect()
    days = daily_calories(common.activities(spark, sf001)).where("calories > 0").collect()
    vals = {}
    for r in days:
        vals.setdefault((r["athlete_id"], r["year"]), []).append(r["calories"])
    assert len(got) == len(vals)
    for r in got:
        v = vals[(r["athlete_id"], r["year"])]
        assert r["n"] == len(v)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _rank_ok(v, q, p) and not math.isnan(q)
