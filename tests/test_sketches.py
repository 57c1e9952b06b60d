"""Approximate aggregates against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F
from tallyflow.operators import words as W
from tallyflow.plans import words


def _check_heavy_hitters(rows, exact, total, low=0.005, tolerance=0.001):
    reported = {k: share for k, share in rows}
    for key, count in exact.items():
        share = count / total
        if share >= 0.01:
            assert key in reported
        if share < low:
            assert key not in reported
        if key in reported:
            assert abs(reported[key] - share) <= tolerance
    assert set(reported) <= set(exact)


def test_distinct_words_per_hour_within_five_percent(spark, sf001):
    valid = W.timed_words(words._lines(spark, sf001))
    exact = {r.h: r.n for r in valid.groupBy(F.window("ts", "1 hour").start.alias("h"))
             .agg(F.count_distinct("word").alias("n")).collect()}
    est = {r.window_start: r.est_distinct
           for r in words.distinct_words_per_hour_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_counter_keys_within_five_percent(spark, sf001):
    from tallyflow.operators import counters as C
    from tallyflow.plans import counters

    exact = C.counter_entries(counters._strings(spark, sf001)).select("key").distinct().count()
    est = counters.distinct_counter_keys_approx(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_view_quantiles_per_type_within_rank_bound(spark, sf001):
    from tallyflow.plans import videos

    latest = videos._latest(spark, sf001).where(F.col("type").isNotNull() & F.col("views").isNotNull())
    by_type = {}
    for r in latest.select("type", "views").collect():
        by_type.setdefault(r.type, []).append(r.views)
    got = videos.video_view_quantiles_approx(spark, sf001).collect()
    assert {(r.type, r.q) for r in got} == {(t, q) for t in by_type for q in (0.5, 0.9)}
    for r in got:
        values = sorted(by_type[r.type])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.views]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)
