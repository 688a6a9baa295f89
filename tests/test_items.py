from datetime import datetime, timedelta

from eventide.plans import items

from tests.oracle import assert_same, duck


def test_hot_items_matches_sql(spark, sf001):
    got = items.hot_items_top_n(spark, sf001).collect()
    assert got
    assert_same(got, duck(sf001, items.HOT_ITEMS_TOP_N_SQL))


def test_hot_items_shuffle_counts_before_copying_them_into_windows(spark, sf001):
    """Two shuffles: counts per product and slide, then the same by category; no row per window."""
    plan = items.hot_items_top_n(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, plan


def test_hot_items_with_a_slide_that_does_not_divide_the_size(spark):
    # Made up for the test: actions without product, category or event are left out.
    rows = [(datetime(2026, 3, 2, 0, 0, s), c, e, p) for s, c, e, p in [
        (0, "c", "view", "p"), (0, "c", "view", "p"), (24, "c", "view", "q"), (25, "c", "view", "q"),
        (30, None, "view", "p"), (30, "c", None, "p"), (30, "c", "view", None)]]
    actions = spark.createDataFrame(rows, "ts timestamp_ntz, cid string, event string, pid string")
    got = items.hot_items(actions, "30 s", "20 s", 1).collect()
    midnight = datetime(2026, 3, 2)
    assert {((r.window_start - midnight).total_seconds(), r.ord, r.pid, r.counts) for r in got} == {
        (-20, 1, "p", 2), (0, 1, "p", 2), (20, 1, "q", 2)}
    assert all(r.window_end - r.window_start == timedelta(seconds=30) for r in got)
