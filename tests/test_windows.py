import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_sums, span_start, with_times

EPOCH = datetime(1970, 1, 1)


def _panes():
    """Rows made up for the test: some twice, some before 1970, some with a NULL key, and long pauses."""
    draw = random.Random(5)
    times = [*range(-30, 30), *range(200, 212)]
    rows = [(draw.choice(["a", "b", None]), draw.choice("pqrst"), 10 * draw.choice(times), draw.randint(1, 3))
            for _ in range(400)]
    return rows + rows[:20]


def _sums(rows):
    sums = Counter()
    for key, item, second, n in rows:
        for start in range(second - 50, second + 10, 10):
            sums[key, start, item] += n
    return sums


def _frame(spark, rows):
    return spark.createDataFrame(rows, "key string, item string, s long, n long").select(
        "key", "item", (F.col("s") * 1_000_000).alias("pane"), "n")


def test_sliding_sums_equal_a_row_by_row_model(spark):
    rows = _panes()
    got = with_times(sliding_sums(_frame(spark, rows), "60 s", "10 s", ["key"], ["item"], "n"), "60 s").collect()
    want = {(key, EPOCH + timedelta(seconds=start), EPOCH + timedelta(seconds=start + 60), item, n)
            for (key, start, item), n in _sums(rows).items()}
    assert len(got) == len(want)
    assert {(r.key, r.window_start, r.window_end, r.item, r.n) for r in got} == want


def test_sliding_sums_of_chosen_windows(spark):
    rows = _panes()
    start = F.col("start")
    chosen = spark.createDataFrame([("a", 0), ("b", -200_000_000), ("b", 5_000_000_000)], "key string, start long")
    of = chosen.withColumn("span", span_start(start, "60 s"))
    got = sliding_sums(_frame(spark, rows), "60 s", "10 s", ["key"], ["item"], "n", of=of).collect()
    want = {(key, s, item, n) for (key, s, item), n in _sums(rows).items() if (key, s) in {("a", 0), ("b", -200)}}
    assert want and len(got) == len(want)
    assert {(r.key, r.start // 1_000_000, r.item, r.n) for r in got} == want


def test_windows_are_ranked_where_they_are_summed(spark):
    """One shuffle, of panes: none of the rows copied into windows is shuffled."""
    sums = sliding_sums(_frame(spark, _panes()), "60 s", "10 s", ["key"], ["item"], "n")
    ranked = top_n(sums, ["key", "span", "start"], [F.col("n").desc(), F.col("item")], 3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
