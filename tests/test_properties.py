"""Property tests: the chunked, distributed forms of the order-dependent operators
equal a row-by-row fold for random inputs and random chunk widths.

Inputs are small made-up rows drawn by Hypothesis.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, last_n, running
from eventide.operators.windows import count_blocks, count_sliding

KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))
ROWS = st.lists(st.tuples(st.integers(min_value=1, max_value=4), KEYS, VALUES),
                min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _with_seq(rows):
    seq, out = 0, []
    for gap, key, value in rows:
        seq += gap
        out.append((seq, key, value))
    return out


@SETTINGS
@given(rows=ROWS, span=st.integers(min_value=1, max_value=40))
def test_running_equals_fold(spark, rows, span):
    data = _with_seq(rows)
    df = spark.createDataFrame(data, "seq long, k string, v long")
    got = running(df, ["k"], ["seq"], [Running("s", "sum", F.col("v")),
                                       Running("n", "count", F.lit(1)),
                                       Running("lo", "min", F.col("v")),
                                       Running("prev", "max", F.col("seq"), inclusive=False)],
                  span=span)
    result = {r["seq"]: (r["s"], r["n"], r["lo"], r["prev"]) for r in got.collect()}
    state = {}
    for seq, key, value in data:
        s, n, lo, prev = state.get(key, (None, 0, None, None))
        if value is not None:
            s = value if s is None else s + value
            lo = value if lo is None else min(lo, value)
        state[key] = (s, n + 1, lo, seq)
        assert result[seq] == (s, n + 1, lo, prev)


@SETTINGS
@given(rows=ROWS, span=st.integers(min_value=1, max_value=40), n=st.integers(1, 5))
def test_last_n_equals_fold(spark, rows, span, n):
    data = _with_seq(rows)
    df = spark.createDataFrame(data, "seq long, k string, v long").withColumn(
        "e", F.col("seq").cast("string"))
    got = last_n(df, ["k"], "seq", "e", n, "last", span=span).collect()
    history, want = {}, {}
    for seq, key, _ in data:
        history.setdefault(key, []).append(str(seq))
        want[seq] = history[key][-n:]
    assert {r["seq"]: list(r["last"]) for r in got} == want


@SETTINGS
@given(values=st.lists(st.integers(-100, 100), min_size=0, max_size=40))
def test_count_windows_equal_fold(spark, values):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)] or [(0, 0)],
                               "seq long, v long")
    if not values:
        df = df.where(F.lit(False))
    blocks = {r["block"]: r["total"] for r in
              count_blocks(df, [], "seq", 5, [F.sum("v").alias("total")]).collect()}
    assert blocks == {b + 1: sum(values[5 * b:5 * b + 5]) for b in range(len(values) // 5)}
    sliding = {r["end_row"]: (r["rows"], r["total"]) for r in
               count_sliding(df, "seq", "v", 10, 5).collect()}
    want = {}
    for end in range(5, len(values) + 1, 5):
        window = values[max(0, end - 10):end]
        want[end] = (len(window), sum(window))
    assert sliding == want
