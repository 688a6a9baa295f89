"""Chunked running aggregates against a plain row-by-row model.

The inputs are small made-up rows: one hot key holding most rows, a NULL key,
NULL values and gaps in ``seq``.  Chunks are forced to a few rows so every
chunk boundary case is crossed.
"""

import random

from pyspark.sql import functions as F

from eventide.operators.ordered import (
    Running,
    chunk_span,
    last_n,
    running,
    running_distinct_count,
    running_since_pause,
)
from eventide.operators.state import recent_values, ttl_running_sum, ttl_two_level_totals
from eventide.operators.windows import count_blocks, count_sliding, sessions


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 7])
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        val = rnd.choice([None, 1.5, -2.0, 3.0, 10.0])
        user = rnd.choice(["u1", "u2", "u3", None])
        rows.append((seq, key, val, user))
    return rows


def _model(rows):
    out = {}
    state = {}
    for seq, key, val, user in rows:
        s = state.setdefault(key, {"sum": None, "cnt": 0, "max": None, "prev": None,
                                   "users": set()})
        prev = s["prev"]
        if val is not None:
            s["sum"] = val if s["sum"] is None else s["sum"] + val
            s["max"] = val if s["max"] is None else max(s["max"], val)
        s["cnt"] += 1
        if user is not None:
            s["users"].add(user)
        s["prev"] = seq
        out[seq] = (s["sum"], s["cnt"], s["max"], prev, len(s["users"]))
    return out


def test_running_matches_model(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v double, u string")
    got = running(df, ["k"], ["seq"], [
        Running("s", "sum", F.col("v")),
        Running("c", "count", F.lit(1)),
        Running("m", "max", F.col("v")),
        Running("p", "max", F.col("seq"), inclusive=False),
    ], span=5)
    got = running_distinct_count(got, ["k"], "u", "seq", "uv", span=5)
    model = _model(rows)
    result = {r["seq"]: (r["s"], r["c"], r["m"], r["p"], r["uv"]) for r in got.collect()}
    assert len(result) == len(rows)
    for seq, want in model.items():
        have = result[seq]
        assert have[1:] == want[1:], (seq, have, want)
        assert (have[0] is None and want[0] is None) or abs(have[0] - want[0]) < 1e-9


def test_global_running_without_key(spark):
    rows = _rows(120)
    df = spark.createDataFrame(rows, "seq long, k string, v double, u string")
    got = running(df, [], ["seq"], [Running("n", "count", F.lit(1))], span=3).collect()
    order = sorted(r[0] for r in rows)
    assert {r["seq"]: r["n"] for r in got} == {s: i + 1 for i, s in enumerate(order)}


def test_last_n_crosses_chunks(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "seq long, k string, v double, u string")
    got = last_n(df.withColumn("e", F.col("seq").cast("string")), ["k"], "seq", "e", 4, "last",
                 span=5)
    hist = {}
    want = {}
    for seq, key, _, _ in rows:
        hist.setdefault(key, []).append(str(seq))
        want[seq] = hist[key][-4:]
    assert {r["seq"]: list(r["last"]) for r in got.collect()} == want


def test_count_windows(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 13)], "seq long, n long")
    blocks = count_blocks(df, [], "seq", 5, [F.sum("n").alias("total")]).collect()
    assert sorted((r["block"], r["total"]) for r in blocks) == [(1, 15), (2, 40)]
    sliding = count_sliding(df, "seq", "n", 10, 5).collect()
    assert sorted((r["end_row"], r["rows"], r["total"]) for r in sliding) == [
        (5, 5, 15), (10, 10, 55)]


def test_sessions_gap_rule(spark):
    # times in seconds; exactly 5 s apart share a session, more than 5 s split it
    df = spark.createDataFrame(
        [(1, "x", 0), (2, "x", 5), (3, "x", 11), (4, "y", 1), (5, "x", 16)],
        "seq long, uid string, t long").withColumn("ts", F.timestamp_seconds("t").cast(
            "timestamp_ntz"))
    got = sessions(df, ["uid"], "ts", "5 s", [F.count(F.lit(1)).alias("n")]).collect()
    spans = sorted((r["uid"], r["session_start"].second, r["n"]) for r in got)
    assert spans == [("x", 0, 2), ("x", 11, 2), ("y", 1, 1)]


def _ts(df):
    return df.withColumn("ingest_ts", F.timestamp_millis("ms").cast("timestamp_ntz"))


def test_ttl_running_sum_example(spark):
    df = _ts(spark.createDataFrame([(1, "p", 0, 1.0), (2, "p", 29999, 2.0), (3, "p", 59999, 4.0)],
                                   "seq long, pid string, ms long, money double"))
    got = ttl_running_sum(df, ["pid"], "seq", "ingest_ts", "money", "30 s", "run").collect()
    assert [r["run"] for r in sorted(got, key=lambda r: r["seq"])] == [1.0, 3.0, 4.0]


def test_recent_values_example(spark):
    df = _ts(spark.createDataFrame([(1, "u", 0, "a"), (2, "u", 20000, "b"), (3, "u", 30000, "c")],
                                   "seq long, uid string, ms long, ev string"))
    got = recent_values(df, ["uid"], "seq", "ingest_ts", "ev", "30 s", "acts").collect()
    assert [list(r["acts"]) for r in sorted(got, key=lambda r: r["seq"])] == [
        ["a"], ["a", "b"], ["b", "c"]]


def test_two_level_ttl_example(spark):
    df = _ts(spark.createDataFrame(
        [(1, "P", "a", 0, 10.0), (2, "P", "b", 20000, 5.0), (3, "P", "b", 35000, 1.0)],
        "seq long, province string, city string, ms long, money double"))
    got = ttl_two_level_totals(df, ["province"], ["city"], "seq", "ingest_ts", "money", "30 s",
                               "city_total", "province_total").collect()
    got = sorted(got, key=lambda r: r["seq"])
    assert [r["province_total"] for r in got] == [10.0, 15.0, 6.0]
    assert [r["city_total"] for r in got] == [10.0, 5.0, 6.0]


def test_running_chunks_only_hot_keys(spark):
    # 'hot' holds about two thirds of the rows and is cut into chunks of ~40
    # rows; the other keys (and NULL) stay whole.
    rows = _rows(300, seed=11)
    df = spark.createDataFrame(rows, "seq long, k string, v double, u string")
    got = running(df, ["k"], ["seq"], [
        Running("s", "sum", F.col("v")),
        Running("c", "count", F.lit(1)),
        Running("m", "max", F.col("v")),
        Running("p", "max", F.col("seq"), inclusive=False),
    ], rows_per_chunk=40, hot_keys=True)
    model = _model(rows)
    result = {r["seq"]: (r["s"], r["c"], r["m"], r["p"]) for r in got.collect()}
    assert len(result) == len(rows)
    for seq, want in model.items():
        have = result[seq]
        assert have[1:] == want[1:4], (seq, have, want)
        assert (have[0] is None and want[0] is None) or abs(have[0] - want[0]) < 1e-9


def test_running_chooses_either_path(spark):
    rows = _rows(200, seed=5)
    df = spark.createDataFrame(rows, "seq long, k string, v double, u string")
    spec = [Running("c", "count", F.lit(1))]
    auto = {r["seq"]: r["c"] for r in running(df, ["k"], ["seq"], spec, rows_per_chunk=20)
            .collect()}
    forced = {r["seq"]: r["c"] for r in running(df, ["k"], ["seq"], spec, rows_per_chunk=20,
                                                hot_keys=False).collect()}
    hot = {r["seq"]: r["c"] for r in running(df, ["k"], ["seq"], spec, rows_per_chunk=20,
                                             hot_keys=True).collect()}
    assert auto == forced == hot
    assert {seq: c for seq, c in auto.items()} == {seq: want[1] for seq, want in
                                                   _model(rows).items()}


def test_stray_values_do_not_widen_chunks(spark):
    """Two bursts, a quiet stretch and rows at both ends of time: chunks stay small."""
    order = [*range(0, 4000), *range(1_000_000, 1_004_000), *range(1_004_000, 90_000_000, 90_000),
             -4 * 10**15, 4 * 10**15]
    df = spark.createDataFrame([(t,) for t in order], "t long")
    chunks = chunk_span(df, "t", rows_per_chunk=500)
    placed = df.withColumn("chunk", chunks.of(F.col("t")))
    sizes = [r["count"] for r in placed.groupBy("chunk").count().collect()]
    assert max(sizes) <= 1000
    assert sum(sizes) == len(order)
    in_order = [r["chunk"] for r in placed.orderBy("t").collect()]
    assert in_order == sorted(in_order)


def test_one_value_in_every_row_is_one_chunk(spark):
    df = spark.createDataFrame([(7,)] * 50, "t long")
    assert df.select(chunk_span(df, "t", rows_per_chunk=5).of(F.col("t"))).distinct().count() == 1


def test_hot_and_cold_keys_give_the_same_as_one_pass(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}", i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    counts = running(df, ["k"], ["seq"], [Running("n", "sum", F.col("v"))], rows_per_chunk=100,
                     hot_keys=True)
    so_far, want = {}, {}
    for seq, key, value in rows:
        want[seq] = so_far[key] = so_far.get(key, 0) + value
    assert {r["seq"]: r["n"] for r in counts.collect()} == want


def test_pauses_restart_running_values_in_any_chunk(spark):
    """Random gaps around the pause, long quiet keys, NULL keys and NULL values."""
    rng = random.Random(5)
    rows, clock = [], 0
    for seq in range(600):
        clock += rng.choice([0, 1, 2, 9, 10, 11]) if seq % 50 else 100
        rows.append((seq, rng.choice(["a", "a", "a", "b", None]), clock,
                     rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "seq long, k string, clock long, v long")
    last, want = {}, {}
    for seq, key, at, value in rows:
        before, total, start = last.get(key, (None, None, None))
        if before is None or at - before >= 10:
            total, start = None, seq
        total = total if value is None else (total or 0) + value
        last[key] = at, total, start
        want[seq] = total, start
    specs = [Running("total", "sum", F.col("v")), Running("start", "min", F.col("seq"))]
    for span in (1, 7, 1000, None):
        got = running_since_pause(df, ["k"], ["seq"], "clock", 10, specs, span=span).collect()
        assert {r["seq"]: (r["total"], r["start"]) for r in got} == want
