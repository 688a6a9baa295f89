"""Small hand-made cases with known answers, and laws that must hold on the tables.

All rows built in this file are made up for the tests.
"""

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from eventide.plans import ads, games, items, sales, topics
from eventide.sources.tables import SCHEMAS, read_table

T0 = datetime(2026, 3, 2)


def _at(ms):
    return T0 + timedelta(milliseconds=ms)


def _frame(spark, table, rows):
    """A DataFrame of ``table``'s schema from partial dicts (missing columns NULL)."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


# --------------------------------------------------------------- small cases

def test_hot_items_six_windows(spark):
    acts = [dict(seq=i, ts=_at(ms), uid="u", event="view", pid=p, cid="c", ingest_ts=_at(ms))
            for i, (ms, p) in enumerate([(1000, "p1"), (3000, "p1"), (5000, "p2"),
                                         (6000, "p2"), (7000, "p2")])]
    got = items.hot_items(_frame(spark, "item_actions", acts)).collect()
    starts = sorted({r["window_start"] for r in got})
    assert len(starts) == 6 and starts[-1] == T0
    for start in starts:
        ranked = sorted((r["ord"], r["pid"], r["counts"]) for r in got if r["window_start"] == start)
        assert ranked == [(1, "p2", 3), (2, "p1", 2)]


def test_cube_and_grouping_sets(spark):
    rows = _frame(spark, "product_sales", [
        dict(seq=1, pid="a", brand="phone", cid="X", money=1000.0),
        dict(seq=2, pid="b", brand="phone", cid="Y", money=2000.0),
        dict(seq=3, pid="c", brand="laptop", cid="X", money=5000.0)])
    cube = {(r["brand"], r["cid"], r["grouping_id"]): r["money"]
            for r in sales.sales_cube(rows).collect()}
    assert len(cube) == 8
    assert cube[("NULL", "X", 2)] == 6000.0 and cube[("phone", "NULL", 1)] == 3000.0
    assert cube[("NULL", "NULL", 3)] == 8000.0
    assert len(sales.sales_sets(rows).collect()) == 7


def test_cumulate_windows(spark):
    events = _frame(spark, "ad_events", [dict(seq=i, ingest_ts=_at(ms), aid="a", eid="view")
                                         for i, ms in enumerate([1000, 12000, 12500, 61000])])
    got = ads.cumulate_pv(events).collect()
    first = sorted((r["window_end"] - T0, r["pv"]) for r in got if r["window_start"] == T0)
    assert [pv for _, pv in first] == [1, 3, 3, 3, 3, 3]


def test_late_rows_only_after_window_closed(spark):
    acts = _frame(spark, "item_actions", [dict(seq=i, ts=_at(ms), pid="p", uid="u")
                                          for i, ms in enumerate([1000, 7000, 2000, 6000])])
    counts, late = items.late_actions(acts)
    assert [r["ts"] for r in late.collect()] == [_at(2000)]
    assert sum(r["actions"] for r in counts.collect()) == 3


def test_side_outputs(spark):
    msgs = _frame(spark, "topic_records", [
        dict(seq=i, topic="numbers", kafka_partition=0, kafka_offset=i, value=v)
        for i, v in enumerate(["1", "2", "a", "-3", " 15", "0.5", "+4", "2147483648", ""])])
    main, sides = topics.tagged_numbers(msgs)
    tags = [r["tag"] for r in main.orderBy("seq").collect()]
    assert tags == ["odd", "even", "text", "odd", "text", "text", "even", "text", "text"]
    assert sum(side.count() for side in sides.values()) == main.count()
    assert [r["n"] for r in topics.even_numbers(msgs).orderBy("seq").collect()] == [2, 4]


def test_user_rows_lenient_fields(spark):
    msgs = _frame(spark, "topic_records", [
        dict(seq=i, topic="user-rows", kafka_partition=0, kafka_offset=i, value=v)
        for i, v in enumerate(["7,kalo,abc", "error", "7,kalo", "8,mia,30,extra"])])
    got = [(r["id"], r["name"], r["age"]) for r in topics.user_rows(msgs).orderBy(
        "kafka_offset").collect()]
    assert got == [(7, "kalo", None), (None, None, None), (7, "kalo", None), (8, "mia", 30)]
    valid, bad = topics.valid_user_rows(msgs)
    assert [r["id"] for r in valid.collect()] == [8] and bad.count() == 3


def test_tokens_and_relay_upper_case(spark):
    msgs = _frame(spark, "topic_records", [
        dict(seq=1, topic="lines", kafka_partition=0, kafka_offset=1, value=",a b,,Spark spark "),
        dict(seq=2, topic="lines", kafka_partition=0, kafka_offset=2, value="error here"),
        dict(seq=3, topic="user-rows", kafka_partition=0, kafka_offset=3, value="straße"),
        dict(seq=4, topic="user-rows", kafka_partition=0, kafka_offset=3, value="straße"),
        dict(seq=5, topic="user-rows", kafka_partition=0, kafka_offset=4, value="error")])
    words = {r["word"]: r["n"] for r in topics.word_counts(msgs).collect()}
    assert words == {"a": 1, "b": 1, "Spark": 1, "spark": 1, "error": 1, "here": 1}
    out, aside = topics.relay_messages(msgs)
    assert sorted(r["out_value"] for r in out.collect()) == [",a b,,Spark spark ", "STRASSE"]
    assert [r["value"] for r in aside.collect()] == ["error"]


def test_hourly_counts_restart_after_ttl(spark):
    rows = [dict(seq=1, ts=_at(0), ingest_ts=_at(0), aid="a", eid="view"),
            dict(seq=2, ts=_at(1000), ingest_ts=_at(1000), aid="a", eid="view"),
            dict(seq=3, ts=_at(2000), ingest_ts=_at(1000 + 2 * 3600 * 1000), aid="a", eid="view")]
    got = ads.hourly_counts(_frame(spark, "ad_events", rows)).collect()
    assert [(r["hash_key"], r["field"], r["value"]) for r in got] == [
        ("a-view", "2026-03-02 00", 1)]


# ------------------------------------------------------------- table laws

def test_repartition_by_product_colocates(spark, sf001):
    got = items.actions_repartition_by_product(spark, sf001).collect()
    parts = {}
    for r in got:
        parts.setdefault(r["pid"], set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values())
    assert len(got) == read_table(spark, sf001, "item_actions").count()


def test_rebalance_spreads_evenly(spark, sf001):
    counts = [r["count"] for r in items.actions_rebalance(spark, sf001, 8).groupBy("part")
              .count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 0.05 * sum(counts)


def test_payments_custom_placement(spark, sf001):
    got = games.payments_partition_custom(spark, sf001).collect()
    want = {"g01": 1, "g02": 2, "g03": 3}
    assert all(r["part"] == want.get(r["gid"], 0) for r in got)


def test_uv_approx_error_bounds(spark, sf001):
    exact = {(r["aid"], r["eid"]): r["uv"] for r in ads.ad_pv_uv_table(spark, sf001).collect()}
    for job in (ads.ad_uv_approx, ads.ad_uv_approx_stream):
        approx = {(r["aid"], r["eid"]): r["uv_approx"] for r in job(spark, sf001).collect()}
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.2 * exact[k] + 2 for k in exact)
        close = sum(abs(approx[k] - exact[k]) <= 0.1 * exact[k] + 2 for k in exact)
        assert close >= 0.99 * len(exact)


def test_city_ttl_totals_match_row_model(spark, odd):
    df = read_table(spark, odd, "city_incomes")
    got = {r["seq"]: r for r in sales.city_income_ttl_totals(spark, odd).collect()}
    rows = sorted((r for r in df.collect() if r["province"] is not None and r["city"] is not None
                   and r["money"] is not None), key=lambda r: r["seq"])
    ttl = timedelta(seconds=30)
    cities = {}
    for r in rows:
        key = (r["province"], r["city"])
        total, last = cities.get(key, (0.0, None))
        if last is None or r["ingest_ts"] - last >= ttl:
            total = 0.0
        cities[key] = (total + r["money"], r["ingest_ts"])
        live = sum(t for (p, _), (t, seen) in cities.items()
                   if p == r["province"] and r["ingest_ts"] - seen < ttl)
        g = got[r["seq"]]
        assert abs(g["city_total"] - cities[key][0]) < 1e-6
        assert abs(g["province_total"] - live) < 1e-6, (r["seq"], g["province_total"], live)
    assert len(got) == len(rows)


def test_late_split_partitions_input(spark, sf001):
    acts = read_table(spark, sf001, "item_actions")
    counts, late = items.late_actions(acts)
    on_time = counts.agg(F.sum("actions")).first()[0]
    assert on_time + late.count() == acts.where(F.col("pid").isNotNull()).count()


def test_data_folder_from_environment():
    assert os.environ.get("TEST_DATA_DIR")


def test_numbers_and_objects_must_end_the_text(spark):
    rows = [dict(seq=i, topic="numbers", kafka_partition=0, kafka_offset=i, msg_ts=T0, value=v)
            for i, v in enumerate(["12", "12\n", "+4", " 4"])]
    main, _ = topics.tagged_numbers(_frame(spark, "topic_records", rows))
    assert {r["seq"]: r["tag"] for r in main.collect()} == {0: "even", 1: "text", 2: "even", 3: "text"}
    texts = ['{"id": "1"}', '{"id": "2"} x', '{"id": "3"}}', '{"id": "4"}, {"id": "5"}',
             '{"id": "6"}]', '[{"id": "7"}]', ' {"id": "8"} ']
    rows = [dict(seq=i, topic="user-profiles", kafka_partition=0, kafka_offset=i, msg_ts=T0,
                 value=v) for i, v in enumerate(texts)]
    got = topics.user_profiles(_frame(spark, "topic_records", rows)).collect()
    assert sorted(r["id"] for r in got) == ["1", "8"]


def test_hour_is_that_of_the_event_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # 02:30 does not exist there on this day
        rows = [dict(seq=1, ts=datetime(2026, 3, 8, 2, 30), uid="u", aid="a", eid="view", ingest_ts=T0)]
        got = ads.hourly_counts(_frame(spark, "ad_events", rows)).collect()
        assert [r["field"] for r in got] == ["2026-03-08 02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_last_row_without_user_still_moves_the_final_watermark(spark):
    acts = [dict(seq=i, ts=_at(ms), uid=u) for i, (ms, u) in enumerate([(0, "u"), (1000, "u"), (20000, None)])]
    got = items.user_timers(_frame(spark, "item_actions", acts)).collect()
    assert [(r["uid"], r["fire_time"]) for r in got] == [("u", _at(10000))]


def test_watermark_over_a_hundred_source_partitions(spark):
    from eventide.operators.late import with_watermark_column
    rows = [(i, _at(1000 * i), i % 100) for i in range(250)]
    frame = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, part int")
    got = {r["seq"]: r["watermark"] for r in
           with_watermark_column(frame, "ts", "seq", partition_col="part").collect()}
    assert all((got[i] is None) if i < 100 else (got[i] == _at(1000 * (i - 100))) for i in range(250))
