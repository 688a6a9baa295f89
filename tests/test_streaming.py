"""Stream jobs across stops and restarts: the result after the last run equals
one uninterrupted run, and a rerun without new input changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import ads, custom, games, items, order_streams, sales, topics
from eventide.sinks.latest_rows import LatestRows
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import jobs
from eventide.streaming.runner import foreach_batch, run_available

from tests.oracle import assert_same


def _drops(spark, source, table, folder, mixed=False):
    """Split ``table`` into two file drops under ``folder``: at its median seq, or, if
    ``mixed``, so that both hold rows of all arrival times."""
    rows = read_table(spark, source, table)
    target = os.path.join(folder, f"{table}.parquet")
    if mixed:
        late = F.pmod(F.xxhash64("seq"), F.lit(2)) == 0
        return target, rows.where(late), rows.where(~late)
    mid = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    target = os.path.join(folder, f"{table}.parquet")
    first = rows.where(F.col("seq") <= mid)
    second = rows.where(F.col("seq") > mid)
    return target, first, second


def _restart_case(spark, sf0001, table, job, batch, mixed=False):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, first, second = _drops(spark, sf0001, table, folder, mixed)
    first.write.parquet(target)
    after_first = job(spark, folder, work_dir=work).collect()
    assert_same(after_first, batch(first).collect())
    second.write.mode("append").parquet(target)
    after_second = job(spark, folder, work_dir=work).collect()
    everything = read_table(spark, folder, table)
    assert_same(after_second, batch(everything).collect())
    again = job(spark, folder, work_dir=work).collect()
    assert_same(again, after_second)


def test_game_income_resumes(spark, sf0001):
    _restart_case(spark, sf0001, "game_payments", games.game_income_resumable, games.game_income,
                  mixed=True)


def test_pv_uv_upsert_resumes_without_double_counting(spark, sf0001):
    _restart_case(spark, sf0001, "ad_events", ads.ad_pv_uv_upsert, ads.ad_pv_uv,
                  mixed=True)


def test_top_n_table_revises_ranks(spark, sf0001):
    _restart_case(spark, sf0001, "game_payments", games.game_income_top_n, games.zone_top_n,
                  mixed=True)


def test_salted_upsert_equals_plain_sum(spark, sf0001):
    _restart_case(spark, sf0001, "game_payments", games.game_income_salted_upsert,
                  games.salted_zone_income,
                  mixed=True)


def test_cube_upsert_resumes(spark, sf0001):
    _restart_case(spark, sf0001, "product_sales", sales.sales_cube_upsert, sales.sales_cube,
                  mixed=True)


def test_word_count_hash_resumes(spark, sf0001):
    _restart_case(spark, sf0001, "topic_records", topics.word_count_kv, topics.word_count_hash)


def test_non_view_log_appends_each_row_once(spark, sf0001):
    _restart_case(spark, sf0001, "ad_events", ads.ad_non_view_append, ads.non_view_events)


def test_user_rows_inserted_once_despite_redelivery(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, first, second = _drops(spark, sf0001, "topic_records", folder)
    first.write.parquet(target)
    topics.user_rows_exactly_once(spark, folder, work_dir=work)
    # the second drop re-sends every message of the first one
    second.unionByName(first).write.mode("append").parquet(target)
    got = topics.user_rows_exactly_once(spark, folder, work_dir=work).collect()
    want, _ = topics.valid_user_rows(read_table(spark, folder, "topic_records"))
    assert_same(got, want.collect())
    keys = [(r["kafka_partition"], r["kafka_offset"]) for r in got]
    assert len(keys) == len(set(keys))


def test_latest_rows_survive_replays_and_deletes(spark):
    table = LatestRows(spark, tempfile.mkdtemp(prefix="latest-"), ["k"])
    assert table.read() is None
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    changes = spark.createDataFrame([("a", 5), (None, 7)], "k string, v int")
    table.upsert(changes, 1)
    # the same batch again, as after a failure: nothing changes
    table.upsert(changes, 1)
    assert sorted(table.read().collect(), key=str) == sorted([("a", 5), ("b", 2), (None, 7)], key=str)
    table.upsert(spark.createDataFrame([("b", None, True)], "k string, v int, _delete boolean"), 2)
    assert sorted(table.read().collect(), key=str) == sorted([("a", 5), (None, 7)], key=str)
    assert table.read(before=1).count() == 2 and table.changed(0).count() == 2
    wanted = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert table.read(of=wanted).collect() == [("a", 5)]


def test_latest_rows_by_column_ignore_older_rows_of_later_batches(spark):
    table = LatestRows(spark, tempfile.mkdtemp(prefix="latest-"), ["k"], newest="seq")
    for batch_id, seq in enumerate((5, 9, 7)):
        table.upsert(spark.createDataFrame([("a", seq)], "k string, seq long"), batch_id)
    assert table.read().collect() == [("a", 9)]


def test_state_rows_are_written_without_a_lookup(spark, sf0001):
    """The state's total of rows, which costs a lookup for each row written, isn't kept."""
    counts = stream_table(spark, sf0001, "order_details").groupBy("oid").count()
    query = run_available(foreach_batch(counts, "update", lambda rows, _: rows.count()),
                          tempfile.mkdtemp(prefix="stream-work-"))
    state = next(p for p in query.recentProgress if p["numInputRows"])["stateOperators"][0]
    assert state["numRowsUpdated"] > 0 and state["numRowsTotal"] <= 0


def test_cached_names_are_never_revised(spark, sf0001):
    folder, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    for table in ("categories", "category_changes"):
        read_table(spark, sf0001, table).write.parquet(os.path.join(folder, f"{table}.parquet"))
    target, first, second = _drops(spark, sf0001, "order_facts", folder)
    first.write.parquet(target)
    before = order_streams.order_category_lookup_cached_stream(spark, folder, work_dir=work).collect()
    # Made up for the test: every name changes after the first orders were served.
    changes = read_table(spark, sf0001, "category_changes").withColumn("name", F.lit("renamed"))
    changes.write.mode("append").parquet(os.path.join(folder, "category_changes.parquet"))
    second.write.mode("append").parquet(target)
    after = order_streams.order_category_lookup_cached_stream(spark, folder, work_dir=work).collect()
    assert set(before) <= set(after) and len(after) == first.count() + second.count()


def test_side_outputs_are_written(spark, sf0001, tmp_path):
    main = topics.numbers_side_outputs(spark, sf0001, work_dir=str(tmp_path)).groupBy("tag").count().collect()
    sides = {tag: spark.read.parquet(f"{tmp_path}/numbers/tag={tag}").count() for tag in ("odd", "even", "text")}
    assert {r["tag"]: r["count"] for r in main} == sides and all(sides.values())
    late = items.item_late_rows(spark, sf0001, work_dir=str(tmp_path)).count()
    on_time = spark.read.parquet(f"{tmp_path}/on_time").agg(F.sum("actions")).first()[0]
    assert late and late + on_time == read_table(spark, sf0001, "item_actions").where("pid IS NOT NULL").count()


def test_custom_source_stream_reads_each_row_group_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, first, second = _drops(spark, sf0001, "topic_records", folder)
    first.coalesce(1).write.parquet(target)
    custom.custom_source_stream(spark, folder, work_dir=work)
    second.coalesce(1).write.mode("append").parquet(target)
    got = custom.custom_source_stream(spark, folder, work_dir=work)
    want = read_table(spark, folder, "topic_records")
    assert_same(got.select(*want.columns).collect(), want.collect())


def _stream_equals_batch(spark, sf0001, table, stream_job, batch_job):
    """Two file drops in rising seq, a restart in between; the stream's rows equal the
    batch job's rows over both drops."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, first, second = _drops(spark, sf0001, table, folder)
    first.coalesce(1).write.parquet(target)
    stream_job(spark, folder, work_dir=work)
    second.coalesce(1).write.mode("append").parquet(target)
    got = stream_job(spark, folder, work_dir=work).collect()
    assert_same(got, batch_job(spark, folder).collect())


def test_running_count_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "item_actions", items.item_user_running_count_stream,
                         items.item_user_running_count)


def test_last_actions_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "item_actions", items.item_user_last_actions_stream,
                         items.item_user_last_actions)


def test_recent_actions_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "item_actions", items.item_user_recent_actions_stream,
                         items.item_user_recent_actions)


def test_expiring_sum_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "product_sales", sales.sales_ttl_running_sum_stream,
                         sales.sales_ttl_running_sum)


def test_hot_items_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "item_actions", items.hot_items_top_n_stream,
                         items.hot_items_top_n)


def test_hot_items_stream_stores_each_action_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-work-")
    items.hot_items_top_n_stream(spark, sf0001, work_dir=work)
    counted = read_table(spark, sf0001, "item_actions").dropna(subset=["pid", "cid", "event"]).count()
    assert spark.read.parquet(f"{work}/panes").agg(F.sum("counts")).first()[0] == counted


def test_late_split_stream_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, first, second = _drops(spark, sf0001, "item_actions", folder)
    first.coalesce(1).write.parquet(target)
    items.late_actions_stream(spark, folder, work_dir=work)
    second.coalesce(1).write.mode("append").parquet(target)
    counts, late = items.late_actions_stream(spark, folder, work_dir=work)
    want_counts, want_late = items.late_actions(read_table(spark, folder, "item_actions"))
    assert_same(late.collect(), want_late.collect())
    assert_same(counts.collect(), want_counts.collect())
    again_counts, _ = items.late_actions_stream(spark, folder, work_dir=work)
    assert_same(again_counts.collect(), counts.collect())


def test_timers_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "item_actions", items.user_timers_stream,
                         items.item_event_time_timers)


def test_sliding_window_stream_equals_batch(spark, sf0001):
    def stream(spark, folder, work_dir):
        return ads.window_pv_stream(spark, folder, "ts", "30 s", "10 s", work_dir=work_dir)

    _stream_equals_batch(spark, sf0001, "ad_events", stream, ads.ad_event_time_sliding_pv)


def test_count_blocks_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "game_payments", games.game_count_window_sum_stream,
                         games.game_count_window_sum)


def test_expiring_subtotals_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "city_incomes", sales.city_income_ttl_totals_stream,
                         sales.city_income_ttl_totals)


def test_window_history_stream_equals_batch(spark, sf0001):
    _stream_equals_batch(spark, sf0001, "ad_events", ads.ad_window_history_total_stream,
                         ads.ad_window_history_total)


def test_hourly_counts_take_new_input_on_a_second_run(spark, sf0001):
    _restart_case(spark, sf0001, "ad_events", ads.ad_hourly_counts_kv,
                  lambda rows: ads.hourly_counts(rows))


@pytest.mark.parametrize("stream_job", [items.late_actions_stream, items.user_timers_stream])
def test_replayed_batches_change_nothing(spark, sf0001, monkeypatch, stream_job):
    """Every batch handler runs twice, as after a stop just before Spark records the batch."""
    def tables(out):
        return [t.collect() for t in (out if isinstance(out, tuple) else (out,))]

    want = tables(stream_job(spark, sf0001, work_dir=tempfile.mkdtemp(prefix="stream-work-")))

    def twice(stream, mode, handle):
        def run(batch, batch_id):
            handle(batch, batch_id)
            handle(batch, batch_id)
        return foreach_batch(stream, mode, run)

    monkeypatch.setattr(jobs, "foreach_batch", twice)
    got = tables(stream_job(spark, sf0001, work_dir=tempfile.mkdtemp(prefix="stream-work-")))
    for mine, theirs in zip(got, want, strict=True):
        assert theirs
        assert_same(mine, theirs)
