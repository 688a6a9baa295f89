"""Reports and cleaning on a few made-up rows, with the cases that the tables hold rarely."""

from datetime import datetime, timedelta

import pyarrow as pa

from eventide.plans import ads, items, reports
from eventide.sources.text_folder import text_line_stream

START = datetime(2024, 1, 1)


def _at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_installs_go_to_the_latest_click_before_them(spark):
    rows = [(1, "u", "a1", "click", _at(1)), (2, "u", "x", "install", _at(2)),
            (3, "u", "a2", "click", _at(3)), (4, "u", "x", "install", _at(3)),
            (5, "u", "a0", "click", _at(0)),  # arrives late
            (6, "u", "x", "install", _at(0.5)), (7, None, "x", "install", _at(9)),
            (8, None, "a3", "click", _at(8)), (9, "u", None, "click", _at(3)),
            (10, "v", "a1", "Click", _at(1)), (11, "v", "x", "install", _at(2)),
            (12, "u", "a4", "click", _at(3))]
    events = spark.createDataFrame(rows, "seq long, uid string, aid string, eid string, ts timestamp_ntz")
    got = {r["seq"]: (r["click_seq"], r["click_aid"]) for r in ads.attributed_installs(events).collect()}
    assert got == {2: (1, "a1"), 4: (12, "a4"), 6: (5, "a0"), 7: (None, None), 11: (None, None)}


def test_actions_get_one_spelling_and_resent_ones_stay_once(spark):
    rows = [(3, "u", " view", "p", None, _at(1)), (1, "u", "View", "p", None, _at(1)),
            (2, "u", "view", "p", None, _at(1)), (4, "u", "ADDCART ", "p", "c", _at(1)),
            (5, "u", "\tview", "p", None, _at(1)), (6, None, "view", "p", None, _at(1)),
            (7, "u", "view", None, None, _at(1)), (8, "u", None, "p", None, _at(1)),
            (9, "u", "vİew", "p", None, _at(1))]
    actions = spark.createDataFrame(
        [(*row, row[-1]) for row in rows],
        "seq long, uid string, event string, pid string, cid string, ts timestamp_ntz, ingest_ts timestamp_ntz")
    clean, set_aside = items.cleaned_actions(actions)
    assert {(r["seq"], r["event"], r["copies"]) for r in clean.collect()} == {(1, "view", 3), (4, "addCart", 1)}
    assert {r["seq"]: r["reason"] for r in set_aside.collect()} == {
        5: "unknown event", 6: "no user", 7: "no product", 8: "no event", 9: "unknown event"}


def test_products_of_a_heavy_buyer_meet_across_slots(spark, monkeypatch):
    monkeypatch.setattr(reports, "PRODUCTS_AT_ONCE", 3)
    basket = {"heavy": [f"p{i}" for i in range(10)], "u1": ["p1", "p9"], "u2": ["p9", "p1", "p1"], "u3": ["p5"]}
    actions = spark.createDataFrame([(u, p, "pay") for u, many in basket.items() for p in many] + [("u3", "p1", "view")],
                                    "uid string, pid string, event string")
    got = {}
    for row in reports.bought_together(actions, 20).orderBy("ord").collect():
        got.setdefault(row["pid"], []).append((row["other_pid"], row["buyers"]))
    for pid in basket["heavy"]:
        others = [(o, sum(pid in b and o in b for b in basket.values())) for o in basket["heavy"] if o != pid]
        assert got[pid] == sorted(others, key=lambda pair: (-pair[1], pair[0]))


def test_many_pairs_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "PAIRS_AT_ONCE", 20)
    rows = [("heavy", f"p{i}", "pay") for i in range(10)] + [("u", "p2", "pay"), ("u", "p7", "pay")]
    found = reports.bought_together(spark.createDataFrame(rows, "uid string, pid string, event string"), 1)
    assert found.rdd.getNumPartitions() == 6  # 10 * 10 + 2 * 2 pairs
    best = {f"p{i}": ("p0" if i else "p1", 1) for i in range(10)} | {"p2": ("p7", 2), "p7": ("p2", 2)}
    assert {r["pid"]: (r["other_pid"], r["buyers"]) for r in found.collect()} == best


def test_partners_add_up_over_pieces(monkeypatch):
    monkeypatch.setattr(reports, "PAIRS_MADE", 3)
    baskets = [["a", "b", "c"], ["c", "a"], ["\uffff", "a"], ["\U0001f600", "a"]]
    batches = [pa.RecordBatch.from_pydict({"pids": [b], "others": [b]}) for b in baskets]
    found, = reports.ranked_partners(iter([*batches, batches[0].slice(0, 0)]), 3)
    got = [tuple(row.values()) for row in found.to_pylist()]
    assert [row for row in got if row[0] == "a"] == [("a", 1, "c", 2), ("a", 2, "b", 1), ("a", 3, "\uffff", 1)]
    assert [row for row in got if row[0] == "c"] == [("c", 1, "a", 2), ("c", 2, "b", 1)]


def test_delays_are_exact_lags(spark):
    times = {1: 10, 2: 4, 3: 12, 4: 11}
    stream = spark.createDataFrame([(seq, _at(at)) for seq, at in [*times.items(), (2, 4)]], "seq long, ts timestamp_ntz")
    row, = reports.watermark_delays({"a": stream, "empty": stream.limit(0)}).collect()
    assert tuple(row) == ("a", 4, 2, 6_000_000, 6_000_000, 6_000_000, 6_000_000)


def test_a_backlog_of_text_comes_in_bounded_batches(spark, tmp_path):
    for i in range(6):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{i}.txt").write_text(f"line {i}\n" * 10)
    stream = text_line_stream(spark, str(tmp_path / "in"), max_bytes_per_trigger=150)
    sizes = []
    query = (stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
             .option("checkpointLocation", str(tmp_path / "job")).trigger(availableNow=True).start())
    query.awaitTermination(60)
    assert sum(sizes) == 60
    assert max(sizes) <= 20
