"""Restartable stream jobs.

Each job reads a streaming DataFrame, keeps its state in Spark's state store
under a checkpoint folder, and writes through a replay-safe sink.  Running a
job again with the same checkpoint resumes after the last committed
micro-batch, so "stop, add input, run again" gives the result of one
uninterrupted run, and a replayed micro-batch never counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.functions.time import duration_us, epoch_us, floor_time, from_epoch_us
from eventide.operators.grouping import labelled_cube
from eventide.operators.ordered import Running, running
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_sums, span_start, with_times, with_window
from eventide.sinks.batch_folder import BatchFolder
from eventide.sinks.latest_rows import DELETE_FLAG, LatestRows
from eventide.sinks.kv_hash import HashStore
from eventide.streaming.runner import foreach_batch, run_available


def aggregate_upsert(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     table: LatestRows, checkpoint: str) -> None:
    """Grouped aggregate over the whole stream, upserted into ``table`` by key.

    Update mode emits only the keys a micro-batch changed, with their new
    absolute values; upserting absolute values is idempotent.
    """
    agg = stream.groupBy(*keys).agg(*aggs)
    run_available(foreach_batch(agg, "update", table.upsert), checkpoint)


def pv_uv_upsert(events: DataFrame, keys: Sequence[str], user: str, table: LatestRows,
                 checkpoint: str) -> None:
    """Exact pv and uv per key, kept in ``table``.

    Streams cannot count distinct values directly.  The stream is split into
    one branch that counts every row and one that keeps only the first row of
    each (key, user) (streaming deduplication, whose state is spread over the
    cluster by key and user); a single aggregate then sums both.  No state
    holds a whole key's user set.
    """
    keys = list(keys)
    pv = events.select(*keys, F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    uv = (events.where(F.col(user).isNotNull()).dropDuplicates(keys + [user])
          .select(*keys, F.lit(0).alias("pv"), F.lit(1).alias("uv")))
    both = pv.unionByName(uv)
    aggregate_upsert(both, keys, [F.sum("pv").cast("long").alias("pv"),
                                  F.sum("uv").cast("long").alias("uv")], table, checkpoint)


def parts_upsert(parts: DataFrame, groups: Sequence[str], finish: Callable[[DataFrame], DataFrame],
                 partials: LatestRows, totals: LatestRows, checkpoint: str) -> None:
    """Keep an update-mode aggregate in ``partials``, and what ``finish`` makes of the parts
    of each group in ``totals``; a micro-batch finishes only the groups it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.upsert(batch, batch_id)
        touched = partials.changed(batch_id).select(*groups)
        totals.upsert(finish(partials.read(of=touched)), batch_id)

    run_available(foreach_batch(parts, "update", handle), checkpoint)


def salted_sum_upsert(stream: DataFrame, keys: Sequence[str], value: str, buckets: int,
                      partials: LatestRows, totals: LatestRows, checkpoint: str) -> None:
    """Two-stage salted sum: partial sums per (key, salt) in the stream's state, then
    per key in each micro-batch from the stored partials.

    The first stage spreads a hot key over ``buckets`` state partitions, and keeps
    that many sums per key.  Rows count whenever they arrive.
    """
    keys = list(keys)
    salted = (stream.withColumn("_salt", F.pmod(F.xxhash64(F.col("seq")), F.lit(buckets)))
              .groupBy(*keys, "_salt").agg(F.sum(value).alias("_part")))
    parts_upsert(salted, keys, lambda parts: parts.groupBy(*keys).agg(F.sum("_part").alias(value)),
                 partials, totals, checkpoint)


def ranked_upsert(agg: DataFrame, groups: Sequence[str], items: Sequence[str],
                  order: Sequence[Column], n: int, rank_col: str, totals: LatestRows,
                  ranking: LatestRows, checkpoint: str) -> None:
    """Keep an update-mode aggregate in ``totals`` and its Top-N per group in
    ``ranking`` (keyed by the groups and ``rank_col``).

    Each micro-batch upserts the changed totals, re-ranks only the groups it
    touched, and overwrites their ranks; ranks a group no longer fills are
    deleted, so no stale rank stays.
    """
    groups, items = list(groups), list(items)
    value_cols = [c for c in agg.columns if c not in groups + items]

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.upsert(batch, batch_id)
        touched = totals.changed(batch_id).select(*groups).distinct()
        current = totals.read(of=touched)
        ranked = top_n(current, groups, order, n, rank_col)
        slots = touched.withColumn(rank_col, F.explode(F.sequence(F.lit(1), F.lit(n))))
        rows = slots.join(ranked, groups + [rank_col], "left").withColumn(
            DELETE_FLAG, F.col(items[0]).isNull())
        ranking.upsert(rows.select(*groups, rank_col, *items, *value_cols, DELETE_FLAG),
                       batch_id)

    run_available(foreach_batch(agg, "update", handle), checkpoint)


def top_n_upsert(stream: DataFrame, group: str, item: str, value: str, n: int,
                 totals: LatestRows, ranking: LatestRows, checkpoint: str) -> None:
    """Totals per (group, item) and a ranking table keyed by (group, rank):
    value descending, NULL last, then item."""
    agg = stream.groupBy(group, item).agg(F.sum(value).alias(value))
    ranked_upsert(agg, [group], [item], [F.col(value).desc_nulls_last(), F.col(item).asc()], n,
                  "rank", totals, ranking, checkpoint)


def window_ranks_upsert(stream: DataFrame, time_col: str, size: str, slide: str,
                        keys: Sequence[str], item: str, n: int, rank_col: str,
                        panes: BatchFolder, ranking: LatestRows, checkpoint: str) -> None:
    """The ``n`` most frequent items per key and sliding window, kept in ``ranking``
    (keyed by ``window_start``, the keys and ``rank_col``).  ``slide`` must divide ``size``.

    A micro-batch adds its counts per pane of ``slide`` to ``panes`` and ranks the
    windows it touched from all panes stored up to it, so a row is counted once
    rather than once per window, and a replayed batch writes the same again.
    Counts only grow: a rank once filled stays filled, and is overwritten.
    """
    if duration_us(size) % duration_us(slide):
        raise ValueError("size must be a multiple of slide")
    keys = list(keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        panes.write(batch.groupBy(*keys, item, floor_time(time_col, slide).alias("pane"))
                    .agg(F.count(F.lit(1)).alias("counts")), batch_id)
        stored = panes.read().where(F.col("batch_id") <= batch_id)
        start = epoch_us("window_start")
        touched = with_window(stored.where(F.col("batch_id") == batch_id), "pane", size, slide).select(
            *keys, span_start(start, size).alias("span"), start.alias("start")).distinct()
        counts = sliding_sums(stored.withColumn("pane", epoch_us("pane")), size, slide, keys, [item], "counts",
                              of=touched if batch_id > 0 else None)  # the first batch touched all there is
        ranked = top_n(counts, [*keys, "span", "start"], [F.col("counts").desc(), F.col(item).asc()], n, rank_col)
        ranking.upsert(with_times(ranked, size), batch_id)

    run_available(foreach_batch(stream, "append", handle), checkpoint)


def cube_upsert(stream: DataFrame, dims: Sequence[str], aggs: Sequence[Column],
                table: LatestRows, checkpoint: str) -> None:
    """Labelled cube over the stream, kept in a table keyed by the dimensions and
    ``grouping_id`` so a real NULL never overwrites a subtotal."""
    cube = labelled_cube(stream, dims, aggs)
    run_available(foreach_batch(cube, "update", table.upsert), checkpoint)


def changelog_merge(changes: DataFrame, key: str, op: str, value: str, table: LatestRows,
                    checkpoint: str, delete_op: str = "DELETE") -> None:
    """Apply a change log to a keyed dimension table: per micro-batch, the latest
    change of each key (by ``seq``) upserts its value or deletes the key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy(key).agg(
            F.max(F.struct("seq", (F.col(op) == delete_op).alias("_del"),
                           F.col(value).alias("_val"))).alias("_l"))
        rows = last.select(F.col(key), F.col("_l._val").alias(value),
                           F.col("_l._del").alias(DELETE_FLAG))
        table.upsert(rows, batch_id)

    run_available(foreach_batch(changes, "append", handle), checkpoint)


def append_once(stream: DataFrame, folder: BatchFolder, checkpoint: str,
                dedupe_keys: Sequence[str] | None = None,
                quarantine: tuple[Column, BatchFolder] | None = None,
                columns: Sequence[str] | None = None,
                aside_columns: Sequence[str] | None = None) -> None:
    """Append the stream to ``folder`` exactly once per micro-batch.

    With ``dedupe_keys`` redelivered copies of a record (same keys) are
    dropped across the whole stream by Spark's streaming deduplication.  With
    ``quarantine = (is_bad, folder)``, rows where ``is_bad`` holds go to the
    second folder instead.  ``columns`` and ``aside_columns`` project what
    each folder stores.
    """
    rows = stream.dropDuplicates(list(dedupe_keys)) if dedupe_keys else stream
    if quarantine is not None:
        rows = rows.withColumn("_bad", F.coalesce(quarantine[0], F.lit(False)))

    def project(df: DataFrame, cols: Sequence[str] | None) -> DataFrame:
        return df.select(*cols) if cols else df.drop("_bad")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            folder.write(project(batch, columns), batch_id)
            return
        batch.persist()
        try:
            folder.write(project(batch.where(~F.col("_bad")), columns), batch_id)
            quarantine[1].write(project(batch.where(F.col("_bad")), aside_columns), batch_id)
        finally:
            batch.unpersist()

    run_available(foreach_batch(rows, "append", handle), checkpoint)


def stored_mark(marks: LatestRows, batch_id: int) -> int | None:
    """The largest event time that the batches before this one saw."""
    stored = marks.read(before=batch_id)
    row = stored.first() if stored is not None else None
    return row["hwm"] if row is not None else None


def late_split_stream(stream: DataFrame, key: str, time_col: str, seq: str, size_us: int,
                      delay_us: int, counts: LatestRows, late: BatchFolder, marks: LatestRows,
                      checkpoint: str) -> None:
    """Per-row late-data split in a stream, equal to the batch rule.

    A row's watermark is the largest event time of all rows before it in
    ``seq`` order, minus ``delay_us``: the high-water mark stored after the
    previous micro-batch, combined with the chunked running maximum inside
    the batch.  Rows whose tumbling window had closed go to ``late``; on-time
    rows are counted per (key, window) and added into ``counts``.  Rows with a
    NULL key only move the watermark.  A batch
    reads the mark and the counts as the batches before it left them, so a
    replayed batch writes the same rows again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hwm = stored_mark(marks, batch_id)
        rows = batch.withColumn("_t", epoch_us(time_col)).persist()
        tagged = None
        try:
            scanned = running(rows, [], [seq], [Running("_in", "max", F.col("_t"),
                                                        inclusive=False)])
            seen = F.greatest(F.col("_in"), F.lit(hwm).cast("long"))
            tagged = (scanned.withColumn("_wm", seen - delay_us)
                      .withColumn("_ws", F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us)))
                      .withColumn("_late", F.coalesce(F.col("_ws") + size_us <= F.col("_wm"),
                                                      F.lit(False)))
                      .withColumn("window_start", from_epoch_us(F.col("_ws")))
                      .withColumn("window_end", from_epoch_us(F.col("_ws") + size_us))
                      .persist())
            kept = tagged.where(F.col(key).isNotNull())
            late.write(kept.where(F.col("_late")).select(
                seq, key, time_col, "window_start",
                from_epoch_us(F.col("_wm")).alias("watermark")), batch_id)
            added = (kept.where(~F.col("_late"))
                     .groupBy(key, "window_start", "window_end")
                     .agg(F.count(F.lit(1)).alias("_inc")))
            before = counts.read(before=batch_id, of=added.select(key, "window_start"))
            if before is not None:
                added = (added.join(before.select(key, "window_start", "actions"),
                                    [key, "window_start"], "left"))
            else:
                added = added.withColumn("actions", F.lit(None).cast("long"))
            counts.upsert(added.select(key, "window_start", "window_end",
                                       (F.coalesce(F.col("actions"), F.lit(0)) + F.col("_inc"))
                                       .alias("actions")), batch_id)
            top = rows.agg(F.max("_t")).first()[0]
            new_mark = max(v for v in (hwm, top) if v is not None) if top is not None else hwm
            marks.upsert(rows.sparkSession.createDataFrame([(0, new_mark)],
                                                           "k int, hwm long"), batch_id)
        finally:
            if tagged is not None:
                tagged.unpersist()
            rows.unpersist()

    run_available(foreach_batch(stream, "append", handle), checkpoint)


def timers_stream(stream: DataFrame, key: str, time_col: str, seq: str, after_us: int,
                  pending: LatestRows, fired: BatchFolder, marks: LatestRows,
                  checkpoint: str) -> None:
    """Event-time timers in a stream, equal to the batch rule.

    Every row after the first sets a timer for its key at (its watermark +
    ``after_us``), its watermark being the largest earlier event time (stored
    high-water mark and earlier rows of the batch).  Timers wait in
    ``pending`` (keyed by key and time, so a timer set twice is one timer);
    when a micro-batch raises the high-water mark to or past a timer, the
    timer is written to ``fired`` once and removed from ``pending``.  A replayed
    batch reads mark and timers as they were before it, and so fires the same.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hwm = stored_mark(marks, batch_id)
        rows = batch.withColumn("_t", epoch_us(time_col)).persist()
        try:
            top = rows.agg(F.max("_t")).first()[0]
            new_mark = max(v for v in (hwm, top) if v is not None) if top is not None else hwm
            scanned = running(rows, [], [seq], [Running("_in", "max", F.col("_t"),
                                                        inclusive=False)])
            seen = F.greatest(F.col("_in"), F.lit(hwm).cast("long"))
            new = (scanned.where(seen.isNotNull())
                   .select(key, (seen + after_us).alias("fire")).distinct())
            waiting = pending.read(before=batch_id)
            due = F.col("fire") <= F.lit(new_mark).cast("long")
            old = (waiting.select(key, "fire") if waiting is not None
                   else new.where(F.lit(False)))
            fired.write(new.unionByName(old.where(due)).distinct().where(due).select(
                key, from_epoch_us(F.col("fire")).alias("fire_time")), batch_id)
            changes = (new.where(~due).withColumn(DELETE_FLAG, F.lit(False))
                       .unionByName(old.where(due).withColumn(DELETE_FLAG, F.lit(True))))
            pending.upsert(changes.dropDuplicates([key, "fire"]), batch_id)
            marks.upsert(rows.sparkSession.createDataFrame([(0, new_mark)], "k int, hwm long"),
                         batch_id)
        finally:
            rows.unpersist()

    run_available(foreach_batch(stream, "append", handle), checkpoint)


def sessions_upsert(stream: DataFrame, key: str, time_col: str, gap_us: int,
                    sums: dict[str, Column], table: LatestRows, checkpoint: str) -> None:
    """Keep sessions in ``table``, keyed by ``key`` and ``session_start``.

    A session ends ``gap_us`` after its last row; a row later than that starts a
    new one.  ``sums`` are added up over its rows.  A micro-batch first joins its
    own rows that are less than a gap apart, then merges these pieces with the
    stored sessions of the same keys, and writes only sessions that changed.
    """
    clock = epoch_us(time_col)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces = batch.groupBy(key, F.floor(clock / gap_us).alias("_part")).agg(
            F.min(clock).alias("_first"), F.max(clock).alias("_last"),
            *(F.sum(F.coalesce(value, F.lit(0))).cast("long").alias(name) for name, value in sums.items()))
        pieces = pieces.drop("_part").withColumn("_new", F.lit(True)).persist()
        merged = None
        try:
            stored = table.read(before=batch_id, of=pieces.select(key))
            if stored is not None:
                pieces_and_stored = pieces.unionByName(stored.select(
                    key, epoch_us("session_start").alias("_first"),
                    (epoch_us("session_end") - gap_us).alias("_last"), *sums, F.lit(False).alias("_new")))
            else:
                pieces_and_stored = pieces
            in_order = W.partitionBy(key).orderBy("_first", "_last")
            seen = F.max("_last").over(in_order.rowsBetween(W.unboundedPreceding, -1))
            starts = F.coalesce(F.col("_first") - seen > gap_us, F.lit(True))
            numbered = (pieces_and_stored.withColumn("_starts", starts.cast("int"))
                        .withColumn("_number", F.sum("_starts").over(in_order)))
            whole = W.partitionBy(key, "_number")
            merged = (numbered.withColumns({"_start": F.min("_first").over(whole),
                                            "_changed": F.max("_new").over(whole)})
                      .where("_changed").persist())
            sessions = merged.groupBy(key, F.col("_start")).agg(
                F.max("_last").alias("_last"), *(F.sum(name).alias(name) for name in sums))
            absorbed = merged.where(~F.col("_new") & (F.col("_first") != F.col("_start")))
            times = [from_epoch_us(F.col("_start")).alias("session_start"),
                     from_epoch_us(F.col("_last") + gap_us).alias("session_end")]
            table.upsert(
                sessions.select(key, *times, *sums, F.lit(False).alias(DELETE_FLAG)).unionByName(
                    absorbed.withColumn("_start", F.col("_first")).select(
                        key, *times, *sums, F.lit(True).alias(DELETE_FLAG))), batch_id)
        finally:
            if merged is not None:
                merged.unpersist()
            pieces.unpersist()

    run_available(foreach_batch(stream, "append", handle), checkpoint)


def hash_counts(stream: DataFrame, field: str, hash_key: str, store: HashStore,
                checkpoint: str) -> None:
    """Running count per ``field`` value, written as entries of one hash."""
    counts = stream.groupBy(F.col(field).alias("field")).agg(F.count(F.lit(1)).alias("value"))
    entries = counts.select(F.lit(hash_key).alias("hash_key"), "field", "value")
    run_available(foreach_batch(entries, "update", store.hset), checkpoint)


def read_or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    """``df``, or an empty DataFrame of ``schema`` when a sink has no rows yet."""
    return df if df is not None else spark.createDataFrame([], schema)
