"""Keyed state in streams: running values per key with ``transformWithStateInPandas``.

The batch forms of these operators (``operators.ordered`` and
``operators.state``) compute over whole tables; these are their stream forms.
Each processor keeps a small state per key in Spark's RocksDB state store,
sorts the key's rows of a micro-batch by ``seq`` (a key's rows may arrive in
several Arrow chunks) and folds them onto the state, emitting one row per
input row.  The stream equals the batch result when micro-batches arrive in
``seq`` order (e.g. files of rising ``seq``).

A key's rows of one micro-batch are processed by one task; the micro-batch
size (``maxFilesPerTrigger``) bounds that work for a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventide.streaming.runner import ROCKSDB_PROVIDER


def use_rocksdb_state(spark) -> None:
    """Keyed-state streams need the RocksDB state store (set before the query starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _sorted_rows(rows: Iterator[pd.DataFrame], seq: str) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(seq, kind="mergesort")


class RunningCount(StatefulProcessor):
    """Number of the key's rows so far, emitted on every row."""

    def __init__(self, key: str, seq: str = "seq", name: str = "count"):
        self.key, self.seq, self.name = key, seq, name

    def init(self, handle) -> None:
        self.state = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        start = self.state.get()[0] if self.state.exists() else 0
        counts = start + np.arange(1, len(pdf) + 1, dtype=np.int64)
        self.state.update((int(counts[-1]),))
        yield pd.DataFrame({self.seq: pdf[self.seq].to_numpy(), self.key: key[0],
                            self.name: counts})

    def close(self) -> None:
        return None


class LastValues(StatefulProcessor):
    """The key's last ``n`` values up to each row, oldest first; the state keeps ``n``."""

    def __init__(self, key: str, value: str, n: int, seq: str = "seq", name: str = "values"):
        self.key, self.value, self.n, self.seq, self.name = key, value, n, seq, name

    def init(self, handle) -> None:
        self.state = handle.getValueState("last", "items array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        prior = list(self.state.get()[0]) if self.state.exists() else []
        values = prior + pdf[self.value].tolist()
        base = len(prior)
        lists = [values[max(0, base + i + 1 - self.n): base + i + 1] for i in range(len(pdf))]
        self.state.update((values[-self.n:],))
        yield pd.DataFrame({self.seq: pdf[self.seq].to_numpy(), self.key: key[0],
                            self.name: lists})

    def close(self) -> None:
        return None


class ExpiringSum(StatefulProcessor):
    """Running sum per key that restarts once ``ttl_us`` of the clock passes without a row.

    ``clock`` is microseconds since the epoch (e.g. ``epoch_us(ingest_ts)``).
    The state is the running total and the clock of the key's last row.
    """

    def __init__(self, key: str, value: str, clock: str, ttl_us: int, seq: str = "seq",
                 name: str = "running"):
        self.key, self.value, self.clock, self.ttl = key, value, clock, ttl_us
        self.seq, self.name = seq, name

    def init(self, handle) -> None:
        self.state = handle.getValueState("sum", "total double, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        clocks = pdf[self.clock].to_numpy(dtype=np.int64)
        values = pdf[self.value].to_numpy(dtype=np.float64)
        total, last = self.state.get() if self.state.exists() else (0.0, None)
        previous = np.concatenate([[clocks[0] if last is None else last], clocks[:-1]])
        restart = (clocks - previous) >= self.ttl
        if last is None:
            restart[0] = True
        run = np.cumsum(restart)
        sums = pd.Series(values).groupby(run).cumsum().to_numpy()
        if not restart[0]:
            sums[run == 0] += total
        self.state.update((float(sums[-1]), int(clocks[-1])))
        yield pd.DataFrame({self.seq: pdf[self.seq].to_numpy(), self.key: key[0],
                            self.value: values, self.name: sums})

    def close(self) -> None:
        return None


class RecentValues(StatefulProcessor):
    """The key's values written less than ``ttl_us`` ago on the clock, oldest first.

    Each element expires on its own; the state holds only live elements.
    """

    def __init__(self, key: str, value: str, clock: str, ttl_us: int, seq: str = "seq",
                 name: str = "values"):
        self.key, self.value, self.clock, self.ttl = key, value, clock, ttl_us
        self.seq, self.name = seq, name

    def init(self, handle) -> None:
        self.state = handle.getValueState(
            "recent", "items array<struct<clock: long, value: string>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        live = [(r["clock"], r["value"]) for r in self.state.get()[0]] if self.state.exists() \
            else []
        lists = []
        for clock, value in zip(pdf[self.clock].tolist(), pdf[self.value].tolist()):
            live = [(c, v) for c, v in live if clock - c < self.ttl]
            live.append((clock, value))
            lists.append([v for _, v in live])
        self.state.update(([{"clock": c, "value": v} for c, v in live],))
        yield pd.DataFrame({self.seq: pdf[self.seq].to_numpy(), self.key: key[0],
                            self.name: lists})

    def close(self) -> None:
        return None


def keyed_fold(stream: DataFrame, key: str, processor: StatefulProcessor,
               output_schema: str) -> DataFrame:
    """Apply ``processor`` per ``key`` to a stream; one output row per input row.

    ``key`` must be non-null: rows with a NULL key have to be routed around
    the processor by the caller (with a NULL grouping key, state was seen to
    mix between keys).
    """
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode="Append",
        timeMode="None")


class ChangelogJoin(StatefulProcessor):
    """Facts joined to a dimension changed by a change stream, per dimension key.

    Input rows are facts (``is_change`` false) and changes of one key; in
    ``seq`` order, a change with op ``delete_op`` removes the key and any other
    op sets its value (NULL included); each fact is emitted with the value the
    key held just before it.  The state is the key's current value.
    """

    def __init__(self, fact_cols: list[str], key: str, value: str, name: str,
                 seq: str = "seq", delete_op: str = "DELETE"):
        self.fact_cols, self.key, self.value, self.name = fact_cols, key, value, name
        self.seq, self.delete_op = seq, delete_op

    def init(self, handle) -> None:
        self.state = handle.getValueState("dim", "present boolean, value string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        present, value = self.state.get() if self.state.exists() else (False, None)
        names = []
        for is_change, op, new_value in zip(pdf["is_change"].tolist(), pdf["op"].tolist(),
                                            pdf[self.value].tolist()):
            if is_change:
                present, value = (False, None) if op == self.delete_op else (True, new_value)
            else:
                names.append(value if present and key[0] is not None else None)
        self.state.update((bool(present), value))
        if names:
            out = pdf[~pdf["is_change"].astype(bool)][self.fact_cols].reset_index(drop=True)
            out[self.name] = pd.Series(names, dtype=object)
            yield out

    def close(self) -> None:
        return None


class CountBlocks(StatefulProcessor):
    """Consecutive blocks of ``size`` rows per key in ``seq`` order, emitted when full.

    The state is only the unfinished block: its number, row count, first and
    last ``seq`` and the running sum of ``value`` (NULL while all are NULL).
    """

    def __init__(self, key: str, value: str, size: int, seq: str = "seq"):
        self.key, self.value, self.size, self.seq = key, value, size, seq

    def init(self, handle) -> None:
        self.state = handle.getValueState(
            "block", "block long, n int, first long, last long, total double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        block, n, first, last, total = (self.state.get() if self.state.exists()
                                        else (1, 0, None, None, None))
        done = []
        for seq, value in zip(pdf[self.seq].tolist(), pdf[self.value].tolist()):
            first = seq if n == 0 else first
            last, n = seq, n + 1
            if value is not None and not pd.isna(value):
                total = value if total is None else total + value
            if n == self.size:
                done.append((key[0], block, first, last, total))
                block, n, first, last, total = block + 1, 0, None, None, None
        self.state.update((block, n, first, last, total))
        if done:
            yield pd.DataFrame(done, columns=[self.key, "block", "first_seq", "last_seq",
                                              self.value])

    def close(self) -> None:
        return None


class ExpiringSubtotals(StatefulProcessor):
    """Per outer key, running totals of inner keys that expire after ``ttl_us``
    without a row, and on every row the sum over the inner keys still live.

    The state is the outer key's live inner keys with (total, clock of last
    row); an inner key whose last row is ``ttl_us`` or more older than the
    current row has expired and is dropped.  ``clock`` must not fall as ``seq``
    rises.
    """

    def __init__(self, outer: str, inner: str, value: str, clock: str, ttl_us: int,
                 seq: str = "seq", inner_name: str = "inner_total",
                 outer_name: str = "outer_total"):
        self.outer, self.inner, self.value, self.clock, self.ttl = outer, inner, value, clock, ttl_us
        self.seq, self.inner_name, self.outer_name = seq, inner_name, outer_name

    def init(self, handle) -> None:
        self.state = handle.getValueState(
            "live", "items array<struct<k: string, total: double, last: long>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows, self.seq)
        live = ({r["k"]: (r["total"], r["last"]) for r in self.state.get()[0]}
                if self.state.exists() else {})
        inner_totals, outer_totals = [], []
        for inner, value, clock in zip(pdf[self.inner].tolist(), pdf[self.value].tolist(),
                                       pdf[self.clock].tolist()):
            live = {k: v for k, v in live.items() if clock - v[1] < self.ttl}
            total = live[inner][0] + value if inner in live else value
            live[inner] = (total, clock)
            inner_totals.append(total)
            outer_totals.append(sum(t for t, _ in live.values()))
        self.state.update(([{"k": k, "total": t, "last": c} for k, (t, c) in live.items()],))
        yield pd.DataFrame({self.seq: pdf[self.seq].to_numpy(), self.outer: key[0],
                            self.inner: pdf[self.inner].to_numpy(),
                            self.inner_name: inner_totals, self.outer_name: outer_totals})

    def close(self) -> None:
        return None
