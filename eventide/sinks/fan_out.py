"""One stream, several labelled outputs, computed once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

# A target receives the (persisted) batch and its id.
Target = Callable[[DataFrame, int], None]


def fan_out(targets: Mapping[str, Target]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that persists the batch once and feeds every target.

    Each target gets the same cached rows, so the batch's upstream plan runs
    once however many outputs there are.  Targets should be idempotent per
    batch id (e.g. ``BatchFolder`` or ``LatestRows``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for label, target in targets.items():
                target(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def console_target(label: str) -> Target:
    """A progress line on the console: label, batch id and row count of each batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"[{label}] batch {batch_id}: {batch.count()} rows")

    return show
