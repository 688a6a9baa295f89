"""Declared schemas of the event tables and their batch and stream readers.

Schemas are declared, never inferred: a stream job must not change shape
because one file is odd.  Event times are ``TIMESTAMP_NTZ`` wall-clock values
read as UTC; ``seq`` is the arrival order and ``ingest_ts`` the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _I, _D, _T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "item_actions": _schema(("seq", _L), ("ts", _T), ("uid", _S), ("event", _S),
                            ("pid", _S), ("cid", _S), ("ingest_ts", _T)),
    "ad_events": _schema(("seq", _L), ("ts", _T), ("uid", _S), ("aid", _S), ("eid", _S),
                         ("ingest_ts", _T)),
    "game_payments": _schema(("seq", _L), ("ts", _T), ("gid", _S), ("zid", _S), ("uid", _S),
                             ("money", _D), ("ingest_ts", _T)),
    "order_headers": _schema(("seq", _L), ("ts", _T), ("oid", _S), ("status", _S),
                             ("total", _D), ("ingest_ts", _T)),
    "order_details": _schema(("seq", _L), ("ts", _T), ("did", _S), ("oid", _S),
                             ("category", _S), ("price", _D), ("qty", _I), ("ingest_ts", _T)),
    "order_facts": _schema(("seq", _L), ("ts", _T), ("oid", _S), ("cid", _L), ("money", _D),
                           ("ingest_ts", _T)),
    "categories": _schema(("id", _L), ("name", _S)),
    "category_changes": _schema(("seq", _L), ("ts", _T), ("op", _S), ("id", _I), ("name", _S),
                                ("ingest_ts", _T)),
    "city_incomes": _schema(("seq", _L), ("ts", _T), ("province", _S), ("city", _S),
                            ("money", _D), ("ingest_ts", _T)),
    "product_sales": _schema(("seq", _L), ("ts", _T), ("pid", _S), ("cid", _S), ("brand", _S),
                             ("money", _D), ("ingest_ts", _T)),
    "topic_records": _schema(("seq", _L), ("topic", _S), ("kafka_partition", _I),
                             ("kafka_offset", _L), ("msg_ts", _T), ("msg_key", _S),
                             ("value", _S)),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Bytes of files that one micro-batch reads, so that a backlog comes in several.
MAX_BATCH_BYTES = 16 << 30


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table: each Parquet file that appears is read once.

    The path is given as a one-file glob so that a table stored as a single
    file and a table stored as a folder of files both work as stream sources.
    A micro-batch takes about MAX_BATCH_BYTES of files, oldest first; jobs that
    depend on arrival order need the files written in that order.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
