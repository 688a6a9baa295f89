"""A user-written source: broker-style message logs stored as Parquet files.

Written with Spark's Python Data Source API, the way a team would plug in a
system Spark has no connector for.  The reader *opens* each file, *reads* one
row group per input partition (so the work is parallel and no task holds more
than one row group), and *closes* the file when the partition is done.  The
same source serves batch reads and streams: a stream's offset is the number
of row groups already delivered, so a restarted query resumes after the last
committed row group.  Files are taken in order of modification time, so a
file added later never shifts the offsets of files already read.

Options: ``path`` (a Parquet file or a folder of them) and optionally
``topics`` (comma-separated names to keep).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)

SCHEMA = ("seq bigint, topic string, kafka_partition int, kafka_offset bigint, "
          "msg_ts timestamp_ntz, msg_key string, value string")
COLUMNS = ["seq", "topic", "kafka_partition", "kafka_offset", "msg_ts", "msg_key", "value"]


@dataclass
class RowGroup(InputPartition):
    path: str
    group: int


def _fs(path: str):
    from pyarrow import fs

    if "://" not in path:
        path = "file://" + os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


def _files(path: str) -> list[str]:
    from pyarrow import fs

    filesystem, root = _fs(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.Directory:
        found = [f for f in filesystem.get_file_info(fs.FileSelector(root))
                 if f.path.endswith(".parquet") and not f.base_name.startswith(("_", "."))]
        # Arrival order: files that appear later come later, so offsets
        # already handed out never move.
        return [f.path for f in sorted(found, key=lambda f: (f.mtime_ns or 0, f.path))]
    return [root]


def _row_groups(path: str) -> list[RowGroup]:
    import pyarrow.parquet as pq

    filesystem, _ = _fs(path)
    out = []
    for f in _files(path):
        meta = pq.ParquetFile(f, filesystem=filesystem).metadata
        out += [RowGroup(f, g) for g in range(meta.num_row_groups)]
    return out


def _read_group(part: RowGroup, topics: list[str] | None, root: str):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    filesystem, _ = _fs(root)
    handle = pq.ParquetFile(part.path, filesystem=filesystem)
    try:
        table = handle.read_row_group(part.group, columns=COLUMNS)
        if topics:
            table = table.filter(pc.is_in(table.column("topic"), value_set=pa.array(topics)))
        yield from table.to_batches()
    finally:
        handle.close()


class MessageLogReader(DataSourceReader):
    def __init__(self, path: str, topics: list[str] | None):
        self.path, self.topics = path, topics

    def partitions(self):
        return _row_groups(self.path)

    def read(self, partition):
        yield from _read_group(partition, self.topics, self.path)


class MessageLogStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, topics: list[str] | None):
        self.path, self.topics = path, topics

    def initialOffset(self) -> dict:
        return {"groups": 0}

    def latestOffset(self) -> dict:
        return {"groups": len(_row_groups(self.path))}

    def partitions(self, start: dict, end: dict):
        return _row_groups(self.path)[start["groups"]:end["groups"]]

    def read(self, partition):
        yield from _read_group(partition, self.topics, self.path)

    def commit(self, end: dict) -> None:
        return None


class MessageLogSource(DataSource):
    """``spark.read.format("message_log")`` / ``spark.readStream.format("message_log")``."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def _topics(self) -> list[str] | None:
        raw = self.options.get("topics")
        return [t.strip() for t in raw.split(",")] if raw else None

    def reader(self, schema):
        return MessageLogReader(self.options["path"], self._topics())

    def streamReader(self, schema):
        return MessageLogStreamReader(self.options["path"], self._topics())


def register(spark) -> None:
    """Make the ``message_log`` format available in this session."""
    spark.dataSource.register(MessageLogSource)
