"""User-written sinks: per-partition setup, per-row writes and teardown."""

from __future__ import annotations

import json
import os


class RowWriter:
    """Base class for a user sink used with ``writeStream.foreach``.

    Spark calls ``open(partition_id, epoch_id)`` once per partition and
    micro-batch (returning False skips the partition), ``process(row)`` for
    each row, and ``close(error)`` at the end.  The object is pickled to the
    executors, so it holds settings, not open resources.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        return None


class JsonLinesWriter(RowWriter):
    """Writes each partition of each micro-batch to its own JSON-lines file.

    The file name is fixed by (epoch, partition), and the file is written to a
    temporary name and renamed on a clean close, so a replayed partition
    replaces its earlier attempt and a failed one leaves no visible file.
    ``folder`` is a URI on storage every executor reaches (HDFS, S3, or a
    shared local mount), opened through pyarrow's file systems.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._out = None

    def _filesystem(self):
        from pyarrow import fs

        uri = self.folder if "://" in self.folder else (
            "file://" + os.path.abspath(self.folder.removeprefix("file:")))
        return fs.FileSystem.from_uri(uri)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, root = self._filesystem()
        self._fs.create_dir(root, recursive=True)
        self._final = f"{root}/epoch={epoch_id}-part={partition_id}.jsonl"
        self._tmp = self._final + ".inprogress"
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        line = json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n"
        self._out.write(line.encode("utf-8"))

    def close(self, error) -> None:
        if self._out is None:
            return
        self._out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)
