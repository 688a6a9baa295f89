"""Tables of large rows."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.llm import batches


def test_row_groups_end_with_the_row_that_fills_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "ROW_GROUP_BYTES", 1 << 20)
    digests = F.transform(F.sequence(F.lit(1), F.lit(10_000)), lambda i: F.sha2(F.concat("id", i).cast("binary"), 256))
    rows = spark.range(0, 20, 1, 1).select("id", F.array_join(digests, "").alias("long_text"))
    batches.write_large_rows(rows, str(tmp_path / "table"))
    file, = (tmp_path / "table").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_rows == 20
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 3
