"""Jobs showing the extension points: a user-written source and sink, one stream
fanned out to several outputs, and a job written as a script of SQL statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir, qualified
from eventide.sinks.batch_folder import BatchFolder
from eventide.sinks.fan_out import console_target, fan_out
from eventide.sinks.row_writer import JsonLinesWriter
from eventide.sources import message_log
from eventide.sources.tables import read_table, stream_table, table_path
from eventide.streaming.runner import foreach_batch, run_available


# ------------------------------------------------------------- custom source

def custom_source(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of every topic read through the user-written ``message_log`` source
    (one input partition per Parquet row group)."""
    message_log.register(spark)
    return spark.read.format("message_log").option(
        "path", qualified(spark, table_path(folder, "topic_records"))).load()


def custom_source_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                         topics: str | None = None) -> DataFrame:
    """The same source as a stream: new row groups are read once, across restarts."""
    message_log.register(spark)
    work = work_dir or new_work_dir(spark, "custom_source")
    reader = spark.readStream.format("message_log").option(
        "path", qualified(spark, table_path(folder, "topic_records")))
    if topics:
        reader = reader.option("topics", topics)
    sink = BatchFolder(spark, f"{work}/messages")
    run_available(foreach_batch(reader.load(), "append", sink.write), f"{work}/checkpoint")
    return sink.read().drop("batch_id")


CUSTOM_SOURCE_SQL = """
SELECT seq, topic, kafka_partition, kafka_offset, msg_ts, msg_key, value FROM topic_records
"""


# --------------------------------------------------------------- custom sink

def custom_sink(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream ad events through a user-written row sink (per-partition setup, per-row
    writes, teardown) into JSON-lines files, and read the files back."""
    work = work_dir or new_work_dir(spark, "custom_sink")
    out = f"{work}/rows"
    events = stream_table(spark, folder, "ad_events").select(
        "seq", F.col("ts").cast("string").alias("ts"), "uid", "aid", "eid")
    run_available(events.writeStream.foreach(JsonLinesWriter(qualified(spark, out))), f"{work}/checkpoint")
    return spark.read.schema("seq long, ts string, uid string, aid string, eid string").json(
        out).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


CUSTOM_SINK_SQL = "SELECT seq, ts, uid, aid, eid FROM ad_events"


# ------------------------------------------------------------------- fan-out

def sink_fan_out(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Send the ad event stream to a Parquet table and a JSON folder, with a line on
    the console for each batch, computing each micro-batch once; returns what the two
    outputs hold, labelled by output."""
    work = work_dir or new_work_dir(spark, "sink_fan_out")
    table = BatchFolder(spark, f"{work}/table")
    files = BatchFolder(spark, f"{work}/folder", fmt="json")
    events = stream_table(spark, folder, "ad_events").select("seq", "uid", "aid", "eid")
    handler = fan_out({"console": console_target("ad_events"),
                       "table": table.write, "folder": files.write})
    run_available(foreach_batch(events, "append", handler), f"{work}/checkpoint")
    schema = "seq long, uid string, aid string, eid string, batch_id long"
    return (table.read(schema).withColumn("output", F.lit("table"))
            .unionByName(files.read(schema).withColumn("output", F.lit("folder")))
            .select("output", "seq", "uid", "aid", "eid"))


SINK_FAN_OUT_SQL = """
SELECT 'table' AS output, seq, uid, aid, eid FROM ad_events
UNION ALL SELECT 'folder', seq, uid, aid, eid FROM ad_events
"""


# ---------------------------------------------------------------- SQL script

# The job as a script: derived views over the registered inputs, then one
# insert into the sink view.  Statements run in order, one per call.
GAME_AND_AD_SCRIPT = [
    """CREATE OR REPLACE TEMP VIEW clean_ads AS
       SELECT aid, eid, uid FROM ad_events WHERE aid IS NOT NULL AND eid IS NOT NULL""",
    """CREATE OR REPLACE TEMP VIEW ad_counts AS
       SELECT aid, eid, count(*) AS pv, count(DISTINCT uid) AS uv FROM clean_ads
       GROUP BY aid, eid""",
    """CREATE OR REPLACE TEMP VIEW zone_income AS
       SELECT gid, zid, sum(money) AS money FROM game_payments
       WHERE gid IS NOT NULL AND zid IS NOT NULL GROUP BY gid, zid""",
    """INSERT INTO job_sink
       SELECT 'pv', aid, eid, CAST(pv AS DOUBLE) FROM ad_counts
       UNION ALL SELECT 'uv', aid, eid, CAST(uv AS DOUBLE) FROM ad_counts
       UNION ALL SELECT 'income', gid, zid, money FROM zone_income""",
]
SINK_SCHEMA = "metric string, k1 string, k2 string, value double"


def run_sql_script(spark: SparkSession, inputs: Mapping[str, DataFrame],
                   statements: Sequence[str], sink_path: str, sink_schema: str) -> DataFrame:
    """Register ``inputs`` as temp views, expose ``sink_path`` as the view
    ``job_sink``, run ``statements`` in order, and return the sink's rows.

    Statements are given as a list, one statement each; Spark SQL parses and
    plans every statement.
    """
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    spark.createDataFrame([], sink_schema).write.mode("overwrite").parquet(sink_path)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW job_sink ({sink_schema.replace(',', ', ')}) "
              f"USING parquet OPTIONS (path '{sink_path}')")
    for statement in statements:
        spark.sql(statement)
    return spark.read.schema(sink_schema).parquet(sink_path)


def sql_script_job(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Ad pv/uv and zone income computed by a script of SQL statements over views of
    ad_events and game_payments, ending with an insert into a sink."""
    work = work_dir or new_work_dir(spark, "sql_script_job")
    inputs = {"ad_events": read_table(spark, folder, "ad_events"),
              "game_payments": read_table(spark, folder, "game_payments")}
    return run_sql_script(spark, inputs, GAME_AND_AD_SCRIPT, f"{work}/sink", SINK_SCHEMA)


SQL_SCRIPT_JOB_SQL = """
WITH c AS (SELECT aid, eid, count(*) AS pv, count(DISTINCT uid) AS uv FROM ad_events
           WHERE aid IS NOT NULL AND eid IS NOT NULL GROUP BY aid, eid)
SELECT 'pv' AS metric, aid AS k1, eid AS k2, CAST(pv AS DOUBLE) AS value FROM c
UNION ALL SELECT 'uv', aid, eid, CAST(uv AS DOUBLE) FROM c
UNION ALL SELECT 'income', gid, zid, sum(money) FROM game_payments
WHERE gid IS NOT NULL AND zid IS NOT NULL GROUP BY gid, zid
"""
