"""Jobs over broker-style messages (topic, partition, offset, value): number
parsing with side outputs, count windows, text lines and word counts, and
CSV and JSON user records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import PLAIN_INT_LITERAL, field, split_fields, strict_int, \
    strict_long, tokens
from eventide.operators.windows import count_blocks, count_sliding
from eventide.session import new_work_dir
from eventide.sinks.batch_folder import BatchFolder
from eventide.sinks.kv_hash import HashStore
from eventide.sinks.latest_rows import LatestRows
from eventide.sources.tables import read_table, stream_table
from eventide.sources.text_folder import text_line_stream
from eventide.streaming.jobs import append_once, hash_counts, read_or_empty
from eventide.streaming.runner import foreach_batch, run_available

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def topic(messages: DataFrame, name: str) -> DataFrame:
    """Messages of one topic, redeliveries included."""
    return messages.where(F.col("topic") == name)


def delivered_once(messages: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset); redelivered copies removed."""
    return messages.dropDuplicates(MESSAGE_KEY)


# ------------------------------------------------------------------ numbers

def numbers(messages: DataFrame) -> DataFrame:
    """Integer values of the numbers topic: ``seq`` and ``n`` (strict literals only)."""
    parsed = topic(messages, "numbers").select("seq", strict_int("value").alias("n"))
    return parsed.where(F.col("n").isNotNull())


def even_numbers(messages: DataFrame) -> DataFrame:
    """Even integers of the numbers topic; everything else is dropped without error."""
    return numbers(messages).where(F.col("n") % 2 == 0)


def numbers_even(spark: SparkSession, folder: str) -> DataFrame:
    """The numbers topic parsed, keeping only even integers."""
    return even_numbers(read_table(spark, folder, "topic_records"))


NUMBERS_EVEN_SQL = """
WITH p AS (SELECT seq, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                            THEN TRY_CAST(value AS INTEGER) END AS n
           FROM topic_records WHERE topic = 'numbers')
SELECT seq, n FROM p WHERE n IS NOT NULL AND n % 2 = 0
"""


def tagged_numbers(messages: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Main output (every non-NULL message with its tag) and one side output per tag.

    The tag is 'even' or 'odd' for integers (by ``n % 2``, so -3 is odd) and
    'text' for everything else.  Side outputs are filters of the same tagged
    DataFrame, so they partition the main output exactly.
    """
    msgs = topic(messages, "numbers").where(F.col("value").isNotNull())
    n = strict_int("value")
    tag = (F.when(n.isNull(), F.lit("text")).when(n % 2 == 0, F.lit("even"))
           .otherwise(F.lit("odd")))
    main = msgs.select("seq", "value", tag.alias("tag"))
    sides = {t: main.where(F.col("tag") == t) for t in ("odd", "even", "text")}
    return main, sides


def numbers_side_outputs(spark: SparkSession, folder: str, work_dir: str | None = None
                         ) -> DataFrame:
    """Every message of the numbers topic tagged odd, even or text (the main output).

    One write below ``work_dir`` makes all outputs: ``numbers/tag=odd``, ``tag=even``
    and ``tag=text`` are the side outputs, and the folder above them is the main one.
    """
    work = work_dir or new_work_dir(spark, "numbers_side_outputs")
    main, _ = tagged_numbers(read_table(spark, folder, "topic_records"))
    main.write.mode("overwrite").partitionBy("tag").parquet(f"{work}/numbers")
    return spark.read.schema(main.schema).parquet(f"{work}/numbers")


NUMBERS_SIDE_OUTPUTS_SQL = """
WITH p AS (SELECT seq, value, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                                   THEN TRY_CAST(value AS INTEGER) END AS n
           FROM topic_records WHERE topic = 'numbers' AND value IS NOT NULL)
SELECT seq, value, CASE WHEN n IS NULL THEN 'text' WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM p
"""


def number_blocks(messages: DataFrame, size: int = 5) -> DataFrame:
    """Sum of each consecutive block of ``size`` integers in arrival order."""
    nums = numbers(messages).withColumn("n", F.col("n").cast("long"))
    return count_blocks(nums, [], "seq", size, [F.sum("n").alias("total")]).select(
        "block", "total")


def numbers_count_window_global(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each block of five integers of the numbers topic, in arrival order."""
    return number_blocks(read_table(spark, folder, "topic_records"))


_NUMBERED = """
WITH p AS (SELECT seq, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$')
                            THEN TRY_CAST(value AS INTEGER) END AS n
           FROM topic_records WHERE topic = 'numbers'),
q AS (SELECT CAST(n AS BIGINT) AS n, row_number() OVER (ORDER BY seq) AS rn FROM p
      WHERE n IS NOT NULL)
"""
NUMBERS_COUNT_WINDOW_GLOBAL_SQL = _NUMBERED + """
SELECT (rn - 1) // 5 + 1 AS block, sum(n) AS total FROM q
GROUP BY (rn - 1) // 5 + 1 HAVING count(*) = 5
"""


def number_sliding(messages: DataFrame, size: int = 10, slide: int = 5) -> DataFrame:
    """Every ``slide`` integers, the sum of at most the last ``size``."""
    nums = numbers(messages).withColumn("n", F.col("n").cast("long"))
    return count_sliding(nums, "seq", "n", size, slide)


def numbers_count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Every five integers of the numbers topic, the sum of at most the last ten."""
    return number_sliding(read_table(spark, folder, "topic_records"))


NUMBERS_COUNT_WINDOW_SLIDING_SQL = _NUMBERED + """,
e AS (SELECT rn AS end_row FROM q WHERE rn % 5 = 0)
SELECT e.end_row, CAST(count(*) AS INTEGER) AS rows, sum(q.n) AS total
FROM e JOIN q ON q.rn BETWEEN greatest(1, e.end_row - 9) AND e.end_row
GROUP BY e.end_row
"""


# -------------------------------------------------------------------- lines

def line_tokens_of(messages: DataFrame) -> DataFrame:
    """One row per non-empty token of each text line (split at spaces and commas)."""
    lines = topic(messages, "lines").where(F.col("value").isNotNull())
    out = lines.select("seq", F.posexplode(tokens("value")).alias("pos", "token"))
    return out.withColumn("pos", (F.col("pos") + 1).cast("int"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text line with their 1-based position."""
    return line_tokens_of(read_table(spark, folder, "topic_records"))


LINE_TOKENS_SQL = """
WITH t AS (SELECT seq, unnest(list_filter(regexp_split_to_array(value, '[ ,]'), lambda x: x <> ''))
                    AS token, generate_subscripts(
                      list_filter(regexp_split_to_array(value, '[ ,]'), lambda x: x <> ''), 1) AS pos
           FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL)
SELECT seq, CAST(pos AS INTEGER) AS pos, token FROM t
"""


def lines_without_prefix(messages: DataFrame, prefix: str = "error") -> DataFrame:
    """Text lines that are not NULL and do not start with ``prefix`` (case-sensitive)."""
    lines = topic(messages, "lines")
    return lines.where(F.col("value").isNotNull() & ~F.col("value").startswith(prefix)).select(
        "seq", "value")


def lines_without_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines that do not start with 'error'."""
    return lines_without_prefix(read_table(spark, folder, "topic_records"))


LINES_WITHOUT_ERRORS_SQL = """
SELECT seq, value FROM topic_records
WHERE topic = 'lines' AND value IS NOT NULL AND NOT starts_with(value, 'error')
"""


def word_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of each word in the text lines (case-sensitive, no normalisation)."""
    return (line_tokens_of(messages).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("n")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in the text lines topic."""
    return word_counts(read_table(spark, folder, "topic_records"))


WORD_COUNT_SQL = """
SELECT token AS word, count(*) AS n FROM (""" + LINE_TOKENS_SQL + """) GROUP BY token
"""


def word_count_hash(messages: DataFrame, hash_key: str = "WordCount") -> DataFrame:
    """Word counts as entries of one key-value hash: (hash_key, field=word, value=count)."""
    return word_counts(messages).select(F.lit(hash_key).alias("hash_key"),
                                        F.col("word").alias("field"), F.col("n").alias("value"))


WORD_COUNT_KV_SQL = """
SELECT 'WordCount' AS hash_key, word AS field, n AS value FROM (""" + WORD_COUNT_SQL + """)
"""


# ---------------------------------------------------------------- user rows

def user_rows(messages: DataFrame) -> DataFrame:
    """User rows read as a typed table (id BIGINT, name STRING, age INT) from the first
    three comma-separated fields; a missing or unparsable field is NULL."""
    rows = topic(messages, "user-rows")
    f = split_fields("value")
    return rows.select("kafka_partition", "kafka_offset",
                       strict_long(field(f, 1), PLAIN_INT_LITERAL).alias("id"),
                       field(f, 2).alias("name"),
                       strict_int(field(f, 3), PLAIN_INT_LITERAL).alias("age"))


def user_rows_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated user rows as a typed table, bad fields set to NULL."""
    return user_rows(read_table(spark, folder, "topic_records"))


_CSV_FIELDS = """
WITH s AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS f
           FROM topic_records WHERE topic = 'user-rows')
"""
USER_ROWS_CSV_TABLE_SQL = _CSV_FIELDS + """
SELECT kafka_partition, kafka_offset,
       CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       f[2] AS name,
       CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS age
FROM s
"""


def valid_user_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated user rows into valid rows and the quarantine.

    Valid: at least three fields, field 1 a 64-bit and field 3 a 32-bit
    integer written as plain digits with an optional minus sign.  The
    quarantine keeps the message's partition, offset and raw value.
    """
    rows = delivered_once(topic(messages, "user-rows"))
    f = split_fields("value")
    parsed = rows.select("kafka_partition", "kafka_offset", "value",
                         (F.size(f) >= 3).alias("_enough"),
                         strict_long(field(f, 1), PLAIN_INT_LITERAL).alias("id"),
                         field(f, 2).alias("name"),
                         strict_int(field(f, 3), PLAIN_INT_LITERAL).alias("age"))
    ok = (F.coalesce(F.col("_enough"), F.lit(False)) & F.col("id").isNotNull()
          & F.col("age").isNotNull())
    valid = parsed.where(ok).select("kafka_partition", "kafka_offset", "id", "name", "age")
    bad = parsed.where(~ok).select("kafka_partition", "kafka_offset", "value")
    return valid, bad


USER_ROWS_VALID_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM topic_records
           WHERE topic = 'user-rows'),
s AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS f FROM d),
p AS (SELECT kafka_partition, kafka_offset, len(f) AS nf,
             CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
             f[2] AS name,
             CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS age
      FROM s)
SELECT kafka_partition, kafka_offset, id, name, age FROM p
WHERE nf >= 3 AND id IS NOT NULL AND age IS NOT NULL
"""


# ------------------------------------------------------------ user profiles

PROFILE_SCHEMA = "id STRING, name STRING, age INT, salary DOUBLE"


def is_json_object(value: str) -> Column:
    """Whether a text is one complete JSON object, with nothing after it; NULL may count as no."""
    # Text after the object would end the parsing unseen; inside brackets it breaks them.
    listed, member = F.concat(F.lit("["), value, F.lit("]")), F.concat(F.lit('{"v":'), value, F.lit("}"))
    return (F.json_object_keys(value).isNotNull() & (F.json_array_length(listed) == 1)
            & F.json_object_keys(member).isNotNull())


def user_profiles(messages: DataFrame) -> DataFrame:
    """User profile messages as a typed table with broker metadata and yearly income.

    The schema is declared.  A value that is not a complete JSON object is
    skipped; a missing field is NULL and unknown fields are ignored.
    """
    msgs = topic(messages, "user-profiles").where(is_json_object("value"))
    parsed = msgs.select(F.from_json("value", PROFILE_SCHEMA).alias("p"), "msg_ts", "topic",
                         "kafka_partition", "kafka_offset")
    return parsed.select("p.id", "p.name", "p.age", "p.salary",
                         (F.col("p.salary") * 12).alias("income"),
                         F.col("msg_ts").alias("event_time"), "topic", "kafka_partition",
                         "kafka_offset")


def user_profiles_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """User profile messages read as a typed table from JSON."""
    return user_profiles(read_table(spark, folder, "topic_records"))


# ------------------------------------------------------------- relay

def relay_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged relay output and the set-aside messages.

    User rows (A) are upper-cased with full Unicode rules, except values that
    are exactly 'error' or NULL, which are set aside.  Text lines (B) pass
    unchanged unless NULL or starting with 'error'.  Redelivered copies count
    once.
    """
    msgs = delivered_once(messages.where(F.col("topic").isin("user-rows", "lines")))
    a = msgs.where(F.col("topic") == "user-rows")
    a_ok = F.col("value").isNotNull() & (F.col("value") != "error")
    b = msgs.where((F.col("topic") == "lines") & F.col("value").isNotNull()
                   & ~F.col("value").startswith("error"))
    out = (a.where(a_ok).select(*MESSAGE_KEY, F.upper("value").alias("out_value"))
           .unionByName(b.select(*MESSAGE_KEY, F.col("value").alias("out_value"))))
    aside = a.where(~F.coalesce(a_ok, F.lit(False))).select(*MESSAGE_KEY, "value")
    return out, aside


TEXT_RELAY_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM topic_records
           WHERE topic IN ('user-rows', 'lines'))
SELECT topic, kafka_partition, kafka_offset, upper(value) AS out_value FROM d
WHERE topic = 'user-rows' AND value IS NOT NULL AND value <> 'error'
UNION ALL
SELECT topic, kafka_partition, kafka_offset, value FROM d
WHERE topic = 'lines' AND value IS NOT NULL AND NOT starts_with(value, 'error')
"""


# ------------------------------------------------------------ stream jobs

def word_count_kv(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Running word counts of the lines topic kept in the key-value hash 'WordCount'."""
    work = work_dir or new_work_dir(spark, "word_count_kv")
    store = HashStore(spark, f"{work}/hashes")
    words = line_tokens_of(stream_table(spark, folder, "topic_records"))
    hash_counts(words, "token", "WordCount", store, f"{work}/checkpoint")
    out = read_or_empty(spark, store.read(), "hash_key string, field string, value long")
    return out.select("hash_key", "field", "value")


def user_rows_exactly_once(spark: SparkSession, folder: str, work_dir: str | None = None
                           ) -> DataFrame:
    """Insert each valid user row into the user table exactly once across redeliveries
    and restarts; rows that do not parse go to a quarantine with their offsets."""
    work = work_dir or new_work_dir(spark, "user_rows_exactly_once")
    users, quarantine = BatchFolder(spark, f"{work}/users"), BatchFolder(spark, f"{work}/quarantine")
    rows = topic(stream_table(spark, folder, "topic_records"), "user-rows")
    f = split_fields("value")
    parsed = rows.select("topic", "kafka_partition", "kafka_offset", "value",
                         (F.size(f) >= 3).alias("_enough"),
                         strict_long(field(f, 1), PLAIN_INT_LITERAL).alias("id"),
                         field(f, 2).alias("name"),
                         strict_int(field(f, 3), PLAIN_INT_LITERAL).alias("age"))
    bad = ~(F.coalesce(F.col("_enough"), F.lit(False)) & F.col("id").isNotNull()
            & F.col("age").isNotNull())
    append_once(parsed, users, f"{work}/checkpoint", dedupe_keys=MESSAGE_KEY,
                quarantine=(bad, quarantine),
                columns=["kafka_partition", "kafka_offset", "id", "name", "age"],
                aside_columns=MESSAGE_KEY + ["value"])
    out = read_or_empty(spark, users.read(),
                        "kafka_partition int, kafka_offset long, id long, name string, age int")
    return out.select("kafka_partition", "kafka_offset", "id", "name", "age")


def text_relay_exactly_once(spark: SparkSession, folder: str, work_dir: str | None = None
                            ) -> DataFrame:
    """Relay user rows (upper-cased) and error-free text lines into one output folder,
    each delivered message exactly once; user rows equal to 'error' are set aside."""
    work = work_dir or new_work_dir(spark, "text_relay_exactly_once")
    out_folder, aside = BatchFolder(spark, f"{work}/out"), BatchFolder(spark, f"{work}/aside")
    msgs = stream_table(spark, folder, "topic_records").where(
        F.col("topic").isin("user-rows", "lines"))
    is_a = F.col("topic") == "user-rows"
    passed_b = ~is_a & F.col("value").isNotNull() & ~F.col("value").startswith("error")
    rows = msgs.where(is_a | passed_b).select(
        *MESSAGE_KEY, "value",
        F.when(is_a, F.upper("value")).otherwise(F.col("value")).alias("out_value"))
    bad = is_a & (F.col("value").isNull() | (F.col("value") == "error"))
    append_once(rows, out_folder, f"{work}/checkpoint", dedupe_keys=MESSAGE_KEY,
                quarantine=(bad, aside), columns=MESSAGE_KEY + ["out_value"],
                aside_columns=MESSAGE_KEY + ["value"])
    out = read_or_empty(spark, out_folder.read(),
                        "topic string, kafka_partition int, kafka_offset long, out_value string")
    return out.select(*MESSAGE_KEY, "out_value")


def topic_stream_read(spark: SparkSession, folder: str, work_dir: str | None = None
                      ) -> DataFrame:
    """Read every topic as a stream from the earliest offsets with values as text,
    resuming from the job's own saved progress after a stop."""
    work = work_dir or new_work_dir(spark, "topic_stream_read")
    sink = BatchFolder(spark, f"{work}/messages")
    cols = ["topic", "kafka_partition", "kafka_offset", "msg_ts", "msg_key", "value"]
    append_once(stream_table(spark, folder, "topic_records").select(*cols), sink,
                f"{work}/checkpoint")
    out = read_or_empty(spark, sink.read(), "topic string, kafka_partition int, "
                        "kafka_offset long, msg_ts timestamp_ntz, msg_key string, value string")
    return out.select(*cols)


def user_profiles_json_stream(spark: SparkSession, folder: str, work_dir: str | None = None
                              ) -> DataFrame:
    """User profile messages read as a stream into a typed table (declared schema)."""
    work = work_dir or new_work_dir(spark, "user_profiles_json_ingest")
    sink = BatchFolder(spark, f"{work}/profiles")
    append_once(user_profiles(stream_table(spark, folder, "topic_records")), sink,
                f"{work}/checkpoint")
    cols = ["id", "name", "age", "salary", "income", "event_time", "topic", "kafka_partition",
            "kafka_offset"]
    out = read_or_empty(spark, sink.read(), "id string, name string, age int, salary double, "
                        "income double, event_time timestamp_ntz, topic string, "
                        "kafka_partition int, kafka_offset long")
    return out.select(*cols)


def user_profile_table(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """A table with each user's latest profile, kept up to date from the profile messages.

    The message with the largest ``seq`` replaces the user's whole row, whenever
    it is read, so an older one that arrives later changes nothing.  Messages that
    are no complete JSON object or name no id go to ``quarantine`` with their
    topic, partition and offset.
    """
    work = work_dir or new_work_dir(spark, "user_profile_table")
    users = LatestRows(spark, f"{work}/users", ["id"], newest="seq")
    quarantine = BatchFolder(spark, f"{work}/quarantine")
    messages = topic(stream_table(spark, folder, "topic_records"), "user-profiles")
    parsed = messages.withColumn("profile", F.when(is_json_object("value"), F.from_json("value", PROFILE_SCHEMA)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("profile.id").isNotNull())
        last = good.groupBy("profile.id").agg(F.max(F.struct("seq", "profile", "msg_ts")).alias("last"))
        users.upsert(last.select("last.profile.*", F.col("last.msg_ts").alias("event_time"), "last.seq"), batch_id)
        bad = batch.where(F.col("profile.id").isNull())
        quarantine.write(bad.select(*MESSAGE_KEY, "value").distinct(), batch_id)

    run_available(foreach_batch(parsed, "append", handle), f"{work}/checkpoint")
    columns = f"{PROFILE_SCHEMA}, event_time timestamp_ntz"
    return read_or_empty(spark, users.read(), columns).select("id", "name", "age", "salary", "event_time")


def numbers_count_windows_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """After every fifth integer of the numbers topic, the sums of the last five and last ten.

    Positions follow ``seq`` over the whole stream.  A micro-batch numbers its rows
    from the count of all stored integers before its smallest ``seq``, with the
    unfinished window and the whole one before it; integers that arrive out of
    order renumber the windows after them.
    """
    work, size = work_dir or new_work_dir(spark, "numbers_count_windows"), 5
    log, windows = BatchFolder(spark, f"{work}/numbers"), LatestRows(spark, f"{work}/windows", ["end_row"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        stored = log.read().where(F.col("batch_id") <= batch_id)
        first = stored.where(F.col("batch_id") == batch_id).agg(F.min("seq")).first()[0]
        if first is None:
            return
        before = stored.where(F.col("seq") < first)
        count = before.count()
        carried = count % size + (size if count >= size else 0)
        rows = stored.where(F.col("seq") >= first)
        if carried:
            rows = rows.unionByName(before.orderBy(F.desc("seq")).limit(carried))
        blocks = count_blocks(rows.select("seq", "n"), [], "seq", size, [F.sum("n").alias("sum_5")])
        earlier = blocks.select((F.col("block") + 1).alias("block"), F.col("sum_5").alias("earlier"))
        new = blocks.join(earlier, "block", "left").where(F.lit(count == carried) | (F.col("block") > 1))
        windows.upsert(new.select((F.col("block") * size + (count - carried)).alias("end_row"), "sum_5",
                                  (F.col("sum_5") + F.coalesce("earlier", F.lit(0))).alias("sum_10")), batch_id)

    integers = numbers(stream_table(spark, folder, "topic_records")).select("seq", F.col("n").cast("long").alias("n"))
    run_available(foreach_batch(integers, "append", handle), f"{work}/checkpoint")
    out = read_or_empty(spark, windows.read(), "end_row long, sum_5 long, sum_10 long")
    return out.select("end_row", "sum_5", "sum_10")


USER_PROFILE_TABLE_SQL = """
WITH good AS (
  SELECT seq, msg_ts, value->>'id' AS id, value->>'name' AS name,
         CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'age' AS INTEGER) END AS age,
         CASE WHEN json_type(value, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(value->>'salary' AS DOUBLE) END AS salary
  FROM topic_records WHERE topic = 'user-profiles' AND json_valid(value) AND json_type(value) = 'OBJECT'),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM good WHERE id IS NOT NULL)
SELECT id, name, age, salary, msg_ts AS event_time FROM last WHERE rn = 1
"""
NUMBERS_COUNT_WINDOWS_SQL = _NUMBERED + """,
e AS (SELECT rn AS end_row FROM q WHERE rn % 5 = 0)
SELECT e.end_row, sum(q.n) FILTER (WHERE q.rn > e.end_row - 5) AS sum_5, sum(q.n) AS sum_10
FROM e JOIN q ON q.rn BETWEEN e.end_row - 9 AND e.end_row
GROUP BY e.end_row
"""

TOPIC_STREAM_READ_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_ts, msg_key, value FROM topic_records
"""

# A quoted age is read as NULL, the same as Spark's JSON reader does.
USER_PROFILES_SQL = """
SELECT value->>'id' AS id, value->>'name' AS name,
       CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value->>'age' AS INTEGER) END AS age,
       CASE WHEN json_type(value, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(value->>'salary' AS DOUBLE) END AS salary,
       CASE WHEN json_type(value, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(value->>'salary' AS DOUBLE) * 12 END AS income,
       msg_ts AS event_time, topic, kafka_partition, kafka_offset
FROM topic_records
WHERE topic = 'user-profiles' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""


def text_lines_catch_up(spark: SparkSession, input_folder: str, work_dir: str) -> DataFrame:
    """Read every text file that arrived in ``input_folder`` since the last run (each
    file once, across restarts) into the job's line log; return all lines so far."""
    log = BatchFolder(spark, f"{work_dir}/lines")
    append_once(text_line_stream(spark, input_folder), log, f"{work_dir}/checkpoint")
    return read_or_empty(spark, log.read(), "value string").select("value")
