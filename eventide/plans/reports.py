"""Reports over whole tables.

Purchase funnel, retention of users, orders set against their lines, business
per day, products bought together, and how late the rows of each stream are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.functions.time import epoch_us
from eventide.operators.ordered import Running, running
from eventide.session import materialize
from eventide.sources.tables import read_table


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category, users who viewed a product, then put one in the cart, then paid for one.

    One row per user and category carries the earliest time of each step: the
    first view, the first cart action from then on, and, since any payment after
    that will do, the last payment.
    """
    keys = ["uid", "cid"]
    kept = actions.where(F.col("uid").isNotNull() & F.col("cid").isNotNull())

    def when(event: str):
        return F.when(F.col("event") == event, F.col("ts"))

    steps = (kept.where(F.col("event").isin("view", "pay")).groupBy(*keys)
             .agg(F.min(when("view")).alias("viewed"), F.max(when("pay")).alias("paid")).where("viewed IS NOT NULL"))
    carts = kept.where(F.col("event") == "addCart").select(*keys, "ts")
    carted = (carts.join(steps.select(*keys, "viewed"), keys).where(F.col("ts") >= F.col("viewed"))
              .groupBy(*keys).agg(F.min("ts").alias("carted")))
    return steps.join(carted, keys, "left").groupBy("cid").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("cart_users"),
        F.count_if(F.col("paid") >= F.col("carted")).alias("buyers"))


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers, cart users and buyers of each product category."""
    return purchase_funnel(read_table(spark, folder, "item_actions"))


ITEM_PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT uid, cid, event, ts FROM item_actions WHERE uid IS NOT NULL AND cid IS NOT NULL),
v AS (SELECT DISTINCT uid, cid FROM a WHERE event = 'view'),
c AS (SELECT DISTINCT x.uid, x.cid, x.ts FROM a x JOIN a y USING (uid, cid)
      WHERE x.event = 'addCart' AND y.event = 'view' AND x.ts >= y.ts),
p AS (SELECT DISTINCT c.uid, c.cid FROM c JOIN a USING (uid, cid) WHERE a.event = 'pay' AND a.ts >= c.ts)
SELECT v.cid, count(*) AS viewers,
       (SELECT count(DISTINCT uid) FROM c WHERE c.cid = v.cid) AS cart_users,
       (SELECT count(*) FROM p WHERE p.cid = v.cid) AS buyers
FROM v GROUP BY v.cid
"""


def retention(activities: list[DataFrame]) -> DataFrame:
    """Per first active day and day since, how many users of that first day were active.

    Each table is reduced to its distinct users and days before the tables meet.
    """
    days = None
    for table in activities:
        own = table.where(F.col("uid").isNotNull()).select("uid", F.to_date("ts").alias("day")).distinct()
        days = own if days is None else days.unionByName(own)
    first = days.distinct().withColumn("first_day", F.min("day").over(W.partitionBy("uid")))
    return first.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("users"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of users by the day they were first seen in the shop, the ads or the games."""
    return retention([read_table(spark, folder, name) for name in ("item_actions", "ad_events", "game_payments")])


USER_RETENTION_SQL = """
WITH d AS (SELECT uid, CAST(ts AS DATE) AS day FROM item_actions UNION SELECT uid, CAST(ts AS DATE) FROM ad_events
           UNION SELECT uid, CAST(ts AS DATE) FROM game_payments),
f AS (SELECT uid, min(day) AS first_day FROM d WHERE uid IS NOT NULL GROUP BY uid)
SELECT first_day, day, count(DISTINCT uid) AS users FROM d JOIN f USING (uid) GROUP BY first_day, day
"""


def reconciled_orders(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Every order's latest header beside the number and the amount of its lines.

    Both tables are reduced to one row per order before they are joined; a line
    that was delivered again counts once.
    """
    latest = headers.groupBy("oid").agg(F.count(F.lit(1)).alias("headers"), F.max(F.struct("seq", "status", "total")).alias("last"))
    lines = (details.dropDuplicates(["oid", "seq"]).groupBy("oid")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("price") * F.col("qty")).alias("amount")))
    both = latest.join(lines, "oid", "full")
    return both.select("oid", "last.status", "last.total", F.coalesce("headers", F.lit(0)).alias("headers"),
                       F.coalesce("lines", F.lit(0)).alias("lines"), "amount")


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers set against order lines, with the orders that lack either."""
    return reconciled_orders(read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_details"))


ORDER_RECONCILIATION_SQL = """
WITH h AS (SELECT oid, count(*) AS headers, arg_max({'s': status, 't': total}, seq) AS last FROM order_headers GROUP BY oid),
l AS (SELECT oid, count(*) AS lines, sum(price * qty) AS amount
      FROM (SELECT DISTINCT ON (seq) * FROM order_details) GROUP BY oid)
SELECT oid, last.s AS status, last.t AS total, coalesce(headers, 0) AS headers, coalesce(lines, 0) AS lines, amount
FROM h FULL OUTER JOIN l USING (oid)
"""


def business_per_day(actions: DataFrame, ads: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar day: users of shop, ads and games, product views, orders, ad clicks, and income.

    Each table is reduced to its days, or to its distinct users of each day, before
    the tables meet. A day on which only some tables have rows counts 0 for the
    others; their income is NULL.
    """
    day = F.to_date("ts").alias("day")
    users = None
    for table in (actions, ads, payments):
        own = table.where(F.col("uid").isNotNull()).select(day, "uid").distinct()
        users = own if users is None else users.unionByName(own)
    parts = [
        users.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("users")),
        actions.groupBy(day).agg(F.count_if(F.col("event") == "view").alias("product_views")),
        orders.groupBy(day).agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("order_income")),
        ads.groupBy(day).agg(F.count_if(F.col("eid") == "click").alias("ad_clicks")),
        payments.groupBy(day).agg(F.sum("money").alias("game_income")),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return days.groupBy("day").agg(total("users"), total("product_views"), total("orders"), F.sum("order_income").alias("order_income"),
                                   total("ad_clicks"), F.sum("game_income").alias("game_income"))


def daily_business_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per day for shop, ads and games together."""
    return business_per_day(*(read_table(spark, folder, name) for name in ("item_actions", "ad_events", "game_payments", "order_facts")))


DAILY_BUSINESS_REPORT_SQL = """
WITH u AS (SELECT CAST(ts AS DATE) AS day, uid FROM item_actions UNION SELECT CAST(ts AS DATE), uid FROM ad_events
           UNION SELECT CAST(ts AS DATE), uid FROM game_payments),
d AS (SELECT day FROM u UNION SELECT CAST(ts AS DATE) FROM order_facts)
SELECT day, (SELECT count(DISTINCT uid) FROM u WHERE u.day = d.day) AS users,
       (SELECT count(*) FROM item_actions WHERE event = 'view' AND CAST(ts AS DATE) = d.day) AS product_views,
       (SELECT count(*) FROM order_facts WHERE CAST(ts AS DATE) = d.day) AS orders,
       (SELECT sum(money) FROM order_facts WHERE CAST(ts AS DATE) = d.day) AS order_income,
       (SELECT count(*) FROM ad_events WHERE eid = 'click' AND CAST(ts AS DATE) = d.day) AS ad_clicks,
       (SELECT sum(money) FROM game_payments WHERE CAST(ts AS DATE) = d.day) AS game_income
FROM d
"""

#: Products of one user that meet the user's other products at a time, pairs that a task counts, and pairs it makes at a time.
PRODUCTS_AT_ONCE, PAIRS_AT_ONCE, PAIRS_MADE = 1000, 4_000_000, 1 << 20


def added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each distinct pair once, with the sum of its counts."""
    distinct, number = np.unique(np.concatenate(pairs), return_inverse=True)
    return [distinct], [np.bincount(number, np.concatenate(counts), len(distinct)).astype(np.int64)]


def ranked_partners(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` most frequent partners of each product; a row pairs each of its ``pids`` with each of its ``others``."""
    numbers: dict[str, int] = {}
    pairs, counts, merged = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def numbered(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        flat = lists.flatten().dictionary_encode()
        own = np.array([numbers.setdefault(pid, len(numbers)) for pid in flat.dictionary.to_pylist()], np.int64)
        return own[flat.indices.to_numpy()], lists.value_lengths().to_numpy()

    for batch in batches:
        if not batch.num_rows:
            continue
        (own, own_sizes), (other, sizes) = numbered(batch.column("pids")), numbered(batch.column("others"))
        first, sizes = (np.repeat(x, own_sizes) for x in (np.cumsum(sizes) - sizes, sizes))
        piece = np.cumsum(sizes, dtype=np.int64) // PAIRS_MADE
        for a, b in zip(starts := np.flatnonzero(np.diff(piece, prepend=-1)), [*starts[1:], len(own)], strict=True):
            ends = np.cumsum(sizes[a:b])
            met = other[np.arange(ends[-1]) + np.repeat(first[a:b] - ends + sizes[a:b], sizes[a:b])]
            left = np.repeat(own[a:b], sizes[a:b])
            found = np.unique((left << 32 | met)[left != met], return_counts=True)
            pairs.append(found[0])
            counts.append(found[1])
            if sum(map(len, pairs)) > 2 * merged + PAIRS_MADE:
                pairs, counts = added_up(pairs, counts)
                merged = len(pairs[0])
    (pair,), (buyers,) = added_up(pairs, counts)
    names = np.array(list(numbers), object)
    place = np.empty(len(names), np.int64)
    place[np.argsort(names)] = np.arange(len(names))
    own, other = pair >> 32, pair & 0xFFFFFFFF
    order = np.lexsort((place[other], -buyers, own))
    own, other, buyers = own[order], other[order], buyers[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own) + 1
    best = rank <= n
    yield pa.RecordBatch.from_arrays([pa.array(names[own[best]], pa.string()), pa.array(rank[best], pa.int32()), pa.array(names[other[best]], pa.string()), pa.array(buyers[best])],
                                     names=["pid", "ord", "other_pid", "buyers"])


def bought_together(actions: DataFrame, n: int = 3) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers also paid for.

    Users are counted once for a pair, whatever they paid for again. The number of
    pairs grows with the square of what a user bought, so it is known before any is
    made, and the products are dealt over as many tasks as it takes. Each task gets
    all baskets that hold a product of its own, the large ones in slots, and
    counts and ranks the partners of its products; pairs are never shuffled. Ties go
    to the smaller product id.
    """
    bought = (actions.where((F.col("event") == "pay") & F.col("uid").isNotNull() & F.col("pid").isNotNull())
              .select("uid", "pid").distinct())
    sizes = bought.groupBy("uid").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    baskets = materialize(bought.join(sizes, "uid"))
    pairs = baskets.agg(F.sum("products")).first()[0] or 0
    tasks = max(1, -(-pairs // PAIRS_AT_ONCE))
    place, slots = F.xxhash64("pid"), F.ceil(F.col("products") / PRODUCTS_AT_ONCE)
    own = baskets.groupBy("uid", "products", F.pmod(place, F.lit(tasks)).cast("int").alias("task")).agg(F.collect_list("pid").alias("pids"))
    own = own.select("uid", "task", "pids", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("slot"))
    others = baskets.groupBy("uid", F.pmod(place, slots).alias("slot")).agg(F.collect_list("pid").alias("others"))
    dealt = own.join(others, ["uid", "slot"]).repartition(tasks, "task").select("pids", "others")
    return dealt.mapInArrow(lambda batches: ranked_partners(batches, n), "pid string, ord int, other_pid string, buyers long")


def item_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The three products that most buyers of each product also paid for."""
    return bought_together(read_table(spark, folder, "item_actions"))


ITEM_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT uid, pid FROM item_actions WHERE event = 'pay' AND uid IS NOT NULL AND pid IS NOT NULL),
p AS (SELECT x.pid, y.pid AS other_pid, count(*) AS buyers FROM b x JOIN b y ON x.uid = y.uid AND x.pid <> y.pid GROUP BY ALL)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY buyers DESC, other_pid) AS ord, other_pid, buyers
FROM p QUALIFY ord <= 3
"""

STREAMS = ("item_actions", "ad_events", "game_payments", "order_headers", "order_details", "order_facts", "category_changes", "city_incomes", "product_sales")
#: Columns of the delay report, and the rows in a thousand that are in time with such a delay.
DELAYS = {"delay_95": 950, "delay_99": 990, "delay_999": 999, "delay_100": 1000}


def watermark_delays(streams: dict[str, DataFrame]) -> DataFrame:
    """Per stream, how far a watermark must lag behind for given shares of the rows to be in time.

    A row lags by as much as the latest ``ts`` before it, in ``seq`` order, exceeds its
    own. Rows with equal ``seq`` were delivered again and count once. The delays are
    exact: rows are counted per lag, and the counts are added up from the shortest
    lag on.
    """
    rows = None
    for name, table in streams.items():
        own = table.select(F.lit(name).alias("source"), "seq", epoch_us("ts").alias("at"))
        rows = own if rows is None else rows.unionByName(own)
    rows = running(rows.dropDuplicates(["source", "seq"]), ["source"], ["seq"], [Running("latest", "max", F.col("at"), inclusive=False)])
    lag = F.greatest(F.coalesce(F.col("latest") - F.col("at"), F.lit(0)), F.lit(0))
    lags = materialize(rows.groupBy("source", lag.alias("lag")).agg(F.count(F.lit(1)).alias("rows")))
    totals = lags.groupBy("source").agg(F.sum("rows").alias("events"))
    counted = running(lags, ["source"], ["lag"], [Running("in_time", "sum", F.col("rows"))]).join(F.broadcast(totals), "source")
    return counted.groupBy("source").agg(
        F.first("events").alias("events"), F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("rows"))), F.lit(0)).alias("behind"),
        *[F.min(F.when(F.col("in_time") * 1000 >= F.col("events") * share, F.col("lag"))).alias(name) for name, share in DELAYS.items()])


def watermark_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that each event stream needs."""
    return watermark_delays({name: read_table(spark, folder, name) for name in STREAMS})


WATERMARK_DELAY_REPORT_SQL = f"""
WITH r AS ({" UNION ".join(f"SELECT '{name}' AS source, seq, epoch_us(ts) AS us FROM {name}" for name in STREAMS)}),
l AS (SELECT source, greatest(0, coalesce(max(us) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us, 0)) AS lag FROM r),
c AS (SELECT source, lag, count(*) OVER (PARTITION BY source ORDER BY lag) AS in_time, count(*) OVER (PARTITION BY source) AS events FROM l)
SELECT source, count(*) AS events, count(*) FILTER (WHERE lag > 0) AS behind,
       {", ".join(f"min(lag) FILTER (WHERE in_time * 1000 >= events * {share}) AS {name}" for name, share in DELAYS.items())}
FROM c GROUP BY source
"""
