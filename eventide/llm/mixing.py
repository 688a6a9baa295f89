"""Mixing of sources by temperature, in DataFrame operations only.

A source with the share p of all tokens gets a weight in proportion to p to the
power of an exponent between 0 (all sources alike) and 1 (as they are). The
exponent is the smallest that keeps the mix's entropy at or below a target and
every source within a limit of repetitions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.session import materialize

HALVINGS = 24
#: Slices of a source's order within which its last, partial pass ends.
SLICES = 1024
SPAN = 1 << 40
BROADCAST_ROWS = 100_000


def words(text: str) -> Column:
    """Number of words of a text; 0 for NULL or blank text."""
    return F.when(F.trim(F.col(text)) == "", 0).otherwise(F.coalesce(F.size(F.split(F.trim(F.col(text)), r"\s+")), F.lit(0))).cast("long")


def exponent(totals: DataFrame, budget: int, evenness: float, most_repeats: float) -> float:
    """Bisect the exponent over a table of `tokens` by source.

    `evenness` is the target entropy as a share of the entropy of equal weights.
    If no exponent meets the limit of repetitions, sources stay as they are.
    """
    count, tokens = totals.agg(F.count("*"), F.sum("tokens")).first()
    if not tokens or count < 2:
        return 1.0
    share = F.col("tokens") / F.lit(tokens)
    low, high = 0.0, 1.0
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        weight = F.pow(share, F.lit(middle))
        total, spread, steepest = totals.agg(F.sum(weight), F.sum(weight * F.log(weight)), F.max(weight / share)).first()
        entropy, repeats = log(total) - spread / total, budget / tokens * steepest / total
        if entropy <= evenness * log(count) and repeats <= most_repeats:
            high = middle
        else:
            low = middle
    return high


def place(key: str, seed: int, epoch: Column) -> Column:
    """Place of a row in its source's order of one pass: a whole number below SPAN."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch, F.col(key)), F.lit(SPAN))


def mixing_plan(rows: DataFrame, budget: int | None = None, evenness: float = 0.95, most_repeats: float = 4.0,
                key: str = "doc_id", seed: int = 0) -> DataFrame:
    """One row per source: its `weight`, full `passes`, the `cut` at which its last pass ends, and the `longest` row in that.

    `rows` has `key`, `source` and `tokens`; `budget` is the number of tokens of
    the mix, by default as many as there are. The last pass of a source takes rows
    in their order up to what its weight leaves of the budget, and ends before or after the
    row that crosses it, whichever is nearer. It passes over rows so long that leaving them out
    is always nearer. A source gets one row at least. A source without tokens has weight 0 and one pass.
    """
    totals = materialize(rows.where("tokens > 0").groupBy("source").agg(F.sum("tokens").alias("tokens"), F.min("tokens").alias("shortest")))
    tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = tokens if budget is None else budget
    weight = F.pow(F.col("tokens") / F.lit(max(1, tokens)), F.lit(exponent(totals, budget, evenness, most_repeats)))
    total = totals.agg(F.sum(weight)).first()[0] or 1.0
    quota = F.floor(weight / F.lit(total) * F.lit(budget) + F.lit(1e-6))
    plan = totals.select("source", (weight / F.lit(total)).alias("weight"), F.floor(quota / F.col("tokens")).cast("int").alias("passes"),
                         F.pmod(quota, F.col("tokens")).alias("rest"), "shortest")
    plan = plan.withColumn("longest", F.greatest(2 * F.col("rest") - 1, "shortest")).drop("shortest")
    placed = joined(rows.where("tokens > 0"), plan, plan.count()).where("tokens <= longest").withColumn("place", place(key, seed, F.col("passes")))
    part = F.floor(F.col("place") / F.lit(SPAN // SLICES))
    parts = placed.groupBy("source", "rest", part.alias("part")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(W.partitionBy("source").orderBy("part"))
    ends = materialize(parts.select("source", "part", (upto - F.col("tokens")).alias("before"), upto.alias("upto"), "rest")
                       .where("before <= rest AND rest < upto").select(F.col("source").alias("end_source"), F.col("part").alias("end_part"), "before"))
    last = placed.withColumn("part", part).join(F.broadcast(ends) if ends.count() <= BROADCAST_ROWS else ends,
                                                [F.col("source").eqNullSafe(F.col("end_source")), F.col("part") == F.col("end_part")])
    order = W.partitionBy("source").orderBy("place")
    upto = F.col("before") + F.sum("tokens").over(order.rangeBetween(W.unboundedPreceding, 0))
    under = F.col("before") + F.coalesce(F.sum("tokens").over(order.rangeBetween(W.unboundedPreceding, -1)), F.lit(0))
    nearer = (F.col("upto") - F.col("rest") < F.col("rest") - F.col("under")) | ((F.col("passes") == 0) & (F.col("under") == 0) & F.lit(budget > 0))
    cuts = last.withColumns({"upto": upto, "under": under}).where("upto > rest").groupBy("source").agg(F.min(F.struct("place", (F.col("place") + nearer.cast("int")).alias("cut"))).alias("end"))
    cuts = cuts.select(F.col("source").alias("cut_source"), "end.cut")
    # Without a cut, all rows that the last pass doesn't pass over fit.
    planned = plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "weight", "passes", F.coalesce("cut", F.lit(SPAN)).alias("cut"), "longest")
    blank = rows.groupBy("source").agg(F.coalesce(F.max("tokens"), F.lit(0)).alias("most")).where("most <= 0")
    return planned.union(blank.select("source", F.lit(0.0), F.lit(1), F.lit(0).cast("long"), F.lit(0).cast("long")))


def joined(rows: DataFrame, plan: DataFrame, sources: int) -> DataFrame:
    """Rows with their source's plan; the plan goes to all executors if it is short."""
    named = plan.withColumnRenamed("source", "planned_source")
    return rows.join(F.broadcast(named) if sources <= BROADCAST_ROWS else named, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source")


def mix(rows: DataFrame, plan: DataFrame, key: str = "doc_id", seed: int = 0, blocks: int = 64,
        tokens: str | Column = "tokens") -> DataFrame:
    """Every row as often as its source's plan says, dealt into blocks of like composition.

    Adds `epoch` (which pass over its source), `block` (0 to blocks - 1) and
    `place`. Read block by block, and by `place` within, the rows are in training
    order: each block has the sources in the plan's weights. A source's order is
    another in every pass. Rows without tokens come along. `tokens` is as in the plan.
    Columns named like the three in the input are replaced; all others stay.
    """
    plan = materialize(plan.select("source", *(F.col(c).alias(f"_{c}") for c in ("passes", "cut", "longest"))))
    chosen = joined(rows.drop("epoch", "block", "place"), plan, plan.count())
    last = (place(key, seed, F.col("_passes")) < F.col("_cut")) & (F.coalesce(tokens, F.lit(0)) <= F.col("_longest"))
    copies = chosen.withColumn("_times", F.col("_passes") + last.cast("int")).where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    at = place(key, seed, F.col("epoch"))
    whole = F.col("_passes") + F.col("_cut") / F.lit(SPAN)
    block = F.floor((F.col("epoch") + at / F.lit(SPAN)) / whole * blocks).cast("int")
    return copies.withColumns({"block": F.least(block, F.lit(blocks - 1)), "place": at}).drop("_times", "_passes", "_cut", "_longest")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, with block and place of each."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = materialize(documents.select("doc_id", "source", words("text").alias("tokens")))
    return mix(rows, mixing_plan(rows))
