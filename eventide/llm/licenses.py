"""License notices in texts, in DataFrame operations only.

Texts are cut into overlapping windows of words. The smallest hashes of a
window's shingles retrieve templates with a like smallest hash; then the share of
the template's shingles that the window holds decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.notices import NOTICES
from eventide.session import materialize

WORDS = 3
LEAST_SHARE = 0.8
#: One smallest hash each. A window twice as long as a notice within it agrees in one with a chance
#: of about 0.4 or more, so that all 24 miss fewer than one notice in 200,000.
BANDS = 24
BROADCAST_ROWS = 1_000_000


def shingled(rows: DataFrame, text: str) -> DataFrame:
    """`text` replaced by `all`: hashes of each run of three words, in order. A text with fewer words has none.

    Each step is a column of its own, so that no text is split more than once.
    """
    words = rows.withColumn("words", F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")).drop(text)
    sized = words.withColumn("runs", F.greatest(F.size("words") - (WORDS - 1), F.lit(0)))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.col("runs") + 1), lambda a, b: F.xxhash64(a, b))
    threes = F.zip_with(F.slice(pairs, F.lit(1), F.col("runs")), F.slice("words", F.lit(3), F.col("runs")), lambda a, b: F.xxhash64(a, b))
    return sized.withColumn("all", threes).drop("words", "runs")


def bands(values: Column) -> Column:
    """The smallest hash under each of BANDS orders, marked with its band."""
    def smallest(order: int) -> Column:
        return F.array_min(F.transform(values, lambda h: h.bitwiseXOR(F.lit(order))))

    return F.array(*[F.xxhash64(F.lit(band), smallest(order)) for band, order in enumerate(ORDERS)])


#: An order is that of the hashes with these bits turned, spread over the top of the range.
ORDERS = [((k * 0x9E3779B97F4A7C15 + 0x5851F42D4C957F2D) % (1 << 64)) - (1 << 63) for k in range(1, BANDS + 1)]


def variants(known: DataFrame) -> DataFrame:
    """`id` and `variants`: for each notice, the shingles that tell it (`own`) and another license's like notice (`other`) apart."""
    one = known.select("id", "license", "notice")
    two = one.select(*[F.col(c).alias(f"{c}_2") for c in one.columns])
    parts = one.select("id", "license", F.size("notice").alias("size"), F.explode("notice").alias("shingle"))
    others = parts.select(*[F.col(c).alias(f"{c}_2") for c in ("id", "license", "size")], "shingle")
    alike = parts.join(others, "shingle").where("license != license_2").groupBy("id", "id_2").agg(F.count("*").alias("common"), F.min(F.least("size", "size_2")).alias("least"))
    pairs = alike.where("2 * common >= least").select("id", "id_2").join(one, "id").join(two, "id_2")
    apart = F.struct(F.array_except("notice", "notice_2").alias("own"), F.array_except("notice_2", "notice").alias("other"))
    return pairs.groupBy("id").agg(F.collect_list(apart).alias("variants"))


def told_apart(window: Column, own: Column, other: Column) -> Column:
    """Whether a window holds half of `own`, or at least follows it in most places where it and `other` differ."""
    held, missing = F.size(F.array_intersect(window, own)), F.size(other) - F.size(F.array_intersect(window, other))
    return ((F.size(own) > 0) & (2 * held >= F.size(own))) | (2 * (held + missing) > F.size(own) + F.size(other))


def scan_licenses(documents: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `license`, `share` and `word`: each license whose notice a text holds, with the best match.

    Of two licenses' notices that share most of their words, one counts where the text holds what tells it from the other.
    `templates` has `license` and `text`; a template shorter than WORDS words finds
    nothing. `share` is the part of the notice's shingles found in one window,
    `word` the number of the window's first word. NULL and empty texts match nothing.
    """
    known = shingled(templates.select("license", "text"), "text").select("license", F.array_distinct("all").alias("notice")).where(F.size("notice") > 0).distinct()
    known = known.withColumn("id", F.xxhash64("license", "notice")).withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice"))) + 1).cast("int"))
    parts = known.select(F.explode("notice").alias("shingle")).distinct()
    size = parts.count()
    widths = [r["width"] for r in known.select("width").distinct().orderBy("width").collect()]
    rows = shingled(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), "text")
    places = F.sequence(F.lit(0), F.size("all") - 1)
    if size <= BROADCAST_ROWS // 100:
        # Windows without any template's shingle can't match, and most texts have no other windows.
        marks = [r["shingle"] for r in parts.collect()]
        places = F.array_compact(F.transform("all", lambda shingle, place: F.when(shingle.isin(marks), place)))
    rows = rows.withColumn("places", F.when(F.size("all") > 0, places))
    # Windows begin at each half of their width, so that two of each width hold a place.
    begins = F.array_distinct(F.flatten(F.transform("places", lambda place: F.array(*[
        F.struct(F.lit(w).alias("width"), ((F.floor(place / (w // 2)) - back) * (w // 2)).cast("int").alias("word")) for w in widths for back in (0, 1)]))))
    begins = begins if widths else F.expr("cast(NULL AS array<struct<width:int,word:int>>)")
    # An outer explode keeps the filter above it: below, Spark would compute the shingles once more for it.
    windows = materialize(rows.withColumn("w", F.explode_outer(begins)).where("w.word >= 0").select(
        "key", "w.width", "w.word", F.array_distinct(F.slice("all", F.col("w.word") + 1, F.col("w.width"))).alias("window")))
    few = F.broadcast if size <= BROADCAST_ROWS // 100 else lambda rows: rows
    banded = few(known.select("id", "width", F.explode(bands(F.col("notice"))).alias("band")))
    share = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    met = windows.withColumn("band", F.explode(bands(F.col("window")))).join(banded, ["width", "band"]).drop("band", "width")
    found = met.join(few(known.join(variants(known), "id", "left").drop("width")), "id").withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
    found = found.where(F.coalesce(F.forall("variants", lambda v: told_apart(F.col("window"), v["own"], v["other"])), F.lit(True)))
    best = found.groupBy("key", "license").agg(F.min_by(F.struct("share", "word"), F.struct(-F.col("share"), "word")).alias("best"))
    return best.select(F.col("key").alias(key), "license", "best.share", "best.word")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notice a document holds."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), spark.createDataFrame(NOTICES, "license string, text string"))
