"""Text quality from compression: good text packs better beside good text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import slices, tidy, utf8, widened
from eventide.llm.linear import logistic, sigmoid
from eventide.llm.sampling import about, fold
from eventide.session import materialize

BLOCK_BYTES = 4096
FOLDS = 5
PASS_SCORE = 0.3


@dataclass
class QualityModel:
    """Dictionaries of good and of bad text, and the line from size difference to log-odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            kind = zstandard.DICT_TYPE_FULLDICT if content.startswith(b"\x37\xa4\x30\xec") else zstandard.DICT_TYPE_RAWCONTENT
            words = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=kind)
            words.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False))
        return out

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Of each whole text: (size beside bad text - size beside good text) / own size."""
        good, bad = self.compressors()
        data, starts = utf8(texts)
        raw, out = memoryview(data), np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
            for at in range(a, b, BLOCK_BYTES):
                block = raw[at : min(b, at + BLOCK_BYTES)]
                out[i] += len(bad.compress(block)) - len(good.compress(block))
            out[i] /= max(1, b - a)
        return out


def dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the end of the blocks where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut whole texts into blocks, with the label and a number of each."""
    for batch in slices(batches):
        for key, label, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            raw = text.encode()
            blocks = [raw[at : at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int64()), pa.array([label] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())],
                                             names=["key", "place", "label", "block"])


def fit_quality(labelled: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                sample_rows: int = 4000, sample_blocks: int = 4000, dictionary_bytes: int = 65_536) -> QualityModel:
    """Learn from rows with `label` 1 (good) or 0 (bad); others are left out.

    About `sample_rows` whole texts take part, whatever the size of the table.
    Half of them build the dictionaries, from about `sample_blocks` blocks of 4096
    bytes out of all their parts; the other half calibrate the score. The driver
    gets these blocks and one number for each calibrating text. Without rows of
    both kinds every text scores the share of good rows.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(
        F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    sample = materialize(about(rows, "key", sample_rows))
    first, rest = (sample.where(F.pmod(F.xxhash64("key"), F.lit(2)) == half) for half in (0, 1))
    blocks = materialize(first.mapInArrow(tidy(in_blocks), "key long, place long, label int, block binary").withColumn("key", F.xxhash64("key", "place")))
    chosen = about(blocks, "key", sample_blocks).select("label", "block").collect()
    model = QualityModel(*(dictionary([bytes(r["block"]) for r in chosen if r["label"] == kind], dictionary_bytes) for kind in (1, 0)))
    if not (model.good and model.bad):
        y = [r["label"] for r in sample.select("label").collect()]
        x = [0.0] * len(y)
    else:
        found = compressed_differences(rest.select("label", "text"), model).select("label", "difference").collect()
        x, y = [r["difference"] for r in found], [r["label"] for r in found]
    model.slope, model.intercept = logistic(np.array(x, float), np.array(y, float))
    return model


def compressed_differences(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `difference`, how much better each whole text packs beside good text than beside bad text."""
    kept = documents.drop("difference")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.differences(batch.column(text)))], names=[*batch.schema.names, "difference"])

    return kept.mapInArrow(tidy(run), widened(kept, "difference double"))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `quality_score`, from 0 (bad) to 1 (good), of each whole text.

    NULL and empty texts get the score of no size difference. A column of this
    name in the input is replaced; all others stay as they are.
    """
    kept = documents.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            score = sigmoid(model.slope * model.differences(batch.column(text)) + model.intercept)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "quality_score"])

    return kept.mapInArrow(tidy(run), widened(kept, "quality_score double"))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their quality label, of the folds that a model may learn from."""
    known = labels.where(fold("doc_id", FOLDS) != 0).select("doc_id", "quality")
    return documents.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth's labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(training_rows(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= PASS_SCORE).cast("int").alias("predicted"))
