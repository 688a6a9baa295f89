"""Language of a text: first its family, then the language within the family.

All models are linear in the frequencies of three-byte sequences, so one pass
over a text's bytes gives the margins of every model at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import slices, tidy, utf8, widened
from eventide.llm.linear import sigmoid, support_vectors
from eventide.llm.sampling import about, fold

#: Members of language families, by ISO 639-1 code. A language not listed is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "gd", "cy", "br"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "gu", "pa", "ne", "si"],
    "semitic": ["ar", "he", "mt", "am"],
}
FEATURES = 4096
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
#: Steepness of the curve from a margin to a share of confidence.
STEEP = 4.0


def features(data: np.ndarray) -> np.ndarray:
    """Feature number of the three bytes that start at each place; case, digits and signs don't count."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data)
    low[(low < 97) | ((low > 122) & (low < 128))] = 32
    accent = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    low[1:][accent] += 32
    wide = low.astype(np.uint32)
    mixed = wide[:-2] * np.uint32(2654435761) + wide[1:-1] * np.uint32(40503 * 65537) + wide[2:] * np.uint32(2246822519)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(FEATURES)


def frequencies(texts: pa.Array) -> list[bytes]:
    """Feature frequencies of each text, as 32-bit floats."""
    data, starts = utf8(texts)
    out = []
    for a, b in zip(starts, starts[1:], strict=False):
        counts = np.bincount(features(data[a:b]), minlength=FEATURES) if b - a > 2 else np.zeros(FEATURES)
        out.append((counts / max(1, b - a - 2)).astype(np.float32).tobytes())
    return out


@dataclass
class LanguageModel:
    """Columns of `weights`: one per family, then one per pair of languages within a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        data, starts = utf8(texts)
        out = np.tile(self.bias, (len(texts), 1))
        if len(data) > 2 and len(self.bias):
            numbers = features(data)
            spans = np.stack([starts[:-1], np.maximum(starts[:-1], starts[1:] - 2)], 1)
            long = spans[:, 1] > spans[:, 0]
            edges = np.append(spans[long].ravel(), len(numbers))
            for k, column in enumerate(self.weights.T):
                sums = np.add.reduceat(np.append(column[numbers], np.float32(0)), edges[:-1], dtype=np.float64)[::2]
                out[long, k] += sums / (spans[long, 1] - spans[long, 0])
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each text: the best family, then the language that wins most duels in it."""
        margins = self.margins(texts)
        if not self.families:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        odds = np.exp(STEEP * np.clip(margins[:, : len(self.families)], -5, 5))
        share = odds / odds.sum(1, keepdims=True)
        family = share.argmax(1)
        language, score = np.empty(len(texts), object), share.max(1)
        for number, members in enumerate(self.families):
            rows = np.flatnonzero(family == number)
            won, sure = np.zeros((2, len(rows), len(members)))
            for k, (one, other) in enumerate(self.pairs, len(self.families)):
                if one in members:
                    p = sigmoid(STEEP * margins[rows, k])
                    for name, value in ((one, p), (other, 1 - p)):
                        won[:, members.index(name)] += value > 0.5
                        sure[:, members.index(name)] += value / (len(members) - 1)
            best = (won + sure / 2).argmax(1)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                score[rows] *= sure[np.arange(len(rows)), best]
        return language, score


def fit_languages(labelled: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text",
                  sample_rows: int = 2000) -> LanguageModel:
    """Learn from about `sample_rows` rows whose text and label are not NULL, whatever the table's size."""
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(frequencies(batch.column("text")), pa.binary())], names=["label", "x"])

    sample = about(rows, "key", sample_rows).mapInArrow(count, "label string, x binary").toPandas()
    names = sorted(set(sample.label))
    family_of = {name: family for family, members in FAMILIES.items() for name in members}
    grouped: dict[str, list[str]] = {}
    for name in names:
        grouped.setdefault(family_of.get(name, name), []).append(name)
    families = list(grouped.values())
    pairs = [pair for members in families for pair in combinations(members, 2)]
    if not names:
        return LanguageModel([], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    x = np.frombuffer(b"".join(sample.x), np.float32).reshape(-1, FEATURES)
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    x, y = x * scale, sample.label.to_numpy()
    tasks = [(np.ones(len(y), bool), np.isin(y, members)) for members in families] + [(np.isin(y, pair), y == pair[0]) for pair in pairs]
    fits = [support_vectors(x[rows], np.where(yes[rows], 1, -1).astype(np.float32)) for rows, yes in tasks]
    return LanguageModel(families, pairs, np.stack([w * scale for w, _ in fits], 1).astype(np.float32), np.array([b for _, b in fits]))


def predict_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1) of each whole text.

    A text that is NULL or has no letter gets 'und' and 0. Columns of these names
    in the input are replaced; all others stay as they are.
    """
    kept = documents.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 4 << 20):
            language, score = model.predict(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(language, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    found = kept.mapInArrow(tidy(run), widened(kept, "lang_pred string, lang_score double"))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
                              "lang_score": F.when(letters, F.col("lang_score")).otherwise(0.0)})


def training_rows(documents: DataFrame) -> DataFrame:
    """Texts with their language label, of the folds that a model may learn from."""
    return documents.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter's labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict_language(documents.select("doc_id", "text"), fit_languages(training_rows(documents)))
    return found.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
