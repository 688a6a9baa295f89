"""Toxic passages: the highest-scoring runs of words, and how surprising they are.

Words that toxic texts use more than others score their log-odds, less what may
be chance in few texts; every other word scores a small loss. A word that the
labelled rows hardly know is judged by its stem, as inflected languages need. All maximal segments of a text come from one
scan. The chance that a text of its length has such a segment by accident,
which follows an extreme-value distribution, decides which passages count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import mixed, slices, tidy, utf8, widened, word_hashes
from eventide.llm.linear import logistic, sigmoid
from eventide.llm.sampling import about, fold
from eventide.session import materialize

#: Words hold letters only; bytes beyond ASCII count as letters where `BREAK` and `UNSPACED` don't say otherwise.
WORD = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
#: Characters that end a word, and characters of scripts that put no spaces between words.
BREAK, UNSPACED = 1, 2
#: Thai to Lao, Burmese, Khmer, kana, Han, and kana of half width.
SCRIPTS = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]
KIND = np.array([BREAK if category(chr(c))[0] in "PZ" else 0 for c in range(1 << 16)], np.uint8)
for low, high in SCRIPTS:
    KIND[low : high + 1][KIND[low : high + 1] == 0] = UNSPACED
FOLDS, HELD_OUT = 4, 2
FLAG_SCORE = 0.3
#: A word scores its log-odds less so many standard errors; the labelled rows themselves choose how many.
ERRORS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
#: Parts of the labelled rows that are judged by what the others teach.
PARTS = 4
#: A stem is the first bytes of a word; a word in fewer texts than this is judged by its stem.
STEM_BYTES, KNOWN_TEXTS = 5, 3
STEM = np.uint64(0xA5A5A5A5A5A5A5A5)
#: Weight of the prior that follows a word's use in all texts; half a use of each word comes on top.
PRIOR_WORDS = 1000
#: Score of every other word; a passage bridges a gap of (score / loss) such words.
LOSS = -0.25
#: A passage counts if chance makes one as strong in fewer than this share of clean texts.
CHANCE = 0.2
PASSAGES = "passages array<struct<start:long,end:long,score:double,chance:double>>"


def text_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every whole word and of its stem, where each text starts among the words, and first and end byte of each.

    In scripts without spaces, each pair of neighbouring characters is a word, and so is a character without neighbours.
    """
    if not (data >= 0xC2).any():
        hashes, begins, places = word_hashes(data, starts, WORD)
        return hashes, word_hashes(data, starts, WORD, STEM_BYTES)[0] ^ STEM, begins, places
    padded = np.append(data, np.zeros(3, np.uint8))
    first = np.flatnonzero(data >= 0xC2)
    size = 2 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
    code = data[first].astype(np.int64) & (0x7F >> size)
    for k in (1, 2, 3):
        code = np.where(size > k, code << 6 | padded[first + k] & 0x3F, code)
    kind = np.where(code < 1 << 16, KIND[np.minimum(code, 0xFFFF)], np.where(code >= 0x20000, UNSPACED, 0))
    spaced = data.copy()
    for k in range(4):
        spaced[first[(kind > 0) & (size > k)] + k] = 32
    hashes, _, places = word_hashes(spaced, starts, WORD)
    stems = word_hashes(spaced, starts, WORD, STEM_BYTES)[0] ^ STEM
    first, size, code = (x[kind == UNSPACED] for x in (first, size, code))
    if len(first):
        follows = (first[1:] == first[:-1] + size[:-1]) & ~np.isin(first[1:], starts)
        pair, after = np.append(follows, False), np.append(False, follows)
        kept = np.flatnonzero(pair | ~after)
        other = np.minimum(kept + pair[kept], len(first) - 1)
        grams = mixed(((code[kept] << 21) + np.where(pair[kept], code[other], 0)).astype(np.uint64))
        hashes, stems, places = np.concatenate([hashes, grams]), np.concatenate([stems, grams ^ STEM]), np.concatenate([places, np.stack([first[kept], first[other] + size[other]], 1)])
        order = np.argsort(places[:, 0], kind="stable")
        hashes, stems, places = hashes[order], stems[order], places[order]
    return hashes, stems, np.searchsorted(places[:, 0], starts), places


def segments(scores: list[float], before: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments, as (first, last, score), of a row of gains with losses between them.

    `before` is the running total just before each gain. Each segment scores more
    than any part of it and can't grow without losing score.
    """
    out: list[tuple[int, int, float, float]] = []  # first, last, total before it, total after it
    for i, (gain, low) in enumerate(zip(scores, before, strict=True)):
        first, high = i, low + gain
        while True:
            k = len(out) - 1
            while k >= 0 and out[k][2] >= low:
                k -= 1
            if k < 0 or out[k][3] >= high:
                out.append((first, i, low, high))
                break
            first, _, low, _ = out[k]
            del out[k:]
    return [(first, last, high - low) for first, last, low, high in out]


@dataclass
class ToxicityModel:
    """Hashes of known words and of marking stems with their scores (0: clean), and the two constants of the extreme-value distribution."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def passages(self, texts: pa.Array) -> list[list[dict]]:
        """Passages of each whole text with the chance of each, as byte positions in UTF-8."""
        data, origin = utf8(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(self.words):
            return out
        hashes, stems, starts, places = text_words(data, origin)
        number, stem = (np.minimum(np.searchsorted(self.words, x), len(self.words) - 1) for x in (hashes, stems))
        number = np.where(self.words[number] == hashes, number, np.where(self.words[stem] == stems, stem, -1))
        gains = np.append(self.scores, 0.0)[number]
        marked = np.flatnonzero(gains)
        gains = gains[marked]
        text = np.searchsorted(starts, marked, "right") - 1
        before = np.concatenate([[0], np.cumsum(gains - LOSS)[:-1]]) + LOSS * marked if len(marked) else gains
        edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:], strict=False):
            row, length = text[a], starts[text[a] + 1] - starts[text[a]]
            for first, last, score in segments(gains[a:b].tolist(), before[a:b].tolist()):
                chance = -np.expm1(-self.scale * length * np.exp(-self.decay * score))
                out[row].append({"start": int(places[marked[a + first], 0] - origin[row]), "end": int(places[marked[a + last], 1] - origin[row]), "score": score, "chance": float(chance)})
        return out

    def evidence(self, passages: list[dict]) -> float:
        """How far the passages that count lie beyond chance together, as a logarithm, since one is nearly enough."""
        return float(np.log1p(sum(np.log(CHANCE / max(p["chance"], 1e-30)) for p in passages if p["chance"] < CHANCE)))


@dataclass
class WordCounts:
    """In how many clean and toxic texts of each part of the labelled rows a word or stem stands, and the sums over all words."""

    words: np.ndarray  # hashes in ascending order
    stems: np.ndarray  # which of them are stems
    texts: np.ndarray  # part, label, word
    totals: np.ndarray  # part, label

    def model(self, errors: float, without: int | None = None) -> ToxicityModel:
        """Marking words, learned from all parts but `without`. A word has to stand in two toxic texts.

        The log-odds have a Dirichlet prior in proportion to a word's use in all texts.
        """
        parts = [part for part in range(PARTS) if part != without]
        counts, total = self.texts[parts].sum(0), self.totals[parts].sum(0)
        model = ToxicityModel()
        if not total.all():
            return model
        # Without this word's own uses in toxic or in clean texts, both sides would use it alike.
        share = (total / total.sum())[:, None]
        used = counts + share * (1 + counts.sum(0) / total.sum() * PRIOR_WORDS)
        odds = np.log(used[1] / share[1]) - np.log(used[0] / share[0])
        scores = odds - errors * np.sqrt((1 / used).sum(0))
        marks = (scores > 0) & (counts[1] >= 2)
        known = marks | ~self.stems & (counts.sum(0) >= KNOWN_TEXTS)
        model.words, model.scores = self.words[known], np.where(marks, np.minimum(scores, 6.0), 0.0)[known]
        # Chance of each marking word in clean text gives the decay: the mean of exp(decay * score) is 1.
        rate = (counts[0, marks] + 0.5) / max(1, total[0])
        low, high = 0.0, 50.0
        for _ in range(60):
            middle = (low + high) / 2
            mean = (rate * np.exp(middle * np.minimum(scores[marks], 6.0))).sum() + (1 - rate.sum()) * np.exp(middle * LOSS)
            low, high = (middle, high) if mean < 1 else (low, middle)
        model.decay = max(low, 1e-3)
        model.scale = float(rate.sum())  # a segment can only begin at a marking word
        return model


def count_words(rows: DataFrame) -> WordCounts:
    """Count words and stems of rows with `part`, `label` and `text`, each once per text; those of a single text stay off the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hashes, stems, starts, _ = text_words(*utf8(batch.column("text")))
            cell = batch.column("part").to_numpy() * 2 + batch.column("label").to_numpy()
            for kind, found in enumerate((hashes, stems)):
                each = [np.unique(found[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
                words = np.concatenate(each)
                columns = words.view(np.int64), np.full(len(words), kind, bool), np.repeat(cell, [len(x) for x in each]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["word", "stem", "cell"])

    seen = rows.select("part", "label", "text").mapInArrow(tidy(run), "word long, stem boolean, cell int")
    counts = seen.groupBy("word", "stem").agg(*(F.count_if(F.col("cell") == cell).alias(f"c{cell}") for cell in range(2 * PARTS)))
    counts = materialize(counts)
    totals = counts.where("NOT stem").agg(*(F.coalesce(F.sum(f"c{cell}"), F.lit(0)) for cell in range(2 * PARTS))).first()
    kept = counts.where(sum(F.col(f"c{cell}") for cell in range(2 * PARTS)) >= 2).toPandas()
    words = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    texts = kept[[f"c{cell}" for cell in range(2 * PARTS)]].to_numpy(float).T.reshape(PARTS, 2, -1)
    return WordCounts(words[order], kept["stem"].to_numpy(bool)[order], texts[:, :, order], np.array(totals, float).reshape(PARTS, 2))


def fit_toxicity(labelled: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", sample_rows: int = 6000) -> ToxicityModel:
    """Learn from about `sample_rows` whole texts with `label` 1 (toxic) or 0, whatever the table's size.

    Each part of them is judged by models that the other parts teach, one for each
    of ERRORS. The number of errors that foretells the labels best makes the final
    model from all parts, and the same forecasts calibrate its score. Without rows
    of both kinds no word marks toxic text, and every text scores the share of
    toxic rows. The driver gets word counts and a few numbers for each text.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    sample = materialize(about(rows, "key", sample_rows).withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")))
    counts = count_words(sample)
    models = [[counts.model(errors, part) for errors in ERRORS] for part in range(PARTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            parts = batch.column("part").to_numpy()
            out = np.zeros((len(ERRORS), batch.num_rows))
            for part in np.unique(parts):
                at = np.flatnonzero(parts == part)
                texts = batch.column("text").take(pa.array(at))
                for k, model in enumerate(models[part]):
                    out[k, at] = [model.evidence(found) for found in model.passages(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(out.T), pa.list_(pa.float64()))], names=["label", "evidence"])

    judged = sample.select("label", "part", "text").mapInArrow(tidy(run), "label int, evidence array<double>").collect()
    y = np.array([r["label"] for r in judged], float)
    x = np.array([r["evidence"] for r in judged], float).reshape(len(y), len(ERRORS))
    lines = [logistic(column, y) for column in x.T]
    chance = [np.clip(sigmoid(slope * column + intercept), 1e-6, 1 - 1e-6) for column, (slope, intercept) in zip(x.T, lines, strict=True)]
    best = int(np.argmax([(y * np.log(p) + (1 - y) * np.log(1 - p)).sum() for p in chance]))
    model = counts.model(ERRORS[best])
    model.slope, model.intercept = lines[best]
    return model


def find_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1) and `passages`, the toxic passages of each whole text.

    `start` and `end` of a passage are byte positions in the UTF-8 text. NULL and
    empty texts have no passage and get the score of clean text. Columns of these
    names in the input are replaced; all others stay as they are.
    """
    kept = documents.drop("toxicity", "passages")
    schema = widened(kept, f"toxicity double, {PASSAGES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())]))
        for batch in slices(batches, text, 2 << 20):
            found = model.passages(batch.column(text))
            x = np.array([model.evidence(p) for p in found])
            found = [[p for p in row if p["chance"] < CHANCE] for row in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sigmoid(model.slope * x + model.intercept)), pa.array(found, kind)],
                                             names=[*batch.schema.names, "toxicity", "passages"])

    return kept.mapInArrow(tidy(run), schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out quarter's labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", "toxic")
    scored = find_toxicity(documents, fit_toxicity(documents.join(labels, "doc_id")))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= FLAG_SCORE).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
