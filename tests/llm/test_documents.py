"""The document queries and every stage of the corpus pipeline on a small folder of odd rows, made up here."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import bpe, jaccard_join, language, licenses, mixing, quality, repeats, token_files, toxicity, winnowing

SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from the old stone mill near the river bank today"
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und läuft weit weg von der alten Mühle am Fluss"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    rows = [(0, None, None, None), (1, "", "en", "s"), (2, " \n ", None, "s"), (3, "a", "de", None), (4, SENTENCE * 900, "en", "long")]
    for i in range(5, 240):
        words = (GERMAN if i % 3 == 0 else SENTENCE).split()
        text = " ".join(rng.permutation(words).tolist() * 3 + [f"w{i}"])
        junk = "$$$ ### 0x0 " * 40 if i % 5 == 0 else ""
        rows.append((i, junk or text + (" you worthless idiot moron idiot" if i % 7 == 0 else ""), "de" if i % 3 == 0 else "en", "big" if i % 4 else "small"))
    return [*rows, *((i + 1000, *row) for i, *row in rows[20:30])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    # Columns that operators use inside must come through.
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    frame = frame.withColumns({name: F.lit("own") for name in ("weight", "times", "cut", "score", "part", "key")})
    frame.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 != 0), int(i % 7 == 0 and i % 5 != 0)) for i in range(5, 240)] + [(0, 1, 0), (1, None, None), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job,folds,held_out,value", [
    (language.document_languages, 4, 2, "lang_pred"), (toxicity.document_toxicity, 4, 2, "predicted"), (quality.document_quality, 5, 0, "predicted")])
def test_predictions_of_documents(spark, folder, rows, job, folds, held_out, value):
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    assert sorted(found) == sorted(i for i, *_ in rows)
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % folds == held_out) and 0 <= row.score <= 1
        assert value == "lang_pred" or row.predicted == int(row.score >= 0.3)
    if value == "lang_pred":
        assert {found[i].lang_pred for i in (0, 1, 2)} == {"und"}
        right = [found[i].lang_pred == lang for i, text, lang, _ in rows[5:] if "$" not in text]
    else:
        right = [found[i].predicted == (int(i % 5 != 0) if job is quality.document_quality else int("idiot" in text)) for i, text, *_ in rows[5:]]
    assert np.mean(right) > 0.95


def test_edited_fingerprints_equal_plain_python(spark, folder, rows):
    found = {r.doc_id: r for r in winnowing.document_fingerprints(spark, folder).collect()}
    order = sorted(((i, text or "") for i, text, *_ in rows), reverse=True)

    def hashes(text):
        return {int(h) for h in winnowing.kept_grams([text])[0][0]}

    for (i, text), (_, other) in zip(order, order[1:] + order[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        own, changed, following = hashes(text), hashes(edited), hashes(other)
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(len(own & changed) / len(own | changed) if own | changed else 1)
        assert row.near_next == pytest.approx(len(own & following) / len(own | following) if own | following else 1)


@pytest.mark.parametrize("job", [token_files.document_token_files, licenses.document_licenses, mixing.document_mix, bpe.document_bpe_round_trip, jaccard_join.document_links, repeats.document_repeats])
def test_other_queries_take_odd_rows(spark, folder, rows, job):
    found = job(spark, folder).collect()
    assert {r.doc_id for r in found} <= {i for i, *_ in rows}
    assert job is licenses.document_licenses or job is mixing.document_mix or len(found) == len(rows)


def test_stages_keep_good_documents_and_all_columns(spark, folder, rows):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = documents.columns, {i: text for i, text, *_ in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0
        kept = spark.createDataFrame(stage(spark, documents, folder).collect() or [], stage(spark, documents, folder).schema)
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "quality":
            assert np.mean([i in ids for i in range(5, 240) if i % 5]) > 0.95 and not any("$" in (texts[i] or "") for i in ids)
        if name == "language":
            assert not ids & {0, 1, 2} and np.mean([i in ids for i in range(5, 240) if i % 5]) > 0.95
        if name == "near copies":
            assert not ids & {i for i in texts if i >= 1000}
        if name != "token ids":
            assert kept.columns == columns
        documents = kept
    assert {"n_tokens", "token_ids"} <= set(documents.columns)
