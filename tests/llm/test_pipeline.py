"""The corpus pipeline on rows made up for the test."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def line(seed, n):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdgklmnprst')}{pick.choice('aeiou')}{pick.randrange(10**6)}" for _ in range(n))


def kept_texts(spark, tmp_path, rows):
    """The texts that reach the last stage, in order."""
    item = line("item", 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], SCHEMA)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = str(tmp_path / f"stage-{number}")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text.strip(), r.n_chars == len(r.text)) for r in docs.collect())


def test_one_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    passage = line("passage", 40)
    rows = [(1, line("a", 60))] * 2  # a repeated row
    rows += [(2, line("b", 60)), (2, f"{line('c', 50)} {passage}")]  # two texts under one id
    rows += [(None, line("d", 60))] * 2 + [(None, f"{line('e', 50)} {passage}"), (None, f"{line('f', 20)} {line('item', 30)}")]
    expected = [(-1, line("d", 60)), (-1, line("e", 50)), (1, line("a", 60)), (2, line("b", 60)), (2, line("c", 50))]
    assert kept_texts(spark, tmp_path, rows) == sorted((*row, True) for row in expected)


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, line("a", 60)), (2, "привет"), (3, "12 \u2014 34"), (4, None)]
    docs = spark.createDataFrame([(i, text, None, "web", 0) for i, text in rows], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_columns_named_like_those_of_the_stages_come_through(spark, tmp_path):
    own = {"score": "7", "lang_pred": "own", "row_id": "r", "kept_text": "k", "document": "d"}
    passage = line("passage", 40)
    rows = [(i, f"{line(i, 60)} {passage}", "en", "web", 0, *own.values()) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {name} string" for name in own))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert [(r.doc_id, r.text.strip(), *(r[name] for name in own)) for r in docs.orderBy("doc_id").collect()] == [(i, line(i, 60), *own.values()) for i in range(3)]


def test_texts_are_sent_once_to_have_their_language_told(spark, tmp_path, monkeypatch):
    sent = []
    identify = corpus_pipeline.language_id.identify_languages
    monkeypatch.setattr(corpus_pipeline.language_id, "identify_languages", lambda docs, model: sent.append(docs) or identify(docs, model))
    docs = spark.createDataFrame([(1, line("a", 60), "en", "web", 0), (2, None, "en", "web", 0)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == [*docs.columns, "corpus_row"]
    assert [(r.doc_id, r.text, r.lang) for r in kept.collect()] == [(1, line("a", 60), "en")]
    assert sent[0].schema.simpleString().count("text:") == 1


def test_passages_are_cut_with_one_join_of_all_texts(spark, tmp_path):
    rows = [(i, f"{line(i, 60)} {line('passage', 40)}", "en", "web", 0, i) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA + ", corpus_row long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert sorted((r.doc_id, r.text.strip(), r.n_chars == len(r.text)) for r in cut.collect()) == [(i, line(i, 60), True) for i in range(3)]


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages, corpus_pipeline.pack_sequences])
def test_stages_send_texts_to_python_in_small_batches(spark, tmp_path, stage):
    own = spark.newSession()
    docs = own.createDataFrame([(1, line("a", 60), None, "web", 0, 1)], SCHEMA + ", corpus_row long")
    stage(own, docs, str(tmp_path))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    long_texts = own.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    found = [row["size"] for row in long_texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 8_000_000
    assert max(found) < 1_500_000
