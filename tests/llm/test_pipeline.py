"""Every stage of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
import pytest

ENGLISH = "the and that have with this from they will would there their what about which when make like time just".split()
GERMAN = "der und das nicht mit dieser von sie wird über schön größe für auch nach wenn machen zeit nur mehr".split()


def _text(seed, words, n=120):
    return " ".join(random.Random(seed).choices(words, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = _text(900, ENGLISH, 40)
    texts = {i: _text(i, GERMAN if i % 3 == 0 else ENGLISH) for i in range(120)}
    texts |= {i: "### $$$ %%% " * 20 + _text(i, ENGLISH, 20) for i in range(200, 260)}  # noise
    texts |= {301: texts[1], 302: texts[1] + " More.", 303: item + " " + _text(303, ENGLISH, 60), 304: None, 305: "", 306: "12 ½ !"}
    rows = [(i, t, "de" if 0 == i % 3 and i < 120 else "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in texts if i < 300], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _left(spark, folder, stage, docs):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return {r.doc_id for r in kept.select("doc_id").collect()}


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(range(120))
    known = _left(spark, folder, corpus_pipeline.known_language, docs)
    assert clean <= known and not known & {304, 305, 306}
    good = _left(spark, folder, corpus_pipeline.good_quality, docs)
    assert clean <= good and not good & set(range(200, 260))
    assert everything - _left(spark, folder, corpus_pipeline.one_of_each_group, docs) >= {301, 302}
    assert _left(spark, folder, corpus_pipeline.no_benchmark_passages, docs) == everything - {303}


def test_stages_take_repeated_rows_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
    twice = docs.where("doc_id = 2").union(docs.where("doc_id = 2"))
    tokens = corpus_pipeline.tokens(spark, twice, folder).collect()
    assert len(tokens) == 2 and tokens[0] == tokens[1] and tokens[0].n_tokens == len(tokens[0].token_ids) > 0
    assert corpus_pipeline.tokens(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(120)) <= got and not got & {301, 302, 303, 304, 305, 306}
