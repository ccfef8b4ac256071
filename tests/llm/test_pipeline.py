"""Every stage of the pipeline on small tables made up for the tests, with odd rows and column names."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `my col` string, `a-b` int, `a.b` int, rate double, next string"
PASSAGE = "the benchmark asks which river flows past the old mill and into the northern sea at dusk"


def prose(seed, words=90):
    rnd = random.Random(seed)
    return ". ".join(" ".join(f"w{rnd.randrange(900)}" for _ in range(10)) for _ in range(words // 10))


@pytest.fixture(scope="module")
def tables(spark):
    from logweave.workspace import new_run_dir

    folder = new_run_dir(spark, "test_pipeline")
    spark.createDataFrame([("1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 9 == 0)) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose("shared", 60)
    texts = {i: prose(i) for i in range(30)}
    texts |= {30: texts[3], 31: texts[4] + " end", 32: f"{prose(32)} {PASSAGE}", 33: "too short", 34: None, 35: "",
              36: f"{prose(36)} {shared}", 37: f"{prose(37)} {shared}"}
    rows = [(i, t, "en", "s", len(t or ""), "x", 1, 2, 9.5, "n") for i, t in texts.items()] + [(None, prose("x"), None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


GONE = {"quality rules": {33, 34, 35}, "near-duplicates": {30, 31}, "repeated strings": {30}, "benchmark passages": {32}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_rows_and_columns(spark, tables, docs, name, stage):
    out = stage(spark, docs, tables)
    kept = {r.doc_id: r for r in out.collect()}
    if name == "mix":
        assert out.columns == [*[c for c in docs.columns if c != "rate"], "rate", "copies"]
        assert all(0 < r.rate and r.copies > 0 for r in kept.values())
    else:
        assert out.schema.names == docs.schema.names
        missing = {r.doc_id for r in docs.collect()} - set(kept)
        assert missing == GONE[name], missing
        assert all((r["my col"], r["a-b"], r["a.b"], r.rate) == ("x", 1, 2, 9.5) for i, r in kept.items() if i is not None)
    if name == "repeated strings":
        assert len(kept[37].text) < len(kept[36].text) - 200 and kept[5].text == prose(5)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_no_documents(spark, tables, docs, name, stage):
    assert stage(spark, docs.where("false"), tables).count() == 0
