"""Stages of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline

PASSAGE = "twelve words in a row that stand in the benchmark as well"


@pytest.fixture
def docs(spark):
    rows = [(None, f"so {PASSAGE}"), (None, "clean text"), (1, f"and then there are {PASSAGE}"), (1, "other text"), (2, "clean text"), (2, "clean text")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def test_rows_with_missing_and_repeated_ids_are_judged_one_by_one(spark, docs, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [
        (0, "clean text"), (1, "other text"), (2, "clean text"), (2, "clean text")
    ]
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(r.text for r in single.collect()) == [f"and then there are {PASSAGE}", "clean text", "other text", f"so {PASSAGE}"]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_all_stages_with_missing_texts_and_clashing_columns(spark, tmp_path):
    """Made-up documents; the extra columns have names that the stages might use themselves."""
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(120)]
    banner = "this line stands in many documents"
    texts[:4] = [f"{text}\n{banner}" for text in texts[:4]]
    texts += [texts[7], f"{texts[8]} end", f"{texts[9]} {PASSAGE}", "too few words", "", None]
    rows = [(i, text, "en", "web", "mine", "own", "k", "v") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, row_key string, quality string, node string, length string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert set(docs.columns) <= set(kept.columns), name
    found = {row.doc_id: row for row in kept.collect()}
    assert set(range(3, 120)) - {7, 8, 9} <= found.keys() <= set(range(123))
    assert 122 not in found and len({7, 120} & found.keys()) == len({8, 121} & found.keys()) == 1
    assert {(row.row_key, row.quality, row.node, row.length) for row in found.values()} == {("mine", "own", "k", "v")}
    assert [i for i in range(4) if banner in found[i].text] == [3]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").collect()} == found.keys()


def test_an_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
