"""The stages from raw documents to a training mix, on small texts made up here."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(name):
    return "\n".join(" ".join(f"{name}{chr(97 + i)}{chr(97 + j)}" for j in range(5)) for i in range(8))


def _documents(spark):
    """Rows without an id, a row three times, and an id with two texts of which one
    is a copy of an earlier document."""
    texts = [(None, _text("sail")), (None, _text("mast")), *[(1, _text("wind"))] * 3, (2, _text("wave")), (3, _text("wave") + " end"), (3, _text("tide"))]
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], DOCS)


def test_new_lines_keep_every_row(spark):
    docs = _documents(spark).where("doc_id is null or doc_id < 3")
    got = corpus_pipeline.new_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(got.collect()) == Counter(docs.collect())


def test_one_row_stays_of_each_document(spark):
    docs = _documents(spark)
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    want = [(None, _text("sail")), (None, _text("mast")), (1, _text("wind")), (2, _text("wave")), (3, _text("tide"))]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(want)


def test_documents_without_id_and_repeated_ones_reach_the_mix_once(spark, scratch_dir):
    _documents(spark).where("doc_id is null or doc_id < 3").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("a", "no such passage")], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).where("copy = 0").collect()
    assert Counter(r.doc_id for r in got) == {None: 2, 1: 1, 2: 1}
