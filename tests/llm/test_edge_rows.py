"""Every corpus operator on awkward tables: empty, nulls, long texts, repeated rows, clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlcat.llm import decontamination, language, main_text, neighbours, pieces, pii, quality, repeats, sharding, simhash

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "shard int, score double, fingerprint string, spans string, ids string, language string, content string"
)
PROSE = "the cat of the house is in the garden and it was not on the roof with that dog "
ROWS = [
    (1, PROSE * 3, "en", "a"),
    (2, PROSE * 3, "en", "a"),
    (3, None, None, None),
    (4, "", "en", ""),
    (5, "word", None, "b"),
    (6, "x" * 200_000, "en", "a"),
    (7, PROSE * 3000, "en", "a"),
    (8, "  \n\t ", "de", "b"),
    (9, "der hund und die katze sind nicht in dem haus " * 4, "de", "b"),
    (9, "der hund und die katze sind nicht in dem haus " * 4, "de", "b"),
]


@pytest.fixture(scope="module", params=["rows", "empty"])
def folder(request, spark, tmp_path_factory):
    """A data folder of made-up documents, or of tables without rows."""
    path = str(tmp_path_factory.mktemp(request.param))
    rows = [(*r, len(r[1]) if r[1] else None, 0, 0.0, "f", "s", "i", "l", "c") for r in ROWS]
    some = request.param == "rows"
    spark.createDataFrame(rows if some else [], SCHEMA).write.parquet(f"{path}/documents.parquet")
    bench = [(1, PROSE), (1, PROSE), (2, None), (None, "word"), (3, "")]
    spark.createDataFrame(bench if some else [], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(1, 1, 0), (4, 0, 0), (5, None, None)]
    spark.createDataFrame(labels if some else [], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    pages = [(1, "u", None), (2, None, ""), (3, "http://a.b.de/x", "<p>" + PROSE * 2), (3, "http://a.b.de/x", "<a" * 9000)]
    spark.createDataFrame(pages if some else [], "page_id long, url string, html string").write.parquet(
        f"{path}/pages.parquet"
    )
    nan = float("nan")
    vectors = [(0, [0.5, 1.0]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [0.5, 1.0]), (5, [0.5, 1.0]), (20, [])]
    spark.createDataFrame(vectors if some else [], "vec_id long, embedding array<float>").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return path, some


def documents_of(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


@pytest.mark.parametrize(
    "query",
    [
        quality.document_quality,
        repeats.document_repeats,
        pii.document_personal_data,
        pieces.document_tokens,
        simhash.document_components,
        sharding.document_shards,
        decontamination.document_passages,
        language.document_languages,
    ],
)
def test_every_document_has_a_row(spark, folder, query):
    path, some = folder
    ids = sorted(r.doc_id for r in query(spark, path).select("doc_id").collect())
    if query is simhash.document_components or query is repeats.document_repeats or query is quality.document_quality:
        ids = sorted(set(ids))  # repeated rows share their results
        assert ids == ([1, 2, 3, 4, 5, 6, 7, 8, 9] if some else [])
    else:
        assert ids == ([r[0] for r in ROWS] if some else [])


def test_pages_and_vectors(spark, folder):
    path, some = folder
    texts = {(r.page_id, r.text) for r in main_text.page_texts(spark, path).collect()}
    assert texts == ({(1, ""), (2, ""), (3, (PROSE * 2).strip()), (3, "")} if some else set())
    assert language.page_languages(spark, path).count() == (4 if some else 0)
    found = [tuple(r) for r in neighbours.embedding_neighbours(spark, path).orderBy("rank").collect()]
    assert found == ([(0, 1, 4, 32 * 32 + 64 * 64), (0, 2, 5, 32 * 32 + 64 * 64)] if some else [])


def test_pipeline_stages_keep_columns(spark, folder):
    path, some = folder
    docs = documents_of(spark, path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns, name
    kept = corpus_pipeline.run(spark, path)
    # 3, 4 and 8 have no letters; 2 copies 1; 7 repeats the words of 1.
    assert {r.doc_id for r in kept.select("doc_id").collect()} <= {1, 5, 6, 7, 9}
    assert (kept.where(F.col("doc_id") == 1).count() == 1) == some


def test_near_copies_are_judged_row_by_row(spark):
    other = "quite another text about ships and the sea and the wind over the bay at night "
    rows = [(1, PROSE * 3, "a"), (2, PROSE * 3, "b"), (2, other, "c"), (None, PROSE * 3, "d"), (None, "eleven green boats left port before dawn with salt and rope", "e")]
    rows += [(3, "words of a third kind, said once", "f")] * 3 + [(4, None, "g"), (5, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.source for r in kept.collect()) == ["a", "c", "e", "f", "g"]
