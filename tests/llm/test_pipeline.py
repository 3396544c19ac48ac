"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, toxicity int, row int, overlap int, secrets int"


def words(n, seed):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of made-up documents, a third of them with an insult, and a benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", words(30, 5000)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts, first=0):
    return spark.createDataFrame([(k, text, None, 1, 2, 3, 4) for k, text in enumerate(texts, first)], SCHEMA)


def run(stage, spark, docs, folder):
    """Texts by document after a stage, which must keep the columns and take an empty table."""
    assert stage(spark, docs.limit(0), folder).count() == 0
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    return sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["row"] == 2)


def test_toxic_documents_go(spark, folder):
    texts = [f"{words(25, k)} {'vile brute' if k % 3 == 0 else 'kind soul'} {words(25, -k)}" for k in range(300)] + [None, "", words(30_000, 1)]
    docs = documents(spark, texts)
    kept = {k for k, _ in run(pipeline.drop_toxic, spark, docs, folder)}
    assert kept == {k for k in range(300) if k % 3} | {300, 301, 302}


def test_one_near_duplicate_stays(spark, folder):
    texts = [words(400, 1), words(400, 1), words(400, 2), None, ""]
    docs = documents(spark, texts)
    kept = run(pipeline.drop_near_duplicates, spark, docs.union(docs.where("doc_id = 2")).coalesce(1), folder)
    assert [k for k, _ in kept] == [0, 2, 3]


def test_contaminated_documents_go(spark, folder):
    docs = documents(spark, [f"{words(9, 1)} {words(30, 5000)}", words(60, 2), None, ""])
    assert [k for k, _ in run(pipeline.drop_contaminated, spark, docs.union(docs.where("doc_id = 1")), folder)] == [1, 1, 2, 3]


def test_secrets_are_redacted(spark, folder):
    # Made-up credentials.
    docs = documents(spark, ["my password = hunter2hunter2 ok", "plain", None, ""])
    assert run(pipeline.redact_secrets, spark, docs, folder)[0] == (0, "my [secret] ok")
    sized = docs.selectExpr("doc_id", "text", "length(text) as n_chars")
    assert {r["doc_id"]: r["n_chars"] for r in pipeline.redact_secrets(spark, sized, folder).collect()} == {0: 14, 1: 5, 2: None, 3: 0}


def test_all_documents_are_packed(spark, folder):
    docs = documents(spark, [words(5000, 1), "a", None, "", "a"])
    pieces = pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == 5 and pieces.selectExpr("max(offset + length) <= 4096").first()[0]
    assert pipeline.pack_sequences(spark, docs.limit(0), folder).count() == 0
