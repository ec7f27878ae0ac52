"""Every job and every pipeline stage on empty tables, and on tables with null columns, repeated rows and clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewrec.llm import queries, simhash

KEYS = {"documents": "doc_id", "embeddings": "vec_id", "conversations": "conv_id"}
#: Each job with its table and its result's column that names a row of it.
JOBS = {
    queries.near_duplicate_documents: ("documents", "doc_id"),
    queries.encoded_documents: ("documents", "doc_id"),
    queries.documents_without_personal_data: ("documents", "doc_id"),
    queries.chat_turns: ("conversations", "conv_id"),
    queries.document_token_counts: ("documents", "doc_id"),
    queries.source_mix: ("documents", "doc_id"),
    queries.near_duplicate_embeddings: ("embeddings", "vec_id"),
    queries.document_languages: ("documents", "doc_id"),
}
#: Names that the operators use for columns of their own.
CLASHING = ["id", "label_key", "language", "chosen", "word", "at", "size", "rest", "copies", "fingerprint", "component_id", "ids", "vector"]


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in KEYS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    for name, key in KEYS.items():
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").orderBy(key).limit(60)
        nulls = rows.limit(3).select(*[
            (F.col(c) + 1_000_000).cast(t).alias(c) if c == key else F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
        rows = rows.unionByName(nulls).unionByName(rows.limit(5))
        extra = [c for c in CLASHING if c not in rows.columns]
        rows.select("*", *[F.lit("extra").alias(c) for c in extra]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [*JOBS, queries.nearest_vectors, queries.training_sequences, corpus_pipeline.run], ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_odd_row_has_a_result(spark, odd, job):
    table, key = JOBS[job]
    expected = {r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(KEYS[table]).collect()}
    assert {r[key] for r in job(spark, odd).collect()} == expected


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        assert {r["word"] for r in kept.select("word").collect()} == {"extra"}, name
        ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
        if name == "language_id":
            written = docs.where(F.col("text").rlike(r"\p{L}"))
            assert ids == {r["doc_id"] for r in written.select("doc_id").collect()}
        if name == "near_duplicates":
            groups = simhash.near_duplicate_groups(docs, 3, 2).select("component_id").distinct().collect()
            assert ids == {r["component_id"] for r in groups}
    tokens = corpus_pipeline.encode(spark, docs, odd)
    assert tokens.where("not round_trip").isEmpty()


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "The valve leaks.", None), (2, None, None), (3, "12 !", None), (4, "Das Ventil tropft.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [rows[0], rows[3]]


def test_long_dotted_runs_around_addresses(spark):
    # Invented addresses beside runs that would overflow or stall a careless pattern.
    texts = ["...jo.doe@mail.example.com", "a." * 50_000, "x@" + "a." * 50_000 + "1", "x" * 100_000 + "@", "1 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in queries.pii.replace_personal_data(docs, "test key").orderBy("doc_id").collect()]
    assert "jo.doe" not in out[0] and out[0].startswith("...") and [out[1], out[3]] == [texts[1], texts[3]]
