"""Readers, the staging sink and the small-input spreading rule."""

import tempfile

import pytest

from reviewrec.sources.tables import read_reviews, stage_parquet


def test_reader_applies_the_declared_schema(spark, odd):
    df = read_reviews(spark, odd)
    assert [f.name for f in df.schema.fields][:4] == ["review_id", "user_id", "asin", "parent_asin"]
    assert dict(df.dtypes)["images"] == "array<string>"


def test_staging_never_overwrites(spark):
    path = tempfile.mkdtemp(prefix="stage-") + "/t"
    df = spark.range(5).withColumnRenamed("id", "review_id")
    assert sorted(r.review_id for r in stage_parquet(df, path).collect()) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception):
        stage_parquet(df, path)

