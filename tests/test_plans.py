"""Physical plans: no Python evaluation, no pair enumeration outside factor
scoring, filters and column pruning reach the Parquet scan, and splits do
not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from reviewrec.functions.text import clean_text
from reviewrec.operators.sentiment import train_test_split
from reviewrec.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(spark, df, mode="simple"):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@pytest.mark.parametrize("name", [
    "load_reviews", "quarantine_invalid_reviews", "review_upsert", "clean_text", "tokenize", "hashing_tf",
    "build_id_index", "filter_sparse", "rated_items", "candidate_items", "matrix_stats", "dataset_stats",
    "text_length_histogram", "top_users", "approx_top_products", "sentiment_analysis",
])
def test_jobs_stay_in_the_jvm_without_pair_enumeration(spark, sf001, name):
    plan = plan_of(spark, getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in plan]


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf001):
    plan = plan_of(spark, jobs.prepare_reviews(spark, sf001), "formatted")
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(parent_asin), IsNotNull(rating), IsNotNull(text)]" in plan
    assert "ReadSchema: struct<review_id:bigint,user_id:string,parent_asin:string,rating:double,text:string>" in plan


def test_fixed_top_n_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(spark, jobs.candidate_items(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("review_id"))
    a = {r.review_id: r.part for r in train_test_split(df).collect()}
    b = {r.review_id: r.part for r in train_test_split(df.repartition(13)).collect()}
    assert a == b
    share = sum(p == "train" for p in a.values()) / len(a)
    assert 0.77 < share < 0.83


def test_reports_scan_only_their_columns(spark, sf001):
    plan = jobs.rating_distribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rating:double>" in plan and "InMemoryTableScan" not in plan


def test_block_pairs_are_scored_in_several_tasks(spark):
    from reviewrec.operators.blockscore import top_unseen

    users, items = (spark.range(100).selectExpr("cast(id as int) id", "array(cast(id as float), 1f) features") for _ in "ui")
    wants = spark.range(100).selectExpr("cast(id as int) user_idx", "2 n")
    seen = spark.createDataFrame([], "user_idx int, item_idx int")
    scored = top_unseen(users, items, wants, seen, user_block=25, item_block=25)
    assert scored.select(F.spark_partition_id()).distinct().count() > 1


def test_fits_do_not_follow_the_cluster():
    import inspect

    from reviewrec.operators import als, sentiment

    assert inspect.signature(als.fit_factors).parameters["blocks"].default == als.BLOCKS
    assert "defaultParallelism" not in inspect.getsource(als) + inspect.getsource(sentiment)


def test_long_inner_space_is_cleaned_in_linear_time(spark):
    row = spark.range(1).select(clean_text(F.concat(F.lit("a"), F.repeat(F.lit(" "), 100_000), F.lit("b  "))).alias("t")).first()
    assert row["t"] == "a" + " " * 100_000 + "b"
