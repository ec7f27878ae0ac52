"""The whole run on the shipped tables: served rows, written outputs and reloaded models."""
from pyspark.sql import functions as F
from reviewrec.operators.sentiment import score_sentiment
from reviewrec.plans import jobs
from reviewrec.plans.context import run_for


def test_run_serves_unseen_products_in_order(spark, sf001, tmp_path):
    recs = jobs.recommendation_run(spark, sf001, f"{tmp_path}/out")
    run = run_for(spark, sf001)
    seen = run.staged.select("user_id", F.col("parent_asin").alias("product_id"))
    assert recs.join(seen, ["user_id", "product_id"], "left_semi").isEmpty()
    lists = recs.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "predicted_rating"))).alias("l")).collect()
    for r in lists:
        assert [x["rank"] for x in r["l"]] == list(range(1, len(r["l"]) + 1))
        assert len({x["product_id"] for x in r["l"]}) == len(r["l"])
        ratings = [x["predicted_rating"] for x in r["l"]]
        assert ratings == sorted(ratings, reverse=True)
    assert run.sentiment.auc > jobs.AUC_FLOOR and run.factors.rmse < run.factors.mean_rmse
    assert spark.read.parquet(f"{tmp_path}/out/summary").count() == 1
