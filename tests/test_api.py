"""A whole run on the small odd tables."""

from pyspark.sql import functions as F

from reviewrec import api
from reviewrec.sources.tables import read_products, read_reviews


def test_run_pipeline_end_to_end(spark, odd):
    result = api.run_pipeline(read_reviews(spark, odd), read_products(spark, odd),
                              spark.read.parquet(f"{odd}/rec_requests.parquet"))
    assert result.sentiment.auc > 0.85
    assert result.factors.rmse < result.factors.mean_rmse
    recs = result.recommendations
    seen = result.staged.select("user_id", F.col("parent_asin").alias("product_id")).distinct()
    assert recs.count() > 0 and recs.join(seen, ["user_id", "product_id"]).count() == 0
    summary = result.summary.first()
    assert summary.total_recommendations == recs.count()
    assert summary.total_reviews == result.staged.count()
