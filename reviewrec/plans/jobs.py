"""Jobs over a data directory holding user_reviews, product_meta and rec_requests.

Each job takes ``(spark, data_dir)``, reads the tables with declared
schemas and returns a DataFrame. Jobs that stage tables write them under a
fresh folder of the cluster's shared checkpoint folder. Model-backed jobs
share one fit per session and data directory (see ``context``).
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.operators import als as als_ops
from reviewrec.operators import features as feat
from reviewrec.operators import insights
from reviewrec.operators.blockscore import top_unseen
from reviewrec.operators import prepare as prep
from reviewrec.operators import reports
from reviewrec.operators import sentiment as sent
from reviewrec.operators import stats
from reviewrec.operators.index import filter_sparse as sparse_filter
from reviewrec.operators.index import id_index_table
from reviewrec.operators.index import matrix_stats as matrix_size
from reviewrec.operators.recommend import candidate_items as first_unseen
from reviewrec.operators.recommend import rated_items as seen_pairs
from reviewrec.operators.recommend import requested_users
from reviewrec.plans.context import run_for
from reviewrec.plans.serving import serve
from reviewrec.plans.workspace import new_run_folder, shared_folder
from reviewrec.sources.export import read_recommendations_csv, write_recommendations_csv
from reviewrec.sources.tables import stage_parquet
from reviewrec.sources.versions import merge_version

log = logging.getLogger("reviewrec")

# ---------------------------------------------------------------- loading


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage usable reviews joined to product titles as Parquet; return it read back."""
    return run_for(spark, data_dir).staged


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable review records: review_id, user_id, parent_asin, rating, text."""
    return prep.prepare_reviews(run_for(spark, data_dir).raw_reviews)


def prepare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue listings with a key and a title."""
    return prep.prepare_products(run_for(spark, data_dir).raw_products)


def head_sample(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first n raw records by (review_id, ingested_at), unvalidated."""
    return prep.head_sample(run_for(spark, data_dir).raw_reviews, n)


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validity and first failing check of every raw record; rejected
    records are written, with their reason, to the table ``quarantine``."""
    raw = run_for(spark, data_dir).raw_reviews
    prep.rejected_reviews(raw).write.parquet(quarantine or new_run_folder(spark, "quarantine"))
    return prep.quarantine_check(raw)


def review_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every record into the current-version table in folder ``table``, keyed by review_id.

    Only the parts of the table that arriving reviews fall in are written anew. The merged table becomes
    the folder's next version. Without ``table``, each application keeps one for every data directory.
    """
    if table is None:
        source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        table = f"{shared_folder(spark)}/reviewrec/current_reviews/{spark.sparkContext.applicationId}-{source}"
    log.info("current reviews: %s", table)
    return merge_version(run_for(spark, data_dir).raw_reviews, table, "review_id", prep.merge_latest)


# ------------------------------------------------------ text and sentiment


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star label of every staged row (1.0 at four stars or more), the sentiment model's target."""
    staged = run_for(spark, data_dir).staged
    return sent.label_sentiment(staged).select("review_id", "rating", "sentiment_label")


def polar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows clear enough to train on: at most two or at least four stars."""
    staged = run_for(spark, data_dir).staged
    return sent.polar_reviews(staged).select(
        "review_id", "user_id", "parent_asin", "rating", "text", "sentiment_label"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the polar rows by review id, stable under repartitioning."""
    staged = run_for(spark, data_dir).staged
    return sent.train_test_split(sent.polar_reviews(staged)).select("review_id", "sentiment_label", "part")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.with_cleaned_text(prep.prepare_reviews(run_for(spark, data_dir).raw_reviews))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review bodies reduced to lower-case ASCII letters and white space, ends trimmed."""
    return _cleaned(spark, data_dir).select("review_id", "text", "cleaned_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bodies split at every single white-space separator."""
    return feat.tokenize(_cleaned(spark, data_dir)).select("review_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, in order, repeats kept."""
    rows = feat.remove_stop_words(feat.tokenize(_cleaned(spark, data_dir)))
    return rows.select("review_id", "filtered_tokens")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review and non-empty hash bucket (1,000 buckets): the token count."""
    rows = feat.term_frequencies(feat.remove_stop_words(feat.tokenize(_cleaned(spark, data_dir))))
    return feat.bucket_counts(rows, ["review_id"])


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF entries of every staged row; IDF fitted on the training split."""
    run = run_for(spark, data_dir)
    features: PipelineModel = run.text_features
    return feat.tf_idf_entries(run.sentiment_rows, features, ["review_id"])


def sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with cleaned text, label and learned P(positive).

    The held-out area under ROC is logged and written, with the split
    sizes, to a one-row metrics table.
    """
    run = run_for(spark, data_dir)
    fit = run.sentiment
    log.info("sentiment model: held-out AUC %.4f (%d train, %d test rows)", fit.auc, fit.train_rows, fit.test_rows)
    spark.createDataFrame(
        [(fit.auc, fit.train_rows, fit.test_rows)], "auc double, train_rows bigint, test_rows bigint"
    ).write.parquet(new_run_folder(spark, "sentiment_metrics"))
    return run.scored_texts.select(
        "review_id", "user_id", "parent_asin", "rating", "title", "cleaned_text", "sentiment_label", "sentiment_score"
    )


# ----------------------------------------------------------- rating matrix


def build_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 32-bit ids of users and products in binary key order, one long table."""
    users, items = run_for(spark, data_dir).index
    return id_index_table(users, items)


def filter_sparse(spark: SparkSession, data_dir: str, min_user: int = 3, min_item: int = 3) -> DataFrame:
    """One-pass sparse filter: rows of users with enough rows, then of products with enough of those."""
    staged = run_for(spark, data_dir).staged
    return sparse_filter(staged, min_user, min_item).select("review_id", "user_id", "parent_asin")


def rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products each requested user has reviewed, never to be recommended to them."""
    run = run_for(spark, data_dir)
    return seen_pairs(run.staged, requested_users(run.requests))


def candidate_items(spark: SparkSession, data_dir: str, max_candidates: int = 100) -> DataFrame:
    """For each requested, indexed user: the first unseen products by id (a bounded candidate set)."""
    run = run_for(spark, data_dir)
    users, items = run.index
    asked = requested_users(run.requests).join(users.select("user_id"), "user_id", "left_semi")
    return first_unseen(asked, items, seen_pairs(run.staged, asked), max_candidates)


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, products, cells, filled pairs, density and sparsity of the rating matrix."""
    return matrix_size(run_for(spark, data_dir).staged)


# --------------------------------------------------------------- ALS model


def als_training(spark: SparkSession, data_dir: str, model_folder: str | None = None) -> DataFrame:
    """Fit ALS on 80% of the learned-score triples; parameters and test RMSE.

    The fitted model is saved together with the two id dictionaries that
    translate its integer ids back to user and product keys, in ``model_folder``.
    """
    run = run_for(spark, data_dir)
    fit = run.factors
    users, items = run.index
    als_ops.save_factor_model(fit, users, items, model_folder or new_run_folder(spark, "factor_model"))
    log.info("ALS rank %d: test RMSE %s over %d rows (training mean: %s)", fit.rank, fit.rmse, fit.scored_rows, fit.mean_rmse)
    row = ("ALS", users.count(), items.count(), fit.rank, fit.max_iter, float(fit.reg_param), fit.rmse, fit.scored_rows)
    return spark.createDataFrame(
        [row], "model_type string, num_users bigint, num_products bigint, rank int, max_iter int, "
        "reg_param double, rmse double, scored_rows bigint"
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each of the eight grid points; test RMSE of the winner."""
    fit = run_for(spark, data_dir).tuned_factors
    best = (fit.rank, fit.max_iter, fit.reg_param)
    rows = [
        (r, it, float(reg), v, (r, it, reg) == best, fit.rmse if (r, it, reg) == best else None)
        for r, it, reg, v in fit.validation
    ]
    return spark.createDataFrame(
        rows, "rank int, max_iter int, reg_param double, validation_rmse double, is_best boolean, test_rmse double"
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the fitted model; rows without factors dropped."""
    run = run_for(spark, data_dir)
    _, test = als_ops.split_triples(run.triples)
    scored = als_ops.predict_ratings(run.factors.model, test)
    return scored.select(
        F.col("user").alias("user_idx"), F.col("item").alias("item_idx"),
        F.col("rating").alias("enhanced_rating"), "prediction",
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted factor model: type, index sizes, trained flag, chosen parameters, test RMSE."""
    run = run_for(spark, data_dir)
    fit = run.factors
    users, items = run.index
    row = ("ALS", users.count(), items.count(), True, fit.rank, fit.max_iter, float(fit.reg_param), fit.rmse)
    return spark.createDataFrame(
        [row], "model_type string, num_users bigint, num_products bigint, model_trained boolean, rank int, "
        "max_iter int, reg_param double, rmse double"
    )


def _als_scorer(model):
    """Exact best-n unseen products per user, scored block by block from the factors."""
    return {"score_unseen": lambda wants, seen: top_unseen(model.userFactors, model.itemFactors, wants, seen)}


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top unseen products for every request, from the fitted models."""
    run = run_for(spark, data_dir)
    users, items = run.index
    return serve(run.staged, run.requests, users, items, run.display, **_als_scorer(run.factors.model))


def _served_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served rows as a written table, for jobs that read them more than once."""
    return stage_parquet(recommendations(spark, data_dir), new_run_folder(spark, "recommendations"))


def show_recommendations(spark: SparkSession, data_dir: str, num_users: int = 3, n: int = 5) -> DataFrame:
    """Top five unseen products for each of the sampled active users."""
    run = run_for(spark, data_dir)
    users, items = run.index
    sampled = stats.sample_users(stats.active_users(run.staged), num_users)
    asks = sampled.select(
        F.col("rank").cast("bigint").alias("request_id"), "user_id", F.lit(n).cast("int").alias("num_items")
    )
    served = serve(run.staged, asks, users, items, run.display, **_als_scorer(run.factors.model))
    return served.select("user_id", "rank", "product_id", "product_title", "predicted_rating", "sentiment_score")


AUC_FLOOR = 0.85


def recommendation_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole batch run; writes the CSV export and the summary table.

    They lie in ``recommendations_csv`` and ``summary`` below the new folder ``output``.
    The run's quality gates are logged: held-out sentiment AUC above
    AUC_FLOOR, and held-out factor RMSE below that of predicting the training
    mean; a failed gate is logged as a warning.
    """
    run = run_for(spark, data_dir)
    auc, fit = run.sentiment.auc, run.factors
    log.info("sentiment AUC %.4f; ALS RMSE %s against %s for the training mean", auc, fit.rmse, fit.mean_rmse)
    if not auc > AUC_FLOOR:
        log.warning("sentiment AUC %.4f is not above %.2f", auc, AUC_FLOOR)
    if fit.rmse is None or fit.mean_rmse is None or not fit.rmse < fit.mean_rmse:
        log.warning("ALS RMSE %s does not beat the training mean (%s)", fit.rmse, fit.mean_rmse)
    output = output or new_run_folder(spark, "recommendation_run")
    recs = _served_once(spark, data_dir)
    write_recommendations_csv(recs, f"{output}/recommendations_csv")
    summary = reports.run_summary(run.staged, *run.index, auc, recs)
    summary.write.parquet(f"{output}/summary")
    log.info("run summary: %s", summary.first().asDict())
    return recs


def publish_run(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Do the whole run and write every output below a new folder of ``base``; returns what lies where.

    One row per output: its name, path and rows read back (null for models). Without
    recommendations no CSV is written: its path is null and its rows are 0.
    """
    run = run_for(spark, data_dir)
    folder = f"{base.rstrip('/')}/run-{uuid.uuid4().hex}" if base else new_run_folder(spark, "published_run")
    path = {name: f"{folder}/{name}" for name in (
        "staged_reviews", "quarantined_reviews", "recommendations", "summary", "sentiment_model", "factor_model")}
    rows = dict.fromkeys(path)
    rows["staged_reviews"] = stage_parquet(run.staged, path["staged_reviews"]).count()
    rows["quarantined_reviews"] = stage_parquet(prep.rejected_reviews(run.raw_reviews), path["quarantined_reviews"]).count()
    run.sentiment.model.save(path["sentiment_model"])
    als_ops.save_factor_model(run.factors, *run.index, path["factor_model"])
    recs = _served_once(spark, data_dir)
    if write_recommendations_csv(recs, path["recommendations"]):
        rows["recommendations"] = read_recommendations_csv(spark, path["recommendations"]).count()
    else:
        path["recommendations"], rows["recommendations"] = None, 0
    summary = reports.run_summary(run.staged, *run.index, run.sentiment.auc, recs)
    rows["summary"] = stage_parquet(summary, path["summary"]).count()
    return spark.createDataFrame([(name, path[name], rows[name]) for name in path], "output string, path string, rows bigint")


# ------------------------------------------------------------------ reports


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows, exact distinct users and products, mean rating."""
    return stats.dataset_stats(run_for(spark, data_dir).staged)


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and mean rating with HyperLogLog distinct counts."""
    return stats.approx_dataset_stats(run_for(spark, data_dir).staged)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per rating value, ascending."""
    return stats.rating_distribution(run_for(spark, data_dir).staged)


def sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative label counts and the positive ratio."""
    return stats.sentiment_stats(sent.label_sentiment(run_for(spark, data_dir).staged))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of staged rows per label, Positive and Negative."""
    return stats.sentiment_distribution(sent.label_sentiment(run_for(spark, data_dir).staged))


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body length in code points, 30 equal-width bins over the observed range."""
    return stats.text_length_histogram(run_for(spark, data_dir).staged)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length."""
    return stats.approx_text_length_quantiles(run_for(spark, data_dir).staged)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most staged rows."""
    return stats.top_users(run_for(spark, data_dir).staged)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most staged rows."""
    return stats.top_products(run_for(spark, data_dir).staged)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy products found by a frequent-items sketch, with their counts."""
    return stats.approx_top_products(run_for(spark, data_dir).staged)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least three staged rows, the pool for sampling."""
    return stats.active_users(run_for(spark, data_dir).staged)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three smallest active user ids, ranked."""
    return stats.sample_users(stats.active_users(run_for(spark, data_dir).staged))


# ------------------------------------------------------------------ insights


def sentiment_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polar reviews whose learned sentiment contradicts their stars."""
    return insights.sentiment_disagreements(run_for(spark, data_dir).scored)


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: stars, learned sentiment, blended rating and disagreements."""
    return insights.product_sentiment_summary(run_for(spark, data_dir).blended)


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars, learned sentiment and blended rating per main category of the catalogue."""
    run = run_for(spark, data_dir)
    return insights.category_sentiment(run.blended, run.raw_products)


def complaint_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per product, the words that set its bad reviews apart from its good ones."""
    return insights.complaint_terms(feat.remove_stop_words(feat.tokenize(_cleaned(spark, data_dir))), n)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each catalogue product is served, and how much of the catalogue is served at all."""
    _, items = run_for(spark, data_dir).index
    return insights.recommendation_coverage(_served_once(spark, data_dir), items)


# ------------------------------------------------------------- chart bundle

CHART_COLUMNS = ["panel", "label", "x", "x_end", "y"]


def _panel(name: str, df: DataFrame, label=None, x=None, x_end=None, y=None) -> DataFrame:
    def col(c, kind):
        if c is None:
            return F.lit(None).cast(kind)
        return (F.col(c) if isinstance(c, str) else c).cast(kind)

    return df.select(
        F.lit(name).alias("panel"), col(label, "string").alias("label"), col(x, "double").alias("x"),
        col(x_end, "double").alias("x_end"), col(y, "double").alias("y"),
    )


def chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of the sixteen report panels in one long table.

    Columns: panel, label, x, x_end (histogram bin end), y. Overview panels
    come from the staged rows, sentiment panels from the learned scores,
    recommendation panels from serving every request with the fitted
    models, and summary panels from the run's headline numbers.
    """
    run = run_for(spark, data_dir)
    staged = run.staged
    users, items = run.index
    matrix = run.blended
    recs = _served_once(spark, data_dir)
    labelled = sent.label_sentiment(staged)
    trend = stats.rating_sentiment_trend(matrix).first()
    summary = reports.run_summary(staged, users, items, run.sentiment.auc, recs).first().asDict()
    summary_rows = spark.createDataFrame(
        [(k, float(v) if v is not None else None) for k, v in summary.items()], "label string, y double"
    )
    size_keys = ["total_reviews", "unique_users", "unique_products", "matrix_users", "matrix_products"]
    sentiment_keys = ["positive_reviews", "negative_reviews", "positive_ratio", "sentiment_auc"]
    rec_keys = ["total_recommendations", "avg_predicted_rating"]
    trend_rows = spark.createDataFrame(
        [("slope", trend["slope"]), ("intercept", trend["intercept"])], "label string, y double"
    )
    panels = [
        _panel("rating_distribution", stats.rating_distribution(staged), x="rating", y="count"),
        _panel("text_length_histogram", stats.text_length_histogram(staged), label="bin", x="lower", x_end="upper", y="count"),
        _panel("top_users", stats.top_users(staged), label="user_id", x="rank", y="review_count"),
        _panel("top_products", stats.top_products(staged), label="parent_asin", x="rank", y="review_count"),
        _panel("sentiment_distribution", stats.sentiment_distribution(labelled), label="label", x="count", y="percentage"),
        _panel(
            "sentiment_score_histogram", stats.sentiment_score_histogram(matrix),
            label="bin", x="lower", x_end="upper", y="count",
        ),
        _panel("rating_vs_sentiment", stats.rating_sentiment_pairs(matrix), label="review_id", x="rating", y="sentiment_score"),
        _panel("rating_vs_sentiment_trend", trend_rows, label="label", y="y"),
        _panel("original_vs_enhanced", stats.rating_enhancement_pairs(matrix), label="review_id", x="rating", y="enhanced_rating"),
        _panel(
            "predicted_rating_histogram", reports.predicted_rating_histogram(recs),
            label="bin", x="lower", x_end="upper", y="count",
        ),
        _panel("recommendations_per_request", reports.recommendations_per_request(run.requests, recs),
               label="request_id", y="recommendations"),
        _panel("recommendation_quality_bands", reports.recommendation_quality_bands(recs), label="band", y="count"),
        _panel("avg_prediction_per_request", reports.avg_prediction_per_request(recs), label="request_id",
               x="recommendations", y="avg_predicted_rating"),
        _panel("summary_sizes", summary_rows.where(F.col("label").isin(size_keys)), label="label", y="y"),
        _panel("summary_sentiment", summary_rows.where(F.col("label").isin(sentiment_keys)), label="label", y="y"),
        _panel("summary_recommendations", summary_rows.where(F.col("label").isin(rec_keys)), label="label", y="y"),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
