"""Sentiment model: labels from stars, logistic regression on TF-IDF text.

Training uses polar reviews only (at most two or at least four stars),
split 80/20 by a seeded hash of the review id. Every staged row, three-star
and held-out ones included, is then scored with the probability of being
positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.functions.hashing import seeded_split
from reviewrec.functions.ratings import positive_probability, sentiment_label
from reviewrec.operators.features import NUM_FEATURES, feature_stages, with_cleaned_text


# Fewest partitions the classifier trains on, and most rows for each. The order of summation depends
# on the partitions, so they follow the rows alone and never the cluster.
TRAIN_PARTITIONS, PARTITION_ROWS = 4, 1_000_000


@dataclass(frozen=True)
class SentimentFit:
    """A fitted sentiment pipeline and its held-out area under ROC."""

    model: PipelineModel
    auc: float
    train_rows: int
    test_rows: int
    partitions: int = TRAIN_PARTITIONS


def label_sentiment(df: DataFrame, positive_min: float = 4.0) -> DataFrame:
    """Adds ``sentiment_label`` from ``rating``."""
    return df.withColumn("sentiment_label", sentiment_label(F.col("rating"), positive_min))


def polar_reviews(df: DataFrame, low: float = 2.0, high: float = 4.0) -> DataFrame:
    """Labelled rows with rating <= low or >= high; the middle is left out."""
    labelled = df if "sentiment_label" in df.columns else label_sentiment(df, high)
    return labelled.where((F.col("rating") <= low) | (F.col("rating") >= high))


def train_test_split(df: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``part`` ('train' or 'test') from a seeded hash of review_id."""
    return df.withColumn("part", seeded_split(F.col("review_id"), train_share, seed))


def sentiment_pipeline(
    num_features: int = NUM_FEATURES, max_iter: int = 100, reg_param: float = 0.0,
    stop_words: list[str] | None = None,
) -> Pipeline:
    """Feature stages then binary logistic regression on ``sentiment_label``."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="sentiment_label", maxIter=max_iter, regParam=reg_param
    )
    return Pipeline(stages=[*feature_stages(num_features, stop_words), lr])


def sentiment_inputs(staged: DataFrame) -> DataFrame:
    """Staged rows with ``cleaned_text`` and ``sentiment_label``."""
    return label_sentiment(with_cleaned_text(staged))


def score_sentiment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` (holding ``cleaned_text``) with ``sentiment_score`` = P(positive).

    The model's intermediate columns are dropped, so nothing named
    ``prediction`` clashes with a later factor model.
    """
    scored = model.transform(df)
    return scored.select(*df.columns, positive_probability(F.col("probability")).alias("sentiment_score"))


def area_under_roc(scored: DataFrame, score_col: str = "sentiment_score",
                   label_col: str = "sentiment_label") -> float:
    """Exact area under ROC (``numBins=0``: no down-sampling of the curve).

    Equal scores form one ROC point, so ties count one half.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def sentiment_training_split(
    staged: DataFrame, train_share: float = 0.8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of the polar rows, with cleaned_text and sentiment_label."""
    rows = staged if {"cleaned_text", "sentiment_label"} <= set(staged.columns) else sentiment_inputs(staged)
    split = train_test_split(polar_reviews(rows), train_share, seed)
    return split.where(F.col("part") == "train"), split.where(F.col("part") == "test")


def fit_text_features(staged: DataFrame, train_share: float = 0.8, seed: int = 42,
                      num_features: int = NUM_FEATURES) -> PipelineModel:
    """Tokenizer, stop words, hashing TF and IDF fitted on the training part only."""
    train, _ = sentiment_training_split(staged, train_share, seed)
    return Pipeline(stages=feature_stages(num_features)).fit(train)


def partitions_for(rows: int, least: int = TRAIN_PARTITIONS, most_rows: int = PARTITION_ROWS) -> int:
    """Partitions to train on ``rows`` rows, so that no task's share grows with the data."""
    return max(least, math.ceil(rows / most_rows))


def fit_sentiment(
    staged: DataFrame, train_share: float = 0.8, seed: int = 42, num_features: int = NUM_FEATURES,
    max_iter: int = 100, features: PipelineModel | None = None, train_partitions: int = TRAIN_PARTITIONS,
) -> SentimentFit:
    """Fit on the training part of the polar reviews; evaluate on the rest.

    ``staged`` may already hold ``cleaned_text`` and ``sentiment_label``
    (``sentiment_inputs``), so a caller that persists the cleaned rows cleans
    each text once for fitting, evaluation and scoring. ``features``, when
    given, are feature stages already fitted on the same training part.
    ``train_partitions`` is the least number of partitions to train on.
    """
    train, test = sentiment_training_split(staged, train_share, seed)
    sizes = train.agg(F.count("*").alias("n"), F.sum("sentiment_label").alias("pos")).first()
    if sizes["n"] == 0 or sizes["pos"] in (0, sizes["n"]):
        raise ValueError("sentiment training split is empty or holds a single class")
    stages = sentiment_pipeline(num_features, max_iter).getStages()
    if features is None:
        features = Pipeline(stages=stages[:-1]).fit(train)
    # Features are computed once, in parallel, and kept; the optimiser's many
    # passes then run over partitions of them whose number follows the rows.
    train_partitions = partitions_for(sizes["n"], train_partitions)
    feats = features.transform(train).select("review_id", "features", "sentiment_label").repartition(
        train_partitions, "review_id").select("features", "sentiment_label").persist()
    classifier = stages[-1].fit(feats)
    feats.unpersist()
    model = PipelineModel(stages=[*features.stages, classifier])
    scored_test = score_sentiment(model, test)
    test_rows = test.count()
    auc = area_under_roc(scored_test) if test_rows else float("nan")
    return SentimentFit(model=model, auc=auc, train_rows=int(sizes["n"]), test_rows=int(test_rows),
                        partitions=train_partitions)
