"""Shared state of a run over one data directory.

Several jobs need the same staged table, sentiment model, id index and
factor model. A ``Run`` builds each once per session and data directory and
keeps the reused tables, so a session that runs many jobs fits each model
once. Review text is written once, cleaned; what later jobs carry forward are
keys, stars and scores.

Two settings of the session size the model fits, and hold for all jobs of a
run: ``spark.reviewrec.factorBlocks`` and ``spark.reviewrec.sentimentPartitions``.
Results depend on them, so they never follow the cluster by themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.functions.ratings import enhanced_rating
from reviewrec.operators import als as als_ops
from reviewrec.operators.index import apply_index, build_id_index
from reviewrec.operators.prepare import load_reviews
from reviewrec.operators.recommend import product_display
from reviewrec.operators.sentiment import TRAIN_PARTITIONS, fit_sentiment, fit_text_features, score_sentiment, sentiment_inputs
from reviewrec.plans.workspace import new_run_folder, shared_folder
from reviewrec.sources.tables import balanced, read_products, read_requests, read_reviews, stage_parquet

FACTOR_BLOCKS = "spark.reviewrec.factorBlocks"
SENTIMENT_PARTITIONS = "spark.reviewrec.sentimentPartitions"

_RUNS: dict[tuple[str, int, str], "Run"] = {}


class Run:
    """Lazily built, cached tables and models of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        shared_folder(spark)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return read_reviews(self.spark, self.data_dir)

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_products(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.data_dir)

    @cached_property
    def staged(self) -> DataFrame:
        """Usable reviews with titles: the staged working table, written once and read back.

        Each job scans only the columns it needs from it.
        """
        rows = balanced(load_reviews(self.raw_reviews, self.raw_products), "review_id")
        return stage_parquet(rows, new_run_folder(self.spark, "staged_reviews"))

    @cached_property
    def ratings(self) -> DataFrame:
        """The staged working table without review texts, for jobs that read none.

        Texts are most of the data, so they are neither shuffled nor written for such jobs.
        """
        if "staged" in self.__dict__:
            return self.staged.drop("text")
        rows = balanced(load_reviews(self.raw_reviews, self.raw_products).drop("text"), "review_id")
        return stage_parquet(rows, new_run_folder(self.spark, "staged_ratings"))

    @cached_property
    def index(self) -> tuple[DataFrame, DataFrame]:
        """(users, items) dictionaries, frozen by checkpoint and persisted."""
        users, items = build_id_index(self.ratings)
        return users.persist(StorageLevel.MEMORY_AND_DISK), items.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def sentiment_rows(self) -> DataFrame:
        """Staged rows with cleaned_text in place of text and with sentiment_label, cleaned and written once."""
        return stage_parquet(sentiment_inputs(self.staged).drop("text"), new_run_folder(self.spark, "cleaned_reviews"))

    @cached_property
    def text_features(self):
        """Text feature stages (with IDF) fitted on the sentiment training part."""
        return fit_text_features(self.sentiment_rows)

    @cached_property
    def sentiment(self):
        partitions = int(self.spark.conf.get(SENTIMENT_PARTITIONS, str(TRAIN_PARTITIONS)))
        return fit_sentiment(self.sentiment_rows, features=self.text_features, train_partitions=partitions)

    @property
    def scored_texts(self) -> DataFrame:
        """Every staged row with cleaned_text, sentiment_label and the learned score."""
        return score_sentiment(self.sentiment.model, self.sentiment_rows)

    @cached_property
    def scored(self) -> DataFrame:
        """Every staged row with its learned score, without its text; written once."""
        return stage_parquet(self.scored_texts.drop("cleaned_text"), new_run_folder(self.spark, "scored_reviews"))

    @property
    def blended(self) -> DataFrame:
        """Scored rows with enhanced_rating, for reports that need no ids."""
        return self.scored.withColumn("enhanced_rating", enhanced_rating(F.col("rating"), F.col("sentiment_score")))

    @property
    def learned_matrix(self) -> DataFrame:
        """Blended rows with user_idx and item_idx."""
        return apply_index(self.blended, *self.index)

    @cached_property
    def triples(self) -> DataFrame:
        """(review_id, user, item, rating) for the factor model."""
        m = self.learned_matrix
        return m.select(
            "review_id", F.col("user_idx").alias("user"), F.col("item_idx").alias("item"),
            F.col("enhanced_rating").alias("rating"),
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @property
    def factor_blocks(self) -> int:
        return int(self.spark.conf.get(FACTOR_BLOCKS, str(als_ops.BLOCKS)))

    @cached_property
    def factors(self) -> als_ops.FactorFit:
        """ALS on the live one-point grid."""
        return als_ops.fit_factors(self.triples, als_ops.LIVE_GRID, blocks=self.factor_blocks)

    @cached_property
    def tuned_factors(self) -> als_ops.FactorFit:
        """ALS tuned over the eight-point grid."""
        return als_ops.fit_factors(self.triples, als_ops.FULL_GRID, blocks=self.factor_blocks)

    @cached_property
    def display(self) -> DataFrame:
        """Per product: display title and the learned score of one fixed review."""
        return product_display(self.scored).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Unpersist every table this run has cached and forget its fits and readers, so that new files are seen."""
        for name in ("triples", "display"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()
        for df in self.__dict__.pop("index", ()):
            df.unpersist()
        for name in ("raw_reviews", "raw_products", "requests", "staged", "ratings", "sentiment_rows", "scored", "text_features",
                     "sentiment", "factors", "tuned_factors"):
            self.__dict__.pop(name, None)


def run_for(spark: SparkSession, data_dir: str) -> Run:
    """The cached ``Run`` of ``data_dir`` in this session.

    Keyed by the Spark application as well as the session, so a session
    created after another was stopped never sees the old one's tables.
    """
    key = (spark.sparkContext.applicationId, id(spark), data_dir.rstrip("/"))
    run = _RUNS.get(key)
    if run is None or run.spark is not spark:
        run = _RUNS[key] = Run(spark, data_dir)
    return run
