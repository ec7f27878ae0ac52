"""ALS factor model on enhanced-rating triples.

Explicit feedback with non-negative factors. Rows are split 80/20 by a
seeded hash of review_id, so every copy of a record falls on one side and
the split survives repartitioning. With more than one grid point, each
point is fitted on 75% of the training part and judged by RMSE on the other
25%; the winner is refitted on the whole training part. Held-out rows whose
user or product has no factors are dropped, not filled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.functions.hashing import seeded_split

LIVE_GRID = [(5, 30, 0.2)]
FULL_GRID = [(r, it, reg) for r in (5, 8) for it in (20, 30) for reg in (0.1, 0.2)]


@dataclass(frozen=True)
class FactorFit:
    """A fitted ALS model with the metrics of its selection and test."""

    model: ALSModel
    rank: int
    max_iter: int
    reg_param: float
    rmse: float | None
    scored_rows: int
    mean_rmse: float | None
    blocks: int = 10
    validation: list = field(default_factory=list)


def als_estimator(rank: int, max_iter: int, reg_param: float, seed: int = 42, blocks: int = 10) -> ALS:
    """Explicit-feedback, non-negative ALS; cold-start rows are dropped when scoring.

    ``blocks`` sets both the user and the item block count, the parallelism
    of every iteration.
    """
    return ALS(
        userCol="user", itemCol="item", ratingCol="rating", rank=rank, maxIter=max_iter,
        regParam=reg_param, nonnegative=True, coldStartStrategy="drop", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


# User and item blocks of a fit. The model depends on them, so they never follow the cluster or
# the data by themselves: raise them with the number of ratings, a few million for each block.
BLOCKS = 10


def save_factor_model(fit: FactorFit, users: DataFrame, items: DataFrame, path: str) -> None:
    """Save the model with its id dictionaries, so its integer ids stay decodable, and with what it was fitted by."""
    fit.model.write().save(f"{path}/model")
    users.sparkSession.createDataFrame(
        [(fit.rank, fit.max_iter, float(fit.reg_param), fit.blocks, fit.rmse)],
        "rank int, max_iter int, reg_param double, blocks int, rmse double").write.parquet(f"{path}/parameters")
    users.write.parquet(f"{path}/user_index")
    items.write.parquet(f"{path}/item_index")


def load_factor_model(spark, path: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """(model, users, items) saved by ``save_factor_model``."""
    return (
        ALSModel.load(f"{path}/model"),
        spark.read.parquet(f"{path}/user_index"),
        spark.read.parquet(f"{path}/item_index"),
    )


def split_triples(triples: DataFrame, train_share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a seeded hash of review_id."""
    part = seeded_split(F.col("review_id"), train_share, seed)
    tagged = triples.withColumn("_part", part)
    return (
        tagged.where(F.col("_part") == "train").drop("_part"),
        tagged.where(F.col("_part") == "test").drop("_part"),
    )


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user, item, ...) with ``prediction``, the factor dot product.

    Pairs whose user or product has no factors are dropped.
    """
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def rmse(predictions: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> tuple[float | None, int]:
    """(root mean squared error, rows scored); RMSE is None with no rows."""
    err = F.col(prediction_col) - F.col(label_col)
    row = predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("n")).first()
    return row["rmse"], int(row["n"])


def rmse_frame(predictions: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row: rmse (null with no rows) and scored_rows."""
    err = F.col(prediction_col) - F.col(label_col)
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("scored_rows"))


def fit_factors(
    triples: DataFrame, grid: list[tuple[int, int, float]] | None = None, train_share: float = 0.8,
    seed: int = 42, fit_share: float = 0.75, parallelism: int = 4, blocks: int = BLOCKS,
) -> FactorFit:
    """Select over ``grid`` (rank, max_iter, reg_param), refit, test.

    ``triples`` holds review_id, user, item and rating. Grid points are
    fitted by up to ``parallelism`` concurrent Spark jobs; every fit is
    seeded, so the choice does not depend on their timing. The same ratings,
    seed and ``blocks`` give the same model on any cluster.
    """
    grid = grid or LIVE_GRID
    train, test = split_triples(triples, train_share, seed)
    train = train.persist()
    validation = []
    if len(grid) == 1:
        best = grid[0]
    else:
        fit_part, val_part = split_triples(train, fit_share, seed + 1)
        fit_part = fit_part.persist()
        val_part = val_part.persist()

        def judge(point):
            rank, max_iter, reg = point
            model = als_estimator(rank, max_iter, reg, seed, blocks).fit(fit_part)
            score, _ = rmse(predict_ratings(model, val_part))
            return (rank, max_iter, reg, score)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            validation = list(pool.map(judge, grid))
        fit_part.unpersist()
        val_part.unpersist()
        scored = [v for v in validation if v[3] is not None]
        best = min(scored, key=lambda v: (v[3], v[0], v[1], v[2]))[:3] if scored else grid[0]
    rank, max_iter, reg = best
    model = als_estimator(rank, max_iter, reg, seed, blocks).fit(train)
    predictions = predict_ratings(model, test).persist()
    test_rmse, scored_rows = rmse(predictions)
    mean = train.agg(F.avg("rating")).first()[0]
    mean_rmse, _ = rmse(predictions.withColumn("_mean", F.lit(mean)), prediction_col="_mean") if mean is not None else (None, 0)
    predictions.unpersist()
    train.unpersist()
    return FactorFit(model, rank, max_iter, reg, test_rmse, scored_rows, mean_rmse, blocks, validation)

