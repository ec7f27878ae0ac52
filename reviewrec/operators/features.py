"""Text features of the sentiment model, as MLlib stages.

Tokens are split at each single white-space character (empty tokens
between runs are kept), English stop words are removed, tokens are hashed
into 1,000 buckets with MLlib's MurmurHash3 and weighted by inverse
document frequency. The stages are MLlib's own, so the features a fitted
model sees in batch and in streaming are exactly these.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.functions.text import clean_text

NUM_FEATURES = 1000



def with_cleaned_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``cleaned_text``."""
    return df.withColumn("cleaned_text", clean_text(F.col(text_col)))


def tokenizer(input_col: str = "cleaned_text", output_col: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(
    input_col: str = "tokens", output_col: str = "filtered_tokens", words: list[str] | None = None
) -> StopWordsRemover:
    """Case-insensitive removal; the default is MLlib's English list."""
    words = list(words) if words is not None else StopWordsRemover.loadDefaultStopWords("english")
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words)


def hashing_tf(
    input_col: str = "filtered_tokens", output_col: str = "tf_features",
    num_features: int = NUM_FEATURES,
) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def feature_stages(num_features: int = NUM_FEATURES, stop_words: list[str] | None = None) -> list:
    """Tokenizer, stop-word remover, hashing TF and IDF, in that order."""
    return [
        tokenizer(),
        stop_words_remover(words=stop_words),
        hashing_tf(num_features=num_features),
        IDF(inputCol="tf_features", outputCol="features"),
    ]


def tokenize(df: DataFrame) -> DataFrame:
    """Adds ``tokens`` from ``cleaned_text``."""
    return tokenizer().transform(df)


def remove_stop_words(df: DataFrame, words: list[str] | None = None) -> DataFrame:
    """Adds ``filtered_tokens`` from ``tokens``."""
    return stop_words_remover(words=words).transform(df)


def term_frequencies(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds the sparse ``tf_features`` vector from ``filtered_tokens``."""
    return hashing_tf(num_features=num_features).transform(df)


def sparse_entries(vector: Column) -> Column:
    """Array of (index, value) structs of a sparse MLlib vector.

    A vector's SQL form is a struct of type, size, indices and values, so
    reading that struct exposes the non-zero entries
    without densifying to ``num_features`` doubles per row.
    """
    parsed = F.unwrap_udt(vector)
    return F.arrays_zip(parsed["indices"].alias("index"), parsed["values"].alias("value"))


def bucket_counts(with_tf: DataFrame, keys: list[str], vector_col: str = "tf_features") -> DataFrame:
    """One row per (row, non-empty bucket): ``keys``, bucket and count."""
    entry = F.explode(sparse_entries(F.col(vector_col))).alias("e")
    return with_tf.select(*keys, entry).select(
        *keys, F.col("e.index").alias("bucket"), F.col("e.value").alias("count")
    )


def idf_table(spark: SparkSession, features: PipelineModel) -> DataFrame:
    """(bucket, idf) of a fitted feature pipeline: one row per hash bucket.

    Its size is the fixed bucket count, never the data size, so it is safe
    to broadcast.
    """
    weights = features.stages[-1].idf.toArray().tolist()
    return spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights)], "bucket int, idf double"
    )


def tf_idf_entries(rows: DataFrame, features: PipelineModel, keys: list[str]) -> DataFrame:
    """Per (row, bucket with a count): count, idf and weight = count * idf."""
    spark = rows.sparkSession
    tf = PipelineModel(stages=features.stages[:-1]).transform(rows)
    counts = bucket_counts(tf, keys)
    weights = F.broadcast(idf_table(spark, features))
    return counts.join(weights, "bucket").select(
        *keys, "bucket", "count", "idf", (F.col("count") * F.col("idf")).alias("weight")
    )
