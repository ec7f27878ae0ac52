"""From raw documents to token ids: one training corpus, stage by stage.

Each stage works on all documents its predecessor kept. Its result is written to
the cluster's shared folder and read again, so a lost executor repeats one stage
at most and each stage's documents can be inspected afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.llm import bpe, language_id, mixing, pii, simhash
from reviewrec.llm.common import shared_folder
from reviewrec.llm.queries import PSEUDONYM_KEY, byte_vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined and note the predicted one for the others.

    Without labelled documents to learn from, every text with a letter stays, with its ``lang`` as it is.
    """
    net = language_id.train_on(docs)
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, net)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pii.replace_personal_data(docs, PSEUDONYM_KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target number of words."""
    return mixing.mixed_documents(docs, weights=[5, 2, 1], share=1.5)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with proof that they decode to its text."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), byte_vocabulary(), decoded=True)
    return encoded.select("doc_id", "source", "n_tokens", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
