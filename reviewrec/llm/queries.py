"""Each operator applied to its whole table of a data directory.

Every function takes ``(spark, data_dir)`` and returns one row per document,
vector or turn, with the columns a report or a later job joins on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.llm import (
    bpe,
    chat,
    embedding_dedup,
    importance,
    language_id,
    mixing,
    pii,
    rank_ids,
    repetition,
    simhash,
    token_counts,
    topk,
    training_order,
)
from reviewrec.llm.common import shared_folder

#: Pseudonyms depend on this key. Whoever publishes a corpus passes a secret one to ``pii`` instead.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "development key")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint and component_id of every document, over three-word shingles and two bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", simhash.hex_fingerprint("fingerprint").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, byte_vocabulary(), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, byte_vocabulary(), limit=1024).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 5 : 2 : 1 weighted sources takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), weights=[5, 2, 1], share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    vectors = topk.integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = topk.exact_top_k(vectors.where("id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and component of every embedding among those of its label, at a cosine of 0.98."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.98)


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and whether it held any."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    changed = pii.replace_personal_data(docs.withColumn("original", F.col("text")), PSEUDONYM_KEY)
    return changed.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("held_personal_data"))


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its rendered piece."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in training order, each closed by the end-of-text token, and list the sequences.

    All ids of the vocabulary fit two bytes each.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    end = bpe.read_vocabulary(byte_vocabulary())[2]["<|endoftext|>"].to_bytes(2, "little")
    ids = rank_ids.with_ids(docs, byte_vocabulary(), id_bytes=2)
    return training_order.write_in_training_order(ids, shared_folder(spark), key=42, end=end)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a network trained on three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.with_language(docs.select("doc_id", "text"), language_id.train_on(docs))
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that describe every document's text, and whether its quality is good enough."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.with_quality(docs).drop("text")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of them that a weighted draw takes."""
    return importance.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, seed=2024)
