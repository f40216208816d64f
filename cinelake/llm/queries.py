"""Queries that run each operator on a full dataset table, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, lpad, sha2, size

from cinelake.llm.chat import rotate_perspectives
from cinelake.llm.embedding_dedup import cluster_embeddings
from cinelake.llm.language_model import LanguageModel
from cinelake.llm.mixing import mix_sources
from cinelake.llm.packing import pack_by_retrieval
from cinelake.llm.quality import apply_quality_rules
from cinelake.llm.simhash import cluster_by_simhash
from cinelake.llm.substring_dedup import remove_repeated_words
from cinelake.llm.suffix_dedup import remove_repeated_bytes
from cinelake.llm.training_order import write_training_shards
from cinelake.session import create_scratch_dir
from cinelake.sources.dataset import table_path


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token windows and return each piece's position."""
    return pack_by_retrieval(load(spark, data_dir), with_ids=False)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a scratch directory as shuffled binary shards; return one row per slot."""
    return write_training_shards(
        load(spark, data_dir), create_scratch_dir(spark, "training-shards")
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a model trained with a 20% holdout."""
    docs = load(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(load(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and report per-document statistics."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document and report per-document statistics."""
    return remove_repeated_words(load(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_words", 256).alias("kept_sha256")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed boilerplate counts and ``kept`` flag."""
    return apply_quality_rules(load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches (cosine similarity >= 0.95), cluster and representative flag."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its cluster at Hamming distance <= 4."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(load(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render, tokenize and mask each conversation once per participant."""
    return rotate_perspectives(load(spark, data_dir, "conversations"))
