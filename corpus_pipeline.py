"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the input columns and update ``n_chars`` where the text has changed.
Extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cinelake.llm.mixing import mix_sources
from cinelake.llm.packing import pack_by_retrieval
from cinelake.llm.quality import apply_quality_rules
from cinelake.llm.queries import load
from cinelake.llm.simhash import drop_simhash_duplicates
from cinelake.llm.suffix_dedup import remove_repeated_bytes
from cinelake.llm.support.documents import non_text_struct
from cinelake.llm.support.staging import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, null, repetitive or boilerplate-heavy documents."""
    return _unpack_columns(
        apply_quality_rules(_pack_columns(docs)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping one row with the smallest id per cluster."""
    return drop_simhash_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte spans, dropping a document only if this empties it."""
    deduped_df = remove_repeated_bytes(_pack_columns(docs), min_bytes=100)
    return _unpack_columns(
        deduped_df.filter((length("text") > 0) | (col("n_bytes") == 0)), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents towards the target source proportions. Upsampled copies keep their id."""
    return _unpack_columns(mix_sources(_pack_columns(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token windows; return one row per segment with its ``ids``."""
    return pack_by_retrieval(docs, window=2048)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the dataset's documents, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so same-named operator outputs cannot overwrite them."""
    passthrough = non_text_struct(docs).alias("given")
    original_length = length("text").alias("before")
    return docs.select("doc_id", "text", "source", passthrough, original_length)


def _unpack_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = {name: col("given")[name] for name in docs.columns}
    columns["text"] = col("text")
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        length_changed = length("text") != col("before")
        columns["n_chars"] = when(length_changed, text_length).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*[column.alias(name) for name, column in columns.items()])
