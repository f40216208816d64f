"""Build training examples from title text and primary genre, and split them into train and test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, concat, count, lit, when, xxhash64

from cinelake.functions.genre_text import primary_genre, training_genres
from cinelake.operators.ordering import with_row_numbers

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"


def example_text() -> Column:
    return concat(coalesce("title", lit("")), lit(" "), coalesce("summary", lit("")))


def build_examples(titles: DataFrame) -> DataFrame:
    """Return a non-null ``id``, ``text`` and ``label`` for each row of a flat titles table."""
    label = primary_genre(training_genres(col("genres")))
    return titles.select("id", example_text().alias("text"), label.alias("label"))


def is_sampled(fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate matching about ``fraction`` of the ids, independently for each seed.

    Sampling is based on a hash of the id, so all rows with the same id get the same result
    regardless of row order, partitioning or task retries.
    """
    return xxhash64(lit(seed), "id") / 2.0**64 + 0.5 < fraction


def with_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    return examples.withColumn(
        "split", when(is_sampled(test_fraction, seed), TEST).otherwise(TRAIN)
    )


def hold_out(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``examples`` into ``(train, test)`` DataFrames."""
    is_test = is_sampled(test_fraction, seed)
    return examples.filter(~is_test), examples.filter(is_test)


def build_label_index(examples: DataFrame) -> DataFrame:
    """Return each ``label``, its 0-based ``label_id`` in code point order and its example count."""
    label_counts = examples.groupBy("label").agg(count("*").alias("examples"))
    indexed_df = with_row_numbers(label_counts, {"label_id": [asc("label")]}, start=0)
    return indexed_df.select("label", "label_id", "examples")
