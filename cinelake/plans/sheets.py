"""Queries on genre names and on sheets (flat, CSV-style title tables)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.functions.genre_text import primary_genre
from cinelake.jobs.export import export_sheet
from cinelake.jobs.reports import write_summary_report
from cinelake.operators.genres import GenreLookup, compare_genre_parsers, unmapped_ids
from cinelake.session import create_scratch_dir
from cinelake.sources.dataset import load
from cinelake.sources.sheets import parse_sheet_files


def resolve_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title's genre names and primary genre."""
    resolved = _load_genre_lookup(spark, data_dir).for_export(
        load(spark, data_dir, "media")
    )
    return resolved.select(
        "id", "genres", primary_genre(col("genres")).alias("primary_genre")
    )


def unmapped_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie genre ids missing from the lookup table."""
    return unmapped_ids(
        load(spark, data_dir, "media"), load(spark, data_dir, "genre_names")
    )


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and read its CSV files back."""
    media = load(spark, data_dir, "media")
    output_dir = create_scratch_dir(spark, "export")
    return export_sheet(media, _load_genre_lookup(spark, data_dir), output_dir)


def scan_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw exported CSV files into typed records."""
    return parse_sheet_files(load(spark, data_dir, "sheet_files"))


def parse_genre_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each genre string with the dashboard, report and training parsers."""
    return compare_genre_parsers(load(spark, data_dir, "title_sheet"))


def clean_sheet_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's genre string before and after normalization to the export format."""
    sheet = load(spark, data_dir, "title_sheet").withColumn("raw_genres", col("genres"))
    return (
        _load_genre_lookup(spark, data_dir)
        .clean_text(sheet)
        .select("id", "raw_genres", "genres")
    )


def story_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job to summarize the title sheet by year, rating, type and genre."""
    return write_summary_report(
        load(spark, data_dir, "title_sheet"), create_scratch_dir(spark, "story")
    )


def _load_genre_lookup(spark: SparkSession, data_dir: str) -> GenreLookup:
    return GenreLookup(load(spark, data_dir, "genre_names"))
