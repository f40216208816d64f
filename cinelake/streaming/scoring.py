"""Streaming inference that predicts a genre for each incoming synopsis."""

from pyspark.sql import DataFrame

from cinelake.ml.bundle import load_bundle
from cinelake.sources.appends import AppendTable
from cinelake.streaming.runner import drain

PREDICTIONS = "request_id bigint, received_at timestamp, predicted string"


def score_synopses(
    synopses: DataFrame, model_dir: str, output_dir: str, budget: float | None = None
) -> DataFrame:
    """Append one prediction per request to ``output_dir/predictions`` and return the full table."""
    spark = synopses.sparkSession
    classifier = load_bundle(spark, model_dir)
    table = AppendTable(spark, f"{output_dir}/predictions", PREDICTIONS, ["request_id"])

    def score_batch(batch_df: DataFrame) -> None:
        table.append(
            classifier.predict(table.unseen(batch_df), "synopsis").drop("synopsis")
        )

    drain(synopses, score_batch, f"{output_dir}/checkpoint", budget)
    return table.read()
