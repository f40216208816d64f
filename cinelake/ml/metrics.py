"""Classification metrics.

Metrics are derived from *confusion counts*: the number of ``examples`` per group, ``label`` and
``predicted``. ``by`` lists the grouping columns, such as training run and epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

SCORES = ["precision", "recall", "f1"]


def accuracy(predictions: DataFrame) -> float:
    """Return the fraction of rows where ``predicted`` equals ``label``, or 0 for empty input."""
    return predictions.agg(_safe_divide(count_if(_is_correct()), count("*"))).first()[0]


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts for labelled rows. Null predictions are kept and count as errors."""
    labelled_df = predictions.filter(col("label").isNotNull())
    return labelled_df.groupBy(*by, "label", "predicted").agg(
        count("*").alias("examples")
    )


def epoch_accuracy(counts: DataFrame) -> DataFrame:
    """Compute accuracy per run and epoch; ``is_best`` flags each run's earliest best epoch."""
    accuracy_window = Window.partitionBy("run_id").orderBy(desc("accuracy"), "epoch")
    return (
        counts.groupBy("run_id", "epoch")
        .agg(
            F.sum("examples").alias("examples"),
            _count_examples_if(_is_correct()).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("examples"))
        .withColumn("is_best", row_number().over(accuracy_window) == 1)
    )


def final_confusion(counts: DataFrame) -> DataFrame:
    """Return the counts for each run's last epoch, with ``share`` normalized by true label."""
    label_total = F.sum("examples").over(Window.partitionBy("run_id", "label"))
    latest_epoch_window = Window.partitionBy("run_id").orderBy(desc("epoch"))
    return (
        counts.withColumn("age", rank().over(latest_epoch_window))
        .filter(col("age") == 1)
        .withColumn("share", col("examples") / label_total)
        .select("run_id", "label", "predicted", "epoch", "examples", "share")
    )


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per true label. Division by zero yields 0."""
    is_true_label = col("as_truth")
    return (
        counts.withColumns(
            {"hit": _is_correct(), "as_truth": explode(lit([True, False]))}
        )
        .withColumn(
            "label", when(is_true_label, col("label")).otherwise(col("predicted"))
        )
        .groupBy(*by, "label")
        .agg(
            _count_examples_if(is_true_label).alias("support"),
            _count_examples_if(~is_true_label).alias("chosen"),
            _count_examples_if(is_true_label & col("hit")).alias("correct"),
        )
        .filter(col("support") > 0)
        .select("*", *_score_columns(col("correct"), col("chosen"), col("support")))
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the 'class' scores, their 'macro' and 'weighted' averages, and an overall row.

    The overall row is 'accuracy' if every predicted label also occurs as a true label.
    Otherwise it is the 'micro' average over the true labels.
    """
    scores_df = class_scores(counts, by)
    num_correct = F.sum("correct")
    num_predicted = F.sum("chosen")
    support = F.sum("support")
    overall_kind = when(num_predicted == support, "accuracy").otherwise("micro")
    weighted = [
        (F.sum(col(name) * col("support")) / support).alias(name) for name in SCORES
    ]
    averages = array(
        struct(lit("macro").alias("kind"), *[avg(name).alias(name) for name in SCORES]),
        struct(lit("weighted").alias("kind"), *weighted),
        struct(
            overall_kind.alias("kind"),
            *_score_columns(num_correct, num_predicted, support)
        ),
    )
    summary_df = (
        scores_df.groupBy(*by)
        .agg(averages.alias("means"), support.alias("total"))
        .filter(col("total") > 0)
        .select(
            *by, inline("means"), lit("").alias("label"), col("total").alias("support")
        )
    )
    per_class_df = scores_df.select(
        *by, lit("class").alias("kind"), "label", *SCORES, "support"
    )
    return per_class_df.unionByName(summary_df)


def _is_correct() -> Column:
    return col("label").eqNullSafe(col("predicted"))


def _count_examples_if(condition: Column) -> Column:
    return F.sum(when(condition, col("examples")).otherwise(0))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _score_columns(
    num_correct: Column, num_predicted: Column, support: Column
) -> list[Column]:
    return [
        _safe_divide(num_correct, num_predicted).alias("precision"),
        _safe_divide(num_correct, support).alias("recall"),
        _safe_divide(2 * num_correct, num_predicted + support).alias("f1"),
    ]
