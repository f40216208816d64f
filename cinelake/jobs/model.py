"""Training and batch inference jobs for the genre classifier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, get, lit, nvl2

from cinelake.jobs.export import export_sheet
from cinelake.ml import metrics, tuning
from cinelake.ml.bundle import find_bundle, load_bundle, save_bundle
from cinelake.ml.classifier import (
    HASH_BITS,
    Classifier,
    NoExamplesError,
    Settings,
    fit,
    training_set,
    with_hashed_words,
)
from cinelake.ml.examples import (
    TEST,
    TRAIN,
    example_text,
    hold_out,
    build_examples,
    with_split,
)
from cinelake.operators.frames import from_values, union_all
from cinelake.operators.genres import GenreLookup
from cinelake.session import materialize
from cinelake.sources.parquet import repartition_if_small
from cinelake.sources.tables import save

log = logging.getLogger(__name__)

FILL = "fill"
RETRAINING_DEFAULTS = Settings(max_len=256)


@dataclass(frozen=True)
class ReadyModel:
    classifier: Classifier
    was_trained: bool


def tune(
    examples: DataFrame,
    model_dir: str,
    trials: int = tuning.DEFAULT_TRIALS,
    max_lens: Sequence[int | None] = tuning.MAX_LENS,
    hash_bits: int = HASH_BITS,
) -> list[tuning.Trial]:
    """Tune hyperparameters, refit on all ``examples`` with the best settings, and save the model.

    Falls back to the default settings if there are too few examples to run the search.
    """
    try:
        results = tuning.search(examples, trials, max_lens, hash_bits)
        settings = tuning.best_trial(results).settings
    except NoExamplesError:
        results, settings = [], Settings(hash_bits=hash_bits)
    classifier = fit(examples, settings)
    for pass_no, loss in enumerate(classifier.losses, start=1):
        log.info("Pass %d with %s: training loss %.4f", pass_no, settings, loss)
    save_bundle(examples.sparkSession, classifier, model_dir)
    return results


def train(
    sheet: DataFrame,
    model_dir: str,
    output_path: str,
    trials: int = tuning.DEFAULT_TRIALS,
    max_lens: Sequence[int | None] = tuning.MAX_LENS,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Tune a classifier on a flat title export, save it, and evaluate it on the test split.

    Evaluation uses the model reloaded from ``model_dir``. Predictions for all examples are written
    to ``output_path/predictions`` and returned. Metrics go to ``output_path/report`` and per-pass
    losses to ``output_path/losses``. If there are no training rows, nothing is saved and all
    predictions are null.
    """
    spark = sheet.sparkSession
    examples = with_split(build_examples(sheet))
    try:
        tune(
            examples.filter(col("split") == TRAIN),
            model_dir,
            trials,
            max_lens,
            hash_bits,
        )
    except NoExamplesError:
        return _with_null_predictions(examples).drop("text")
    classifier = load_bundle(spark, model_dir)
    save(build_loss_table(spark, classifier.losses), f"{output_path}/losses")
    return _evaluate_classifier(classifier, examples, output_path)


def retrain(
    sheet: DataFrame,
    model_dir: str,
    output_path: str,
    settings: Settings = RETRAINING_DEFAULTS,
) -> DataFrame:
    """Train and evaluate like ``train``, but with fixed hyperparameters and per-epoch metrics.

    Writes training loss to ``output_path/epoch_losses`` and per-label holdout metrics to
    ``output_path/epoch_scores``. The best settings from an earlier search are in its saved bundle.
    """
    spark = sheet.sparkSession
    examples = with_split(build_examples(sheet))
    try:
        classifiers, scores = fit_and_validate(examples, settings)
    except NoExamplesError:
        return _with_null_predictions(examples).drop("text")
    save_bundle(spark, classifiers[-1], model_dir)
    losses = [
        classifier.losses[-1] if classifier.losses else None
        for classifier in classifiers
    ]
    save(build_loss_table(spark, losses, "epoch"), f"{output_path}/epoch_losses")
    save(scores, f"{output_path}/epoch_scores")
    return _evaluate_classifier(load_bundle(spark, model_dir), examples, output_path)


def fit_and_validate(
    examples: DataFrame, settings: Settings = Settings()
) -> tuple[list[Classifier], DataFrame]:
    """Train once and return each epoch's classifier and per-label holdout metrics."""
    train_df, test_df = hold_out(examples)
    with training_set(train_df, settings.hash_bits) as training:
        classifiers = training.fit_by_epoch(settings)
    test_features = materialize(
        with_hashed_words(test_df, "text", settings.hash_bits).drop("text")
    )
    scored = [
        classifier.predict_from_words(test_features).withColumn("epoch", lit(epoch))
        for epoch, classifier in enumerate(classifiers, start=1)
    ]
    scores = metrics.class_scores(
        metrics.confusion_counts(union_all(scored), ["epoch"]), ["epoch"]
    )
    return classifiers, scores.select("epoch", "label", "support", *metrics.SCORES)


def build_loss_table(
    spark: SparkSession, losses: Sequence[float], step_col: str = "pass_no"
) -> DataFrame:
    return from_values(
        spark, list(enumerate(losses, start=1)), f"{step_col} int, loss double"
    )


def predict(synopses: DataFrame, model_dir: str, output_path: str) -> DataFrame:
    """Write a predicted genre for each request. Requires only the saved model, not training data."""
    scored = load_bundle(synopses.sparkSession, model_dir).predict(synopses, "synopsis")
    # Duplicate requests get identical predictions, so deduplicate after dropping the text.
    return save(scored.select("request_id", "predicted").distinct(), output_path)


def ensure_model(
    media: DataFrame,
    genre_names: DataFrame,
    model_dir: str,
    trials: int = tuning.DEFAULT_TRIALS,
    settings: Settings | None = None,
) -> ReadyModel:
    """Load the model from ``model_dir``, training it first if it is missing or incomplete.

    Training exports ``media`` and reads that export. Unless ``settings`` is given, hyperparameters
    are tuned on untruncated text. Predictions, losses and the report go to ``model_dir/training``.
    """
    spark = media.sparkSession
    output_path = f"{model_dir}/training"
    needs_training = find_bundle(spark, model_dir) is None
    if needs_training:
        sheet = export_sheet(media, GenreLookup(genre_names), f"{model_dir}/export")
        if settings is None:
            train(sheet, model_dir, output_path, trials, tuning.NO_TRUNCATION)
        else:
            retrain(sheet, model_dir, output_path, settings)
    return ReadyModel(load_bundle(spark, model_dir), was_trained=needs_training)


def fill_genres(
    media: DataFrame,
    lookup: GenreLookup,
    output_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on labelled titles and write a predicted genre for each unlabelled title.

    Returns the ``label``, ``split`` and ``predicted`` genre of all titles, so prediction quality
    can be measured on the test split.
    """
    label = get(array_remove("genres", ""), 0).alias("label")
    texts = lookup.for_analysis(media).select("id", example_text().alias("text"), label)
    titles = with_split(texts).withColumn("split", nvl2("label", "split", lit(FILL)))
    try:
        scored = fit(titles.filter(col("split") == TRAIN), settings).predict(titles)
    except NoExamplesError:
        scored = _with_null_predictions(titles)
    imputed = scored.filter(col("split") == FILL).select(
        "id", col("predicted").alias("genre")
    )
    save(imputed, output_path)
    return scored.drop("text")


def _evaluate_classifier(
    classifier: Classifier, examples: DataFrame, output_path: str
) -> DataFrame:
    scored = classifier.predict(repartition_if_small(examples, ["id"]))
    predictions = save(scored.drop("text"), f"{output_path}/predictions")
    confusion_counts = metrics.confusion_counts(
        predictions.filter(col("split") == TEST)
    )
    save(metrics.classification_report(confusion_counts), f"{output_path}/report")
    return predictions


def _with_null_predictions(df: DataFrame) -> DataFrame:
    log.warning("There is no example to train on")
    return df.withColumn("predicted", lit(None).cast("string"))
