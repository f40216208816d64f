"""Queries that prepare examples, train and apply the genre classifier, and evaluate past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cinelake.jobs import model
from cinelake.ml import examples, metrics, tuning
from cinelake.ml.bundle import find_bundle, load_bundle, save_bundle
from cinelake.ml.classifier import Settings, fit
from cinelake.ml.tokens import encode_examples
from cinelake.operators.frames import union_all
from cinelake.operators.genres import GenreLookup
from cinelake.session import create_scratch_dir
from cinelake.sources.dataset import load, load_stream
from cinelake.streaming.scoring import score_synopses

RUN_EPOCH = ["run_id", "epoch"]
EXAMPLE_SETTINGS = Settings(max_len=512, epochs=5)
# Submitted synopses are truncated to max_len tokens.
REQUEST_SETTINGS = Settings(max_len=256)


def prepare_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's input text and label for every row of the flat export."""
    return examples.build_examples(load(spark, data_dir, "title_sheet"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels in sorted order and count the examples in each class."""
    return examples.build_label_index(prepare_training_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's assignment in the 80/20 train/test split, with its example count."""
    example_counts = (
        load(spark, data_dir, "title_sheet")
        .groupBy("id")
        .agg(count("*").alias("examples"))
    )
    return examples.with_split(example_counts)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example as 256 subword ids, with an attention mask and a label id."""
    return encode_examples(prepare_training_examples(spark, data_dir))


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the default settings and return the training loss after each epoch."""
    return model.build_loss_table(
        spark, fit(_load_training_examples(spark, data_dir)).losses
    )


def validate_each_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three epochs and compute per-genre holdout metrics after each."""
    _, scores = model.fit_and_validate(prepare_training_examples(spark, data_dir))
    return scores


def tune_classifier(
    spark: SparkSession, data_dir: str, trials: int = tuning.DEFAULT_TRIALS
) -> DataFrame:
    """Tune hyperparameters, save a model with the best settings and return the trials."""
    model_dir = create_scratch_dir(spark, "model")
    results = model.tune(_load_training_examples(spark, data_dir), model_dir, trials)
    return tuning.build_trial_table(spark, results)


def train_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the saved model's prediction for every example."""
    output_dir = create_scratch_dir(spark, "training")
    return model.train(
        load(spark, data_dir, "title_sheet"), f"{output_dir}/model", output_dir
    )


def train_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with default and custom settings and return each model's predictions."""
    sheet = load(spark, data_dir, "title_sheet")
    runs = []
    for run_name, settings in [
        ("default", model.RETRAINING_DEFAULTS),
        ("given", EXAMPLE_SETTINGS),
    ]:
        output_dir = create_scratch_dir(spark, "retraining")
        predictions = model.retrain(sheet, f"{output_dir}/model", output_dir, settings)
        if find_bundle(spark, f"{output_dir}/model"):
            settings = load_bundle(spark, f"{output_dir}/model").settings
        settings_cols = lit(settings.epochs).alias("epochs"), lit(
            settings.max_len
        ).alias("max_len")
        run_col = lit(run_name).alias("run")
        runs.append(
            predictions.select(
                run_col, "id", "label", "split", *settings_cols, "predicted"
            )
        )
    return union_all(runs)


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then run the prediction job on the submitted synopses."""
    synopses = load(spark, data_dir, "synopses")
    output_dir = create_scratch_dir(spark, "predictions")
    return model.predict(synopses, _train_and_save_model(spark, data_dir), output_dir)


def stream_predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then score the synopses as a stream."""
    synopses = load_stream(spark, data_dir, "synopses")
    output_dir = create_scratch_dir(spark, "predictions")
    return score_synopses(synopses, _train_and_save_model(spark, data_dir), output_dir)


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a primary genre for the titles that have none."""
    lookup = GenreLookup(load(spark, data_dir, "genre_names"))
    media = load(spark, data_dir, "media")
    output_dir = create_scratch_dir(spark, "genres")
    return model.fill_genres(media, lookup, output_dir)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-epoch accuracy for each logged training run and flag its best epoch."""
    return metrics.epoch_accuracy(_load_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support by genre, with averages, per run and epoch."""
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), RUN_EPOCH
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre confusion matrix for the final epoch of each logged run."""
    return metrics.final_confusion(_load_confusion_counts(spark, data_dir))


def _load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    train_examples, _ = examples.hold_out(prepare_training_examples(spark, data_dir))
    return train_examples


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = create_scratch_dir(spark, "model")
    save_bundle(
        spark,
        fit(prepare_training_examples(spark, data_dir), REQUEST_SETTINGS),
        model_dir,
    )
    return model_dir


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        load(spark, data_dir, "eval_log").distinct(), RUN_EPOCH
    )
