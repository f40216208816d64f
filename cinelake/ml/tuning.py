"""Random search for the hyperparameters with the best validation accuracy."""

import json
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinelake.ml.classifier import HASH_BITS, Settings, training_set, with_hashed_words
from cinelake.ml.examples import SEED, hold_out
from cinelake.ml.metrics import accuracy
from cinelake.operators.frames import from_values
from cinelake.session import cached, run_concurrently

DEFAULT_TRIALS = 3
PARALLEL_TRIALS = 4

# The search space.
MAX_LENS = (128, 256, 512)
NO_TRUNCATION = (None,)
EPOCHS = (2, 3, 4, 5)
LOG10_REGULARIZATION = (-0.5, 0.7)


@dataclass(frozen=True)
class Trial:
    number: int
    settings: Settings
    accuracy: float


def search(
    examples: DataFrame,
    num_trials: int = DEFAULT_TRIALS,
    max_lens: Sequence[int | None] = MAX_LENS,
    hash_bits: int = HASH_BITS,
    seed: int = SEED,
) -> list[Trial]:
    """Evaluate ``num_trials`` random settings on one train/validation split of ``examples``."""
    if num_trials < 1:
        raise ValueError("A search needs at least one trial")
    train_df, val_df = hold_out(examples, seed=seed + 1)
    candidates = sample_settings(num_trials, max_lens, hash_bits, seed)
    hashed_val_df = with_hashed_words(
        val_df.select("text", "label"), "text", hash_bits
    ).drop("text")
    with training_set(train_df, hash_bits) as train_set, cached(hashed_val_df):

        def run_trial(number: int, settings: Settings) -> Trial:
            predictions = train_set.fit(settings).predict_from_words(hashed_val_df)
            return Trial(number, settings, accuracy(predictions))

        jobs = [partial(run_trial, *trial_args) for trial_args in enumerate(candidates)]
        return run_concurrently(examples.sparkSession, jobs, PARALLEL_TRIALS)


def best_trial(trials: list[Trial]) -> Trial:
    """Return the most accurate trial, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.accuracy, -trial.number))


def build_trial_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    """Return one row per trial, with a ``max_len`` column and the other settings as JSON."""
    rows = []
    for trial in trials:
        settings = asdict(trial.settings)
        max_len = settings.pop("max_len")
        is_best = trial == best_trial(trials)
        rows.append(
            (trial.number, max_len, json.dumps(settings), trial.accuracy, is_best)
        )
    schema = "trial int, max_len int, settings string, accuracy double, is_best boolean"
    return from_values(spark, rows, schema)


def sample_settings(
    count: int, max_lens: Sequence[int | None], hash_bits: int, seed: int
) -> list[Settings]:
    rng = random.Random(seed)
    return [
        Settings(
            max_len=rng.choice(max_lens),
            epochs=rng.choice(EPOCHS),
            regularization=10 ** rng.uniform(*LOG10_REGULARIZATION),
            hash_bits=hash_bits,
        )
        for _ in range(count)
    ]
