import json
import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from cinelake.ml import classifier, softmax, vectors
from cinelake.ml.bundle import load_bundle, save_bundle
from cinelake.ml.classifier import Settings, fit, training_set
from cinelake.ml.vectors import VectorStore
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

EXAMPLES_SCHEMA = "text string, label string"


@pytest.fixture(scope="module")
def examples(spark):
    # Synthetic data: five imbalanced classes, each biased toward its own range of words.
    rng = random.Random(1)
    rows = [(None, "0"), ("", "1")]
    for label in rng.choices(range(5), [9, 5, 3, 2, 1], k=400):
        words = [
            f"w{int(rng.gauss(20 * label, 30))}" for _ in range(rng.randint(1, 12))
        ]
        rows.append((" ".join(words), str(label)))
    return make_df(spark, rows + rows[:40], EXAMPLES_SCHEMA).repartition(3)


def force_model_sharding(monkeypatch):
    monkeypatch.setattr(classifier, "MAX_COLLECTED_WEIGHTS", 0)
    monkeypatch.setattr(vectors, "SHARD_SIZE", 400)
    monkeypatch.setattr(softmax, "BLOCK_SIZE", 500)


def assert_same_model(actual, expected):
    assert actual.losses == pytest.approx(expected.losses, rel=1e-9)
    for attr in ("coefficientMatrix", "interceptVector"):
        values = [
            getattr(fitted.model.stages[1], attr).toArray()
            for fitted in (actual, expected)
        ]
        np.testing.assert_allclose(*values, rtol=0, atol=1e-8)


def fit_with_event_log(folder: Path) -> int:
    """Fit a large model, writing the Spark event log to ``folder``, and return its weight count."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    # Synthetic data: 12,000 words and 60 labels.
    rows = [
        (" ".join(f"w{n}x{i}" for i in range(20)), f"label {n % 60}")
        for n in range(600)
    ]
    with SparkSession.builder.master("local[2]").config(
        map=spark_conf
    ).getOrCreate() as spark:
        regression = fit(make_df(spark, rows, EXAMPLES_SCHEMA)).model.stages[1]
        return regression.numClasses * regression.numFeatures


def test_large_model_weights_are_collected_only_once(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        model_bytes = 8 * pool.submit(fit_with_event_log, tmp_path).result()
    [event_log] = tmp_path.glob("local-*")
    events = map(json.loads, event_log.read_text().splitlines())
    collected_bytes = sum(
        event.get("Task Metrics", {}).get("Result Size", 0) for event in events
    )
    assert model_bytes < collected_bytes < 1.5 * model_bytes


@pytest.mark.parametrize(
    "settings",
    [
        Settings(epochs=7),
        Settings(epochs=2, max_len=3, regularization=0.0),
        Settings(epochs=2, regularization=500.0),
    ],
)
def test_sharded_fit_matches_mllib(examples, monkeypatch, settings):
    with training_set(examples) as training:
        expected = training.fit(settings)
        force_model_sharding(monkeypatch)
        assert_same_model(training.fit(settings), expected)


def test_sharded_fit_warm_starts_each_epoch_and_can_be_saved(
    spark, examples, monkeypatch, tmp_path
):
    with training_set(examples) as training:
        expected = training.fit_by_epoch(Settings(epochs=2))[-1]
        force_model_sharding(monkeypatch)
        save_bundle(spark, training.fit_by_epoch(Settings(epochs=2))[-1], tmp_path)
    actual = load_bundle(spark, tmp_path)
    assert_same_model(actual, expected)
    assert_rows_equal(
        actual.predict(examples), collect_sorted_rows(expected.predict(examples))
    )


@pytest.mark.parametrize(
    "rows", [[("only text", "Drama")], [("", "Drama")] * 2 + [(" ", "War")]]
)
def test_sharded_fit_handles_single_label_or_empty_vocabulary(spark, monkeypatch, rows):
    force_model_sharding(monkeypatch)
    examples_df = make_df(spark, rows, EXAMPLES_SCHEMA)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    predictions_df = fit(examples_df, Settings(epochs=1)).predict(examples_df)
    assert {row.predicted for row in predictions_df.collect()} == {"Drama"}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_stored_vectors_are_recomputed_after_unpersist(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_SIZE", 2)
    sc, values = spark.sparkContext, np.arange(5.0)
    with VectorStore(sc, 5) as store:
        scalar_sum, tripled = store.add_up(sc.parallelize([(0.5, values)] * 3, 2))
        _, ones = store.add_up(sc.parallelize([(0.0, np.ones(5))], 2))
        for shards in store.stored:
            shards.unpersist(blocking=True)
        assert (scalar_sum, tripled @ ones, ones @ ones) == (1.5, 30.0, 5.0)
        actual = np.concatenate((tripled - ones * 2.0).pieces().collect())
    assert actual.tolist() == (3 * values - 2).tolist()
