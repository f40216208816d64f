import math
import os
import shutil
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cinelake.jobs import model
from cinelake.ml import classifier, metrics
from cinelake.ml.bundle import find_bundle, load_bundle, save_bundle
from cinelake.ml.classifier import (
    ModelTooLargeError,
    NoExamplesError,
    Settings,
    fit,
    training_set,
)
from cinelake.ml.examples import hold_out, with_split
from cinelake.ml.tokens import encode_examples
from cinelake.ml.tuning import Trial, best_trial
from cinelake.operators.genres import GenreLookup
from cinelake.plans import classifier as plans
from cinelake.schemas import GENRE_NAMES, MEDIA, SYNOPSES
from cinelake.sources.dataset import load
from cinelake.sources.parquet import stream_parquet
from cinelake.streaming.scoring import score_synopses
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    append_parquet_file,
    collect_sorted_rows,
)

EXAMPLES_SCHEMA = "id string, text string, label string"
MIN_ACCURACY_GAIN = 0.15


def assert_beats_majority_baseline(pairs):
    majority_count = Counter(label for label, _ in pairs).most_common(1)[0][1]
    assert sum(
        label == predicted for label, predicted in pairs
    ) >= majority_count + MIN_ACCURACY_GAIN * len(pairs)


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return plans.prepare_training_examples(spark, sample_dir)


@pytest.fixture(scope="module")
def tiny_model(spark, tmp_path_factory) -> Path:
    rows = [
        ("a", "Ghost grave", "Horror"),
        ("b", "joke PRANK", ""),
        ("c", "saddle", "Western"),
    ] * 5
    model_dir = tmp_path_factory.mktemp("model")
    save_bundle(
        spark,
        fit(make_df(spark, rows, EXAMPLES_SCHEMA), Settings(max_len=2)),
        model_dir,
    )
    return model_dir


def test_split_holds_out_20_percent_per_source_regardless_of_partitioning(
    spark, sample_dir, examples
):
    split_df = plans.train_test_split(spark, sample_dir)
    rows = split_df.collect()
    assert sum(row.examples for row in rows) == examples.count()
    for prefix in ("", "tmdb", "tvmaze"):
        splits = [row.split for row in rows if row.id.startswith(prefix)]
        assert (
            abs(splits.count("test") - 0.2 * len(splits))
            <= 2 * math.sqrt(len(splits)) + 1
        )
    repartitioned_df = (
        with_split(examples.repartition(5, "text")).select("id", "split").distinct()
    )
    assert_rows_equal(repartitioned_df, collect_sorted_rows(split_df.drop("examples")))


def test_validation_split_is_independent_of_test_split(examples):
    train_df, _ = hold_out(examples)
    assert 0.16 < hold_out(train_df, seed=43)[1].count() / train_df.count() < 0.24


def test_tokens_match_reference_tokenizer(spark, examples):
    edge_cases = [
        " ",
        "",
        "<|endoftext|>",
        "word " * 400,
        "it's  \n\n \U0001f3ac\u00a0x  ",
        "a" * 5_000,
    ]
    examples = examples.union(
        make_df(
            spark, [("odd", text, "\uff21") for text in edge_cases], EXAMPLES_SCHEMA
        )
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    rows = examples.collect()
    labels = sorted({row.label for row in rows})
    expected = []
    for row in rows:
        token_ids = [
            50256,
            *tokenizer.encode(row.text, add_special_tokens=False).ids[:254],
            50256,
        ]
        padding = 256 - len(token_ids)
        expected.append(
            (
                row.id,
                token_ids + [50256] * padding,
                [1] * len(token_ids) + [0] * padding,
                labels.index(row.label),
            ),
        )
    assert_rows_equal(encode_examples(examples), expected)


def test_training_job_beats_majority_baseline_on_test_set(
    spark, sample_dir, examples, tmp_path
):
    scored_df = model.train(
        load(spark, sample_dir, "title_sheet"), tmp_path / "model", tmp_path, trials=2
    )
    assert_rows_equal(
        scored_df.select("id", "label"),
        collect_sorted_rows(examples.select("id", "label")),
    )
    test_pairs = [
        (row.label, row.predicted)
        for row in scored_df.filter("split = 'test'").collect()
    ]
    assert 0.16 <= len(test_pairs) / scored_df.count() <= 0.24
    assert_beats_majority_baseline(test_pairs)
    report_df = spark.read.parquet(str(tmp_path / "report" / "*"))
    assert_rows_equal(
        report_df.filter("kind = 'class'").select("label", "support"),
        Counter(label for label, _ in test_pairs).items(),
    )


def test_tuning_saves_best_trial_settings(spark, examples, tmp_path):
    trials = model.tune(examples, tmp_path, trials=3)
    assert len({trial.settings for trial in trials}) == 3
    assert load_bundle(spark, tmp_path).settings == best_trial(trials).settings


def test_best_trial_returns_earliest_on_tie():
    trials = [Trial(n, Settings(), score) for n, score in enumerate([0.1, 0.7, 0.7])]
    assert best_trial(trials).number == 1


def test_trial_table_flags_exactly_one_best_trial(spark, sample_dir, examples):
    trials = plans.tune_classifier(spark, sample_dir, trials=2).collect()
    [best] = [trial for trial in trials if trial.is_best]
    label_counts = Counter(row.label for row in examples.collect())
    baseline_accuracy = max(label_counts.values()) / label_counts.total()
    assert [trial.trial for trial in trials] == [0, 1]
    assert (
        best.accuracy
        == max(trial.accuracy for trial in trials)
        >= baseline_accuracy + MIN_ACCURACY_GAIN
    )


def test_loss_decreases_every_iteration(spark, sample_dir, examples):
    iterations, losses = zip(*plans.training_loss_curve(spark, sample_dir).collect())
    assert iterations == tuple(range(1, 7))
    assert losses == tuple(sorted(set(losses), reverse=True))
    assert 0 < losses[-1] < math.log(examples.select("label").distinct().count())


def test_each_epoch_continues_from_previous_epoch(examples):
    with training_set(examples) as train_set:
        first, second, third = train_set.fit_by_epoch(Settings())
    assert third.losses[: len(second.losses)] == second.losses
    assert first.losses[-1] > second.losses[-1] > third.losses[-1]


def test_reports_validation_metrics_per_epoch(spark, sample_dir, examples):
    scores = plans.validate_each_epoch(spark, sample_dir).collect()
    support = Counter(row.label for row in hold_out(examples)[1].collect())
    for epoch in (1, 2, 3):
        assert {
            row.label: row.support for row in scores if row.epoch == epoch
        } == support
    correct_count = sum(row.recall * row.support for row in scores if row.epoch == 3)
    assert correct_count > max(support.values()) + MIN_ACCURACY_GAIN * support.total()


def test_batch_and_stream_predictions_match_and_beat_baseline_on_known_titles(
    spark, sample_dir, examples
):
    batch_df = plans.predict_genres(spark, sample_dir)
    assert_rows_equal(
        plans.stream_predict_genres(spark, sample_dir).drop("received_at"),
        collect_sorted_rows(batch_df),
    )
    requests_df = load(spark, sample_dir, "synopses").distinct()
    assert batch_df.filter("predicted IS NOT NULL").count() == requests_df.count()
    labeled_df = batch_df.join(requests_df, "request_id").join(
        examples, requests_df.synopsis == examples.text
    )
    assert_beats_majority_baseline(
        collect_sorted_rows(labeled_df.select("label", "predicted"))
    )


def test_predict_truncates_to_saved_max_len_and_treats_null_as_empty(spark, tiny_model):
    texts = ["ghost unseen joke prank joke", "PRANK!", None, ""]
    scored_df = load_bundle(spark, tiny_model).predict(
        make_df(spark, zip(texts), "text string")
    )
    predictions = dict(scored_df.collect())
    assert [predictions[text] for text in texts[:2]] == ["Horror", ""]
    assert predictions[None] == predictions[""] is not None


def test_restarted_stream_scores_each_request_exactly_once(spark, tiny_model, tmp_path):
    request = (1, timestamp_at(9_000_000), "saddle")
    for batch in ([request, request], [request, (2, timestamp_at(0), "grave")]):
        append_parquet_file(tmp_path / "in", batch, SYNOPSES)
        scored_df = score_synopses(
            stream_parquet(spark, tmp_path / "in", SYNOPSES), tiny_model, tmp_path
        )
    assert_rows_equal(
        scored_df,
        [(1, timestamp_at(9_000_000), "Western"), (2, timestamp_at(0), "Horror")],
    )


def test_load_bundle_raises_if_any_file_is_missing(spark, tiny_model, tmp_path):
    bundle_files = [path for path in tiny_model.rglob("[!.]*") if path.is_file()]
    assert len(bundle_files) > 5
    for n, bundle_file in enumerate(bundle_files):
        bundle_copy = shutil.copytree(tiny_model, tmp_path / str(n))
        assert find_bundle(spark, bundle_copy)
        (bundle_copy / bundle_file.relative_to(tiny_model)).unlink()
        with pytest.raises(FileNotFoundError):
            load_bundle(spark, bundle_copy)


def test_complete_bundle_is_not_retrained_or_rewritten(spark, odd_dir, tmp_path):
    tables = load(spark, odd_dir, "media"), load(spark, odd_dir, "genre_names")
    assert model.ensure_model(*tables, tmp_path, trials=2).was_trained
    saved_model = load_bundle(spark, tmp_path)
    assert saved_model.settings != Settings() and saved_model.settings.max_len is None
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/training/losses/*"),
        enumerate(saved_model.losses, 1),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/training/report/*")
        .filter("kind = 'class'")
        .count()
    )
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert not model.ensure_model(*tables, tmp_path).was_trained
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}


def test_failed_export_aborts_before_training(spark, odd_dir, tmp_path):
    (tmp_path / "export").write_text("a file where the export's folder should be")
    with pytest.raises(Exception, match="export"):
        model.ensure_model(
            load(spark, odd_dir, "media"), load(spark, odd_dir, "genre_names"), tmp_path
        )
    assert find_bundle(spark, tmp_path) is None


@pytest.mark.parametrize(
    "rows",
    [[("a", "only text", "Drama")], [("a", "", "Drama")] * 2 + [("b", " ", "War")]],
)
def test_fit_handles_single_label_or_empty_vocabulary(spark, rows):
    examples_df = make_df(spark, rows, EXAMPLES_SCHEMA)
    assert {
        row.predicted for row in fit(examples_df).predict(examples_df).collect()
    } == {"Drama"}


def test_predicts_minority_class_in_imbalanced_data(spark):
    rows = [("a", f"love story {n % 50}", "Drama") for n in range(12_000)]
    rows += [("b", f"joke story {n % 50}", "Comedy") for n in range(7_970)]
    rows += [("c", "saddle sheriff", "Western")] * 30
    examples_df = make_df(spark, rows, EXAMPLES_SCHEMA)
    assert (
        fit(examples_df).predict(examples_df).filter("label != predicted").count() == 0
    )


def test_rare_word_does_not_outweigh_frequent_word(spark):
    rows = [("a", "ghost", "Horror"), ("b", "joke", "Comedy")] * 160
    rows += [("c", "ghost", "Comedy"), ("d", "joke", "Horror")] * 40
    examples_df = make_df(
        spark, [*rows, ("e", "ghost teapot", "Comedy")], EXAMPLES_SCHEMA
    )
    unseen_df = make_df(spark, [("the teapot of a ghost",)], "text string")
    assert fit(examples_df).predict(unseen_df).first().predicted == "Horror"


def test_predicts_all_300_labels(spark):
    examples_df = make_df(
        spark,
        [("a", f"x{n} y{n}", f"label {n}") for n in range(300)] * 2,
        EXAMPLES_SCHEMA,
    )
    assert (
        fit(examples_df).predict(examples_df).filter("label != predicted").count() == 0
    )


def test_fill_genres_does_not_truncate_long_summaries(spark, tmp_path):
    def make_media_row(n, last_word, genres):
        return (
            f"tvmaze_{n}",
            "",
            "tvshow",
            "",
            genres,
            0.0,
            "the " * 299 + last_word,
            0,
            "tvmaze",
        )

    rows = [
        make_media_row(n, *[("ghost", ["Horror"]), ("joke", ["Comedy"])][n % 2])
        for n in range(40)
    ]
    media_df = make_df(
        spark,
        [*rows, make_media_row(40, "ghost", []), make_media_row(41, "joke", [])],
        MEDIA,
    )
    filled_df = model.fill_genres(
        media_df, GenreLookup(make_df(spark, [], GENRE_NAMES)), tmp_path
    )
    predictions_df = filled_df.filter("split = 'fill'").select("id", "predicted")
    assert_rows_equal(
        predictions_df, [("tvmaze_40", "Horror"), ("tvmaze_41", "Comedy")]
    )


def test_fit_raises_when_model_exceeds_max_weights(spark, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_WEIGHTS", 5)
    with pytest.raises(ModelTooLargeError, match="2 labels and 3 features"):
        fit(
            make_df(
                spark,
                [("a", "ghost", "Horror"), ("b", "joke", "Comedy")],
                EXAMPLES_SCHEMA,
            )
        )


def test_retraining_uses_default_and_custom_settings(spark, sample_dir, examples):
    rows = plans.train_with_settings(spark, sample_dir).collect()
    counts_by_run = Counter((row.run, row.epochs, row.max_len) for row in rows)
    assert counts_by_run == dict.fromkeys(
        [("default", 3, 256), ("given", 5, 512)], examples.count()
    )
    for run in ("default", "given"):
        test_rows = [row for row in rows if (row.run, row.split) == (run, "test")]
        assert_beats_majority_baseline(
            [(row.label, row.predicted) for row in test_rows]
        )


@pytest.mark.parametrize(
    "query", [plans.train_genre_classifier, plans.train_with_settings]
)
def test_training_on_empty_sheet_returns_no_rows(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.collect() == [] and result_df.dtypes[-1] == ("predicted", "string")


def test_encode_examples_raises_when_tokenizer_dir_is_unset(examples, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        encode_examples(examples)


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(NoExamplesError):
        fit(make_df(spark, [], EXAMPLES_SCHEMA))


def test_fill_genres_writes_predictions_only_for_unlabeled_titles(
    spark, sample_dir, tmp_path
):
    media_df = load(spark, sample_dir, "media")
    lookup = GenreLookup(load(spark, sample_dir, "genre_names"))
    rows = model.fill_genres(media_df, lookup, tmp_path).collect()
    assert len(rows) == media_df.count()
    assert all((row.label is None) == (row.split == "fill") for row in rows)
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert_beats_majority_baseline(
        [(row.label, row.predicted) for row in rows if row.split == "test"]
    )
    predictions = [(row.id, row.predicted) for row in rows if row.label is None]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "*")), predictions)


def test_fill_genres_predicts_null_when_no_titles_are_labeled(spark, odd_dir, tmp_path):
    media_df = load(spark, odd_dir, "media").filter("genres IS NULL")
    filled_df = model.fill_genres(
        media_df, GenreLookup(load(spark, odd_dir, "genre_names")), tmp_path
    )
    assert_rows_equal(filled_df.drop("id").distinct(), [(None, "fill", None)])


def test_report_omits_zero_support_class_and_uses_micro_average(spark):
    scored_df = make_df(spark, zip("AABB", "ACBA"), "label string, predicted string")
    assert_rows_equal(
        metrics.classification_report(metrics.confusion_counts(scored_df)),
        [
            ("class", "A", 0.5, 0.5, 0.5, 2),
            ("class", "B", 1.0, 0.5, 2 / 3, 2),
            ("macro", "", 0.75, 0.5, 7 / 12, 4),
            ("weighted", "", 0.75, 0.5, 7 / 12, 4),
            ("micro", "", 2 / 3, 0.5, 4 / 7, 4),
        ],
    )
