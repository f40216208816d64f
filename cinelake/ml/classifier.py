"""A bag-of-words softmax text classifier, built as an MLlib model.

There is no minimum frequency for words or labels. Feature hashing bounds the model size: there is
one weight per label and observed hash bucket.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, coalesce, lit, pmod, transform

from cinelake.ml.softmax import fit_sharded
from cinelake.session import cached
from cinelake.sources.parquet import repartition_if_small

PASSES_PER_EPOCH = 2
HASH_BITS = 17
# Weights are sent to every task on each iteration. Larger models are rejected, never truncated.
MAX_WEIGHTS = 2**24
# MLlib collects one value per weight on each iteration. Larger models use the sharded solver.
MAX_COLLECTED_WEIGHTS = 2**19

_WORD = r"[\p{L}\p{M}\p{N}]++"
_START = "<s>"
_TEXT = "_text"
_WORDS = "_words"
_FEATURES = "_features"
_CLASS = "_class"
_CHOICE = "_choice"

# A fitted regression model and its loss after each iteration.
_Fit = tuple[LogisticRegressionModel, list[float]]


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


class ModelTooLargeError(ValueError):
    """Raised when the labels and features require more than ``MAX_WEIGHTS`` weights."""


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters and the preprocessing options that also apply at inference.

    ``max_len`` truncates each text to that many words; by default there is no limit. Words are
    hashed into ``2 ** hash_bits`` features. ``regularization`` scales the L2 penalty relative to
    the loss summed over all examples, so shrinkage depends on a word's absolute count rather
    than its relative frequency.
    """

    max_len: int | None = None
    epochs: int = 3
    regularization: float = 1.0
    hash_bits: int = HASH_BITS

    def __post_init__(self):
        sizes = [
            self.epochs,
            self.hash_bits,
            1 if self.max_len is None else self.max_len,
        ]
        if min(sizes) < 1 or self.hash_bits > 24 or self.regularization < 0:
            raise ValueError(f"Out of range: {self}")


@dataclass(frozen=True)
class Classifier:
    """A fitted model. ``losses`` holds the regularized mean cross-entropy after each iteration."""

    model: PipelineModel
    settings: Settings
    losses: list[float]

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add the top-scoring label as ``predicted`` to a batch or streaming DataFrame."""
        predictions = self.predict_from_words(
            with_hashed_words(df, text, self.settings.hash_bits)
        )
        return predictions.select(*df.columns, "predicted")

    def predict_from_words(self, hashed_df: DataFrame) -> DataFrame:
        """Like ``predict``, but takes ``with_hashed_words`` output so that models can share it."""
        return self.model.transform(
            _truncate_words(hashed_df, self.settings.max_len)
        ).drop(_WORDS, _FEATURES)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples cached as hashed words, for reuse across model fits."""

    worded: DataFrame
    vocabulary: CountVectorizerModel
    labels: list[str]
    features: int
    examples: int
    hash_bits: int

    def fit(self, settings: Settings) -> Classifier:
        max_iter = settings.epochs * PASSES_PER_EPOCH
        return self._classifier(settings, [self._descend(settings, max_iter)])

    def fit_by_epoch(self, settings: Settings) -> list[Classifier]:
        """Return one classifier per epoch, each warm-started from the previous epoch's weights."""
        fits = [self._descend(settings, PASSES_PER_EPOCH)]
        while len(fits) < settings.epochs:
            fits.append(self._descend(settings, PASSES_PER_EPOCH, start=fits[-1][0]))
        return [
            self._classifier(settings, fits[: epoch + 1]) for epoch in range(len(fits))
        ]

    def _descend(
        self,
        settings: Settings,
        max_iter: int,
        start: LogisticRegressionModel | None = None,
    ) -> _Fit:
        if settings.hash_bits != self.hash_bits:
            raise ValueError(f"This training set was hashed to {self.hash_bits} bits")
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=max_iter,
            tol=0.0,
            regParam=settings.regularization / self.examples,
            # Standardization weakens the penalty on rare words, which causes overfitting.
            standardization=False,
            featuresCol=_FEATURES,
            labelCol=_CLASS,
            predictionCol=_CHOICE,
            rawPredictionCol="",
            probabilityCol="",
        )
        features_df = self.vocabulary.transform(
            _truncate_words(self.worded, settings.max_len)
        )
        if len(self.labels) * self.features > MAX_COLLECTED_WEIGHTS:
            return fit_sharded(
                estimator, features_df, (len(self.labels), self.features), start
            )
        if start is not None:
            # Warm start is only exposed on the JVM estimator.
            estimator._java_obj.setInitialModel(start._java_obj)
        model = estimator.fit(features_df)
        return model, model.summary.objectiveHistory[1:]

    def _classifier(self, settings: Settings, fits: list[_Fit]) -> Classifier:
        label_decoder = IndexToString(
            inputCol=_CHOICE, outputCol="predicted", labels=self.labels
        )
        losses = [loss for _, fit_losses in fits for loss in fit_losses]
        return Classifier(
            PipelineModel([self.vocabulary, fits[-1][0], label_decoder]),
            settings,
            losses,
        )


@contextmanager
def training_set(
    examples: DataFrame, hash_bits: int = HASH_BITS
) -> Iterator[TrainingSet]:
    """Fit a vocabulary on ``text``, index ``label``, and yield a cached ``TrainingSet``."""
    text_df = repartition_if_small(examples.select("text", "label"), ["text"])
    with cached(
        with_hashed_words(text_df, "text", hash_bits).drop("text")
    ) as hashed_df:
        vocabulary = CountVectorizer(
            inputCol=_WORDS,
            outputCol=_FEATURES,
            binary=True,
            vocabSize=2**hash_bits + 1,
        ).fit(hashed_df)
        # The Python property would copy the entire vocabulary from the JVM.
        num_features = len(vocabulary._java_obj.vocabulary())
        if not num_features:
            raise NoExamplesError("A classifier needs at least one example")
        label_counts = dict(
            hashed_df.groupBy("label").count().head(MAX_WEIGHTS // num_features + 1)
        )
        if len(label_counts) * num_features > MAX_WEIGHTS:
            raise ModelTooLargeError(
                f"{len(label_counts)} labels and {num_features} features need more than {MAX_WEIGHTS}"
                " weights; clean the labels or lower hash_bits"
            )
        labels = sorted(label_counts)
        indexed_df = StringIndexerModel.from_labels(labels, "label", _CLASS).transform(
            hashed_df
        )
        yield TrainingSet(
            indexed_df,
            vocabulary,
            labels,
            num_features,
            sum(label_counts.values()),
            hash_bits,
        )


def fit(examples: DataFrame, settings: Settings = Settings()) -> Classifier:
    """Train a classifier that predicts ``label`` from ``text``."""
    with training_set(examples, settings.hash_bits) as train_set:
        return train_set.fit(settings)


def with_hashed_words(
    df: DataFrame, text: str = "text", hash_bits: int = HASH_BITS
) -> DataFrame:
    """Add an array of hashed lowercase words, prefixed with a start token even for empty text."""
    tokenizer = RegexTokenizer(
        inputCol=_TEXT, outputCol=_WORDS, pattern=_WORD, gaps=False
    )
    tokenized_df = tokenizer.transform(
        df.withColumn(_TEXT, coalesce(text, lit("")))
    ).drop(_TEXT)
    hashes = transform(_WORDS, lambda word: pmod(F.hash(word), lit(2**hash_bits)))
    return tokenized_df.withColumn(
        _WORDS, array_prepend(hashes.cast("array<string>"), _START)
    )


def _truncate_words(df: DataFrame, max_len: int | None) -> DataFrame:
    return (
        df
        if max_len is None
        else df.withColumn(_WORDS, F.slice(_WORDS, 1, max_len + 1))
    )
