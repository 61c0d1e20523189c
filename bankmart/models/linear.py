"""Regularised linear models for data with nulls and high-cardinality categorical features.

Training is distributed with Spark ML and takes a bounded number of passes over the training data.
Categorical features are hashed to a fixed size, so no list of cities or campaigns is collected.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.models.features import (
    FeatureSpec,
    clip,
    compute_summary_stats,
    warn_if_max_iter_reached,
)

_NUM_HASH_FEATURES = 2**12
# L2 regularisation strength; its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 10.0
_MAX_PASSES = 100
_TOLERANCE = 1e-3


def predict_probabilities(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: FeatureSpec,
    label: Column,
    num_classes: int,
) -> DataFrame:
    """Fit a logistic regression and add class probabilities to ``scoring_df`` as ``chances``.

    The array is indexed by label, starting at 0. If there are fewer than two distinct training
    labels, every row gets the smoothed base rates.
    """
    train_set = _TrainingSet(train_df, features, label)
    label_stats = train_set.labels
    if not label_stats.varies:
        counts = (
            label_stats.count * (i == label_stats.low) for i in range(num_classes)
        )
        base_rates = [
            (count + 1) / (label_stats.count + num_classes) for count in counts
        ]
        return scoring_df.withColumn("chances", F.lit(base_rates))
    model = LogisticRegression(**train_set.solver_options).fit(train_set.encoded)
    warn_if_max_iter_reached(
        "logistic regression", model.summary.totalIterations, _MAX_PASSES
    )
    predictions = model.transform(train_set.encode(scoring_df))
    probabilities = (F.zeroifnull(F.get("_known", i)) for i in range(num_classes))
    return predictions.withColumn(
        "_known", vector_to_array(F.col("probability"))
    ).select(*scoring_df.columns, F.array(*probabilities).alias("chances"))


def predict_value(
    train_df: DataFrame, scoring_df: DataFrame, features: FeatureSpec, label: Column
) -> DataFrame:
    """Fit a ridge regression and add its prediction to ``scoring_df`` as ``estimate``.

    The estimate is clipped to the training label range, and is null only without training rows.
    """
    train_set = _TrainingSet(train_df, features, label)
    label_stats = train_set.labels
    if not label_stats.varies:
        return scoring_df.withColumn("estimate", F.lit(label_stats.mean).cast("double"))
    model = LinearRegression(solver="l-bfgs", **train_set.solver_options).fit(
        train_set.encoded
    )
    warn_if_max_iter_reached(
        "ridge regression", model.summary.totalIterations, _MAX_PASSES
    )
    estimate = clip(F.col("prediction"), label_stats.low, label_stats.high)
    return model.transform(train_set.encode(scoring_df)).select(
        *scoring_df.columns, estimate.alias("estimate")
    )


class _TrainingSet:
    """Training data and the statistics used to encode features for both training and scoring."""

    def __init__(self, train_df: DataFrame, features: FeatureSpec, label: Column):
        self.labels, *feature_stats = compute_summary_stats(
            train_df, [label, *features.numbers.values()]
        )
        self._training = train_df.withColumn("label", label.cast("double"))
        self._numbers = {
            f"_{name}": stats.standardize(value)
            for (name, value), stats in zip(features.numbers.items(), feature_stats)
        }
        self._texts = {
            f"_{name}": F.coalesce(name, F.lit("")) for name in features.categories
        }

    @property
    def encoded(self) -> DataFrame:
        """The training data with ``features`` and ``label`` columns."""
        return self.encode(self._training)

    @property
    def solver_options(self) -> dict[str, object]:
        """Estimator parameters shared by logistic and ridge regression."""
        return {
            "regParam": _PRIOR_STRENGTH / self.labels.count,
            "standardization": False,
            "maxIter": _MAX_PASSES,
            "tol": _TOLERANCE,
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, mean-imputing numeric nulls and treating null strings as a category."""
        return self._assemble(df.withColumns(self._numbers | self._texts))

    def _assemble(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES, inputCols=list(self._texts)
        )
        input_cols = [*self._numbers, hasher.getOutputCol()]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(hasher.transform(df))
