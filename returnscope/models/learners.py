"""Candidate classifiers for model comparison and their default hyperparameters."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression, ProbabilisticClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.models.classifier import (
    CLASS_PROBABILITIES,
    VECTOR,
    MllibClassifier,
    ReturnModel,
)
from returnscope.models.ensembles import Fit, fit_ensembles
from returnscope.models.families import BoostingSettings, ForestSettings, TreeSettings
from returnscope.operators.matrix import Matrix
from returnscope.operators.neighbours import predict_knn
from returnscope.operators.skew import SALT, join_lookup, with_salt
from returnscope.schema import LABEL
from returnscope.sources.scratch import checkpoint

# Maps this library's setting names to MLlib params. Native MLlib names are also accepted.
_PARAMETERS = {
    "trees": "numTrees",
    "rounds": "maxIter",
    "learning_rate": "stepSize",
    "max_depth": "maxDepth",
    "min_leaf": "minInstancesPerNode",
    "subsample": "subsamplingRate",
    "features_per_split": "featureSubsetStrategy",
    "feature_share": "featureSubsetStrategy",
    "bins": "maxBins",
}
# Declaring both classes in the label metadata saves MLlib a scan and handles single-class data.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Partitions stay at the minimum size until there are this many, then grow to the maximum size.
_SMALL_TASKS = 64
_MIN_TASK_ROWS = 30_000
_MAX_TASK_ROWS = 1_000_000
# Linear models do little work per row in each iteration, so they need larger partitions.
_LINEAR_TASK_ROWS = 400_000


def repartition_for_fitting(matrix: Matrix) -> Matrix:
    """Checkpoint the matrix in evenly sized partitions with a deterministic row order.

    Training runs hundreds of passes, each slowed by too many small tasks or one oversized task.
    The partition count depends only on the row count, so models are independent of cluster size.
    """
    num_rows = matrix.rows.count()
    num_partitions = math.ceil(
        max(1, min(_SMALL_TASKS, num_rows / _MIN_TASK_ROWS), num_rows / _MAX_TASK_ROWS)
    )
    repartitioned_df = (
        with_salt(matrix.rows, ["id"], num_rows)
        .repartition(num_partitions, "id", SALT)
        .drop(SALT)
    )
    return Matrix(
        checkpoint(repartitioned_df.sortWithinPartitions("id")), matrix.encoder
    )


@dataclass(frozen=True)
class TreeLearner:
    """A boosting or forest learner whose folds and tuning candidates can be trained together."""

    name: str
    settings: TreeSettings

    def with_settings(self, **overrides: Any) -> Self:
        """Return a copy of this learner with the given settings overridden."""
        if unknown := overrides.keys() - vars(self.settings).keys():
            raise ValueError(f"{self.name} has no setting {min(unknown)!r}")
        return replace(self, settings=replace(self.settings, **overrides))

    def fit(self, matrix: Matrix) -> ReturnModel:
        """Fit on all rows of ``matrix``."""
        (ensemble,) = fit_ensembles(matrix, [Fit(self.settings)])
        return ReturnModel(self.name, matrix.encoder, ensemble)


@dataclass(frozen=True)
class MllibLearner:
    """A named wrapper around a probabilistic MLlib classifier and its hyperparameters."""

    name: str
    estimator: type[ProbabilisticClassifier]
    settings: Mapping[str, Any] = field(default_factory=dict)

    def with_settings(self, **overrides: Any) -> Self:
        """Return a copy of this learner with the given settings added or overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def fit(self, matrix: Matrix) -> ReturnModel:
        """Fit on all rows of ``matrix``."""
        label = F.col(LABEL).alias(LABEL, metadata=_TWO_CLASSES)
        train_df = matrix.encoder.with_vector(matrix.rows, VECTOR).select(VECTOR, label)
        classifier = MllibClassifier(self._configured(matrix).fit(train_df))
        return ReturnModel(self.name, matrix.encoder, classifier)

    def _configured(self, matrix: Matrix) -> ProbabilisticClassifier:
        estimator = self.estimator(featuresCol=VECTOR, labelCol=LABEL, predictionCol="")
        estimator.setProbabilityCol(CLASS_PROBABILITIES).setRawPredictionCol("")
        for setting, value in self.settings.items():
            param_name = _PARAMETERS.get(setting, setting)
            if not estimator.hasParam(param_name):
                raise ValueError(f"{self.name} has no setting {setting!r}")
            param_value = str(value) if param_name == "featureSubsetStrategy" else value
            estimator.set(estimator.getParam(param_name), param_value)
        return estimator


@dataclass(frozen=True)
class LogisticLearner(MllibLearner):
    """L2-regularised logistic regression that minimises ``0.5 * ||w||^2 + cost * sum(loss)``."""

    cost: float = 1.0

    def fit(self, matrix: Matrix) -> ReturnModel:
        """Fit on all rows of ``matrix``."""
        num_partitions = max(1, math.ceil(matrix.rows.count() / _LINEAR_TASK_ROWS))
        return super().fit(replace(matrix, rows=matrix.rows.coalesce(num_partitions)))

    def _configured(self, matrix: Matrix) -> ProbabilisticClassifier:
        # MLlib averages the loss, so regParam must scale inversely with the row count.
        reg_param = 1 / (self.cost * max(1, matrix.rows.count()))
        return (
            super()._configured(matrix).setRegParam(reg_param).setStandardization(False)
        )


@dataclass(frozen=True)
class NeighbourLearner:
    """A k-nearest neighbours learner that predicts the mean label of the closest training rows."""

    name: str
    neighbours: int = 5

    def fit(self, matrix: Matrix) -> "NeighbourModel":
        """Store ``matrix`` as the reference set for neighbour search."""
        return NeighbourModel(matrix, self.neighbours)


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-nearest neighbours model holding the training rows to search."""

    history: Matrix
    neighbours: int

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``return_probability`` and ``prediction`` columns."""
        predictions_df = predict_knn(
            self.history, encoded_df.distinct(), self.neighbours
        )
        return join_lookup(
            encoded_df, checkpoint(predictions_df.drop("farthest_distance")), "id"
        )


# A learner that supports hyperparameter tuning and model persistence.
Learner = TreeLearner | MllibLearner

LOGISTIC_REGRESSION = LogisticLearner(
    "logistic_regression", LogisticRegression, {"maxIter": 500, "tol": 1e-10}
)
RANDOM_FOREST = TreeLearner("random_forest", ForestSettings())
EXTRA_TREES = TreeLearner("extra_trees", ForestSettings(bootstrap=False))
GRADIENT_BOOSTING = TreeLearner("gradient_boosting", BoostingSettings())
BOOSTED_DEEP = TreeLearner(
    "boosted_deep", BoostingSettings(max_depth=6, learning_rate=0.3)
)
BOOSTED_HISTOGRAM = TreeLearner(
    "boosted_histogram", BoostingSettings(max_depth=5, min_leaf=20, bins=255)
)
KNN = NeighbourLearner("knn")

TREE_LEARNERS = (
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    EXTRA_TREES,
    BOOSTED_DEEP,
    BOOSTED_HISTOGRAM,
)
ALL_LEARNERS = (LOGISTIC_REGRESSION, *TREE_LEARNERS, KNN)


def get_learner(name: str) -> Learner:
    """Look up an untuned learner by name among those that support tuning and persistence."""
    learners_by_name = {
        learner.name: learner
        for learner in ALL_LEARNERS
        if isinstance(learner, Learner)
    }
    if name not in learners_by_name:
        raise ValueError(
            f"Unknown learner {name!r}; choose from {', '.join(learners_by_name)}"
        )
    return learners_by_name[name]
