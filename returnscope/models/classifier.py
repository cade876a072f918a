"""A fitted return classifier bundled with the feature encoder used to train it."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import predicted_class
from returnscope.models.ensembles import TreeEnsemble
from returnscope.operators.frames import create_local_df
from returnscope.operators.matrix import MatrixEncoder
from returnscope.schema import PREDICTION, PROBABILITY
from returnscope.sources import outputs

VECTOR = "_vector"
CLASS_PROBABILITIES = "_class_probabilities"


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib model that reads ``VECTOR`` and writes ``CLASS_PROBABILITIES``."""

    model: ProbabilisticClassificationModel

    @classmethod
    def load(cls, _spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path).stages[0])

    def save(self, _spark: SparkSession, path: str) -> None:
        """Save the model as a single-stage ``PipelineModel`` so that its class is recorded."""
        PipelineModel([self.model]).save(path)

    def importances(self) -> list[float] | None:
        """Return impurity-based feature importances, or ``None`` if the model is not tree-based."""
        scores = getattr(self.model, "featureImportances", None)
        return None if scores is None else scores.toArray().tolist()

    def with_probability(
        self, encoded_rows: DataFrame, encoder: MatrixEncoder
    ) -> DataFrame:
        """Add ``return_probability`` to encoded rows."""
        scored = self.model.transform(encoder.with_vector(encoded_rows, VECTOR))
        probability = vector_to_array(CLASS_PROBABILITIES)[1]
        return scored.withColumn(PROBABILITY, probability).drop(
            VECTOR, CLASS_PROBABILITIES
        )


_CLASSIFIER_TYPES = {cls.__name__: cls for cls in (MllibClassifier, TreeEnsemble)}


@dataclass(frozen=True)
class ReturnModel:
    """The encoder and classifier used for scoring, saved together so they stay in sync."""

    name: str
    encoder: MatrixEncoder
    classifier: MllibClassifier | TreeEnsemble

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at ``path``."""
        version_dir = outputs.resolve_latest_path(spark, path)
        metadata = outputs.read_json(spark, f"{version_dir}/about")
        return cls(
            metadata["name"],
            MatrixEncoder.load(spark, f"{version_dir}/encoder"),
            _CLASSIFIER_TYPES[metadata["kind"]].load(
                spark, f"{version_dir}/classifier"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and encoder (categories, scaling, column order) as a new version."""
        metadata = {"name": self.name, "kind": type(self.classifier).__name__}
        with outputs.new_version(spark, path) as version_dir:
            outputs.write_json(spark, metadata, f"{version_dir}/about")
            self.encoder.save(spark, f"{version_dir}/encoder")
            self.classifier.save(spark, f"{version_dir}/classifier")

    def score(self, features: DataFrame) -> DataFrame:
        """Encode rows containing the model's feature columns and pass them to ``predict``."""
        return self.predict(self.encoder.transform(features))

    def predict(self, encoded_rows: DataFrame) -> DataFrame:
        """Add ``return_probability`` and ``prediction`` to already encoded rows."""
        scored = self.classifier.with_probability(encoded_rows, self.encoder)
        return scored.withColumn(PREDICTION, predicted_class(F.col(PROBABILITY)))

    def importances(self, spark: SparkSession) -> DataFrame | None:
        """Return impurity-based feature importances in descending order.

        Return ``None`` if the model is not tree-based.
        """
        names = self.encoder.column_names
        scores = self.classifier.importances()
        if scores is None:
            return None
        indices = sorted(range(len(names)), key=lambda idx: -scores[idx])
        rows = [
            (idx, names[idx], scores[idx], rank) for rank, idx in enumerate(indices, 1)
        ]
        return create_local_df(
            spark, rows, "slot int, feature string, importance double, place int"
        )
