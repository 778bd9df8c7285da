"""Persisted logistic regression. Numeric features are used as is and strings are categorical."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import union_all
from tillstar.sources.scratch import materialize_with_metrics, scratch_scope

# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
_NUM_HASHED_FEATURES = 2**14
# L2 (ridge) penalty, in units of training examples. It only matters for rare categories.
_PENALTY = 2.0


def train(
    examples: DataFrame, features: Sequence[str], label_column: str, path: str
) -> None:
    """Fit a model for the boolean ``label_column`` and save it to a new directory."""
    spark = examples.sparkSession
    label = F.col(label_column).cast("double").alias("label")
    weighted = examples.groupBy(*features, label).agg(F.count("*").alias("weight"))
    # Add one featureless example per class so the fit is defined even for single-class data.
    pseudo_examples = spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    with scratch_scope():
        training_data, metrics = materialize_with_metrics(
            union_all([weighted, pseudo_examples]), weight=F.sum("weight")
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=_PENALTY / metrics["weight"],
            standardization=False,
            tol=1e-4,
        )
        estimator.fit(_hash_features(training_data, features)).save(path)


def score(
    df: DataFrame, features: Sequence[str], path: str, output_column: str
) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_column``."""
    scored = LogisticRegressionModel.load(path).transform(_hash_features(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(df)
