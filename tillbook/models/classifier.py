"""Logistic regression classifier that is saved after training so later sessions can score new rows."""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import union_by_name
from tillbook.runtime import materialize
from tillbook.sources.files import Location

_NUM_HASHED_FEATURES = 2**12
_L2_PENALTY = 1e-3
_TOLERANCE = 1e-3


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col``. Feature hashing handles nulls and unseen categories.

    Duplicate examples are aggregated into one weighted row, so with low-cardinality features the solver iterates
    over a table that barely grows with the input. One example with null features is added per class. This has a
    negligible effect on real data, and yields a usable model even if the input is empty or has only one class.
    """
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labelled = union_by_name(
        [
            examples.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            ),
            priors,
        ]
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=_L2_PENALTY, tol=_TOLERANCE
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(labelled.groupBy(*feature_cols, "label").count())
    )


def load_or_train(
    location: Location, train_fn: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model at ``location``, or train and save one if none exists."""
    if location.exists():
        return PipelineModel.load(location.path)
    model = train_fn()
    model.save(location.path)
    return model


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive class probability as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
