"""Logistic regression scorecard over categorical features, shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, signum

from riskloom.models.examples import to_weighted_examples
from riskloom.operators.reshape import sums

# Feature hashing keeps the model size fixed at any cardinality, and handles unseen categories.
_NUM_HASHED_FEATURES = 2**13

# Inverse variance of the prior on each coefficient. Regularization weakens with more training data.
_PRIOR_PRECISION = 8.0


def log2_bucket(value: Column) -> Column:
    """Bucket values on a log2 scale: 0, 1-2, 3-6, 7-14 and so on, mirrored for negative values."""
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("int")


class Scorecard:
    """Binary classifier that predicts a boolean ``label_col`` from low-cardinality features."""

    def __init__(
        self, training_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> None:
        self._bands = {
            f"_{name}_band": coalesce(col(name).cast("string"), lit(""))
            for name in feature_cols
        }
        weighted_df = to_weighted_examples(
            training_df.select(
                *feature_cols, col(label_col).cast("long").alias("label")
            )
        )
        label_counts_df = weighted_df.withColumn(
            "positives", col("count") * col("label")
        )
        total, positives = label_counts_df.select(*sums("count", "positives")).first()
        self._base_rate = (positives + 1) / (total + 2)
        self._model = None
        if 0 < positives < total:
            estimator = LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_PRECISION / total,
                standardization=False,
                maxIter=40,
                tol=1e-5,
            )
            self._model = estimator.fit(self._encoded(weighted_df))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``.

        Falls back to the smoothed base rate unless the training data contained both classes.
        """
        if self._model is None:
            return df.withColumn(output_col, lit(self._base_rate))
        scored_df = self._model.transform(self._encoded(df))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self._bands),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        return hasher.transform(df.withColumns(self._bands))
