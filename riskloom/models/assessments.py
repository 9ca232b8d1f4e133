"""Estimate the residual score of new risks from past assessments of similar risks."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, when

from riskloom import policy
from riskloom.functions.scoring import null_as_false
from riskloom.models.examples import to_weighted_examples
from riskloom.sources.tables import Tables

# Feature hashing keeps the model size fixed regardless of the cardinality of the risk register.
_NUM_SCORE_FEATURES = 2**9


def expected_residual_score(
    tables: Tables, cut_off: date, margin: int = 4
) -> DataFrame:
    """Predict the residual score of each risk identified on or after ``cut_off``.

    The model is trained on earlier risks. Controls reduce the inherent score proportionally, so the
    regression is fitted in log space. A risk is flagged as ``understated`` if its residual score is
    at least ``margin`` points below the prediction.
    """
    min_score, max_score = policy.SCORE_RANGE
    residual = col("residual_score")
    inherent = col("inherent_score")
    derived_inherent = col("inherent_likelihood").cast("long") * col("inherent_impact")
    imputed_inherent = coalesce(
        *(
            when(score.between(min_score, max_score), score)
            for score in (inherent, derived_inherent)
        ),
        lit((min_score + max_score) / 2),
    )
    hasher = FeatureHasher(
        inputCols=["log_inherent", "risk_status", "risk_category"],
        outputCol="features",
        numFeatures=_NUM_SCORE_FEATURES,
    )
    risks_df = tables.risks.withColumn("log_inherent", log(imputed_inherent))
    is_before_cut_off = col("identified_date") < lit(cut_off)
    log_ratio = (log(residual) - col("log_inherent")).alias("label")
    assessed_df = risks_df.where(
        is_before_cut_off & residual.between(min_score, max_score)
    )
    training_df = to_weighted_examples(
        assessed_df.select(*hasher.getInputCols(), log_ratio)
    )
    min_label, max_label = training_df.select(F.min("label"), F.max("label")).first()
    scored_df = risks_df.where(~is_before_cut_off)
    if min_label == max_label:
        scored_df = scored_df.withColumn("prediction", lit(min_label or 0.0))
    else:
        estimator = LinearRegression(
            weightCol="count", regParam=1e-3, standardization=False
        )
        scored_df = (
            Pipeline(stages=[hasher, estimator]).fit(training_df).transform(scored_df)
        )
    raw_score = exp(col("log_inherent") + col("prediction"))
    clamped_score = least(greatest(raw_score, lit(min_score)), lit(max_score))
    return scored_df.withColumn("expected_score", clamped_score).select(
        "risk_id",
        residual,
        "expected_score",
        null_as_false(col("expected_score") - residual >= margin).alias("understated"),
    )
