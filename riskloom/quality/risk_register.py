"""Data quality checks for the risk register: validation, quarantine and near-duplicate detection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    when,
)

from riskloom import policy
from riskloom.functions.scoring import null_as_false
from riskloom.functions.text import WORD_PATTERN, words
from riskloom.operators.joins import with_register_match
from riskloom.operators.reshape import union_by_name
from riskloom.operators.similarity import match_earlier_sets
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables


def with_validation_errors(tables: Tables, as_of: date) -> DataFrame:
    """Return the risks with a ``faults`` array of failed checks, which is empty for valid rows."""

    def both_in_range(bounds: tuple[int, int], col_a: str, col_b: str) -> Column:
        return null_as_false(col(col_a).between(*bounds) & col(col_b).between(*bounds))

    identified_date = col("identified_date")
    checks = {
        "unknown_application": ~col("known"),
        "bad_scale": ~both_in_range(
            policy.SCALE_RANGE, "inherent_likelihood", "inherent_impact"
        ),
        "bad_score": ~both_in_range(
            policy.SCORE_RANGE, "inherent_score", "residual_score"
        ),
        "residual_above_inherent": col("residual_score") > col("inherent_score"),
        "bad_status": ~null_as_false(col("risk_status").isin(*policy.RISK_STATUSES)),
        "bad_identified_date": ~null_as_false(identified_date <= lit(as_of)),
        "target_before_identified": col("target_treatment_date") < identified_date,
    }
    errors = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    risks = with_register_match(tables.risks, tables.applications, "application_id")
    return risks.select(*tables.risks.columns, errors.alias("faults"))


def validate_risks(tables: Tables, output_dir: str, as_of: date) -> DataFrame:
    """Write valid risks to ``valid_risks`` and the rest, with errors, to ``quarantined_risks``.

    Returns the validation result for each risk, read back from the two tables.
    """
    validated_df = with_validation_errors(tables, as_of)
    is_valid = size("faults") == 0
    outputs = {
        "valid_risks": validated_df.where(is_valid).drop("faults"),
        "quarantined_risks": validated_df.where(~is_valid),
    }
    written_dfs = TableSet(validated_df.sparkSession, output_dir).replace(outputs)
    results_df = union_by_name(written_dfs.values()).withColumn(
        "faults", coalesce("faults", array())
    )
    return results_df.select("risk_id", is_valid.alias("is_valid"), "faults")


def find_near_duplicate_risks(tables: Tables) -> DataFrame:
    """Find risks whose title shares 80% of its words with an earlier risk of the same application."""
    has_words = col("risk_title").rlike(WORD_PATTERN)
    candidates_df = tables.risks.where(isnotnull("application_id") & has_words)
    tokenized_df = candidates_df.select(
        "application_id", "risk_id", words("risk_title")
    )
    matches_df = match_earlier_sets(tokenized_df.toDF("group", "id", "tokens"))
    return matches_df.toDF("risk_id", "match_risk_id", "similarity")
