"""Suggest a risk's theme from its title, using a naive Bayes model stored as a DataFrame."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    max_by,
    struct,
    upper,
    when,
)

from riskloom.functions.scoring import null_as_false
from riskloom.functions.text import is_blank, words
from riskloom.operators.joins import lookup_join
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

# Store logarithms as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000
# Sentinel token appended to every title, so that each one joins to at least the most common theme.
_ANY_TITLE = ""


def suggest_risk_category(tables: Tables, cut_off: date) -> DataFrame:
    """Predict a theme from the title of each titled risk that is new, undated or uncategorised.

    The model is trained on all categorised risks identified before ``cut_off``, with no limit on
    the number of themes or the vocabulary size. Words are deduplicated within each title, so that
    pasted notes cannot outweigh the title itself.
    """
    # Uppercasing also normalizes spellings such as "Größe" and "GRÖSSE" to the same word.
    normalized_words = array_distinct(words(upper(lower("risk_title"))))
    word = explode(array_append(normalized_words, _ANY_TITLE)).alias("word")
    titled_df = tables.risks.where(~is_blank("risk_title"))
    is_training = null_as_false(col("identified_date") < lit(cut_off)) & ~is_blank(
        "risk_category"
    )
    training_df = titled_df.where(is_training).select(
        col("risk_category").alias("theme"), word
    )
    inference_df = titled_df.where(~is_training)
    suggestions_df = _predict_themes(
        inference_df.select("risk_id", word), _fit_word_weights(training_df)
    )
    return inference_df.select("risk_id", "risk_category").join(
        suggestions_df, "risk_id", "left"
    )


def _fit_word_weights(training_df: DataFrame) -> DataFrame:
    """Compute the log-odds weight of each observed ``word`` and ``theme`` pair, with its ``prior``.

    A word's frequency within a theme is smoothed by averaging it with its overall frequency.
    """
    counts_df = materialized(training_df.groupBy("theme", "word").count())
    is_sentinel = col("word") == _ANY_TITLE
    count = col("count")
    theme_totals_df = counts_df.groupBy("theme").agg(
        F.sum(when(is_sentinel, count)).alias("titles"),
        F.sum(count).alias("theme_uses"),
    )
    total_titles, total_tokens, top_theme = theme_totals_df.agg(
        F.sum("titles"), F.sum("theme_uses"), max_by("theme", struct("titles", "theme"))
    ).first()
    word_totals_df = counts_df.groupBy("word").agg(F.sum(count).alias("word_uses"))
    lift = (count / col("theme_uses")) / (col("word_uses") / lit(total_tokens))
    weight = when(is_sentinel, 0).otherwise(_to_fixed_point(log1p(lift)))
    return materialized(
        lookup_join(
            lookup_join(counts_df, theme_totals_df, "theme"), word_totals_df, "word"
        )
        .where(~is_sentinel | (col("theme") == lit(top_theme)))
        .withColumns({"weight": weight, "prior": col("titles") / lit(total_titles)})
        .select("word", "theme", "weight", "prior")
    )


def _predict_themes(title_words_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return the most likely theme for each risk, with its posterior probability.

    Themes that share no word with a title keep their prior odds, so they need no row in the join.
    """
    score, best_score = col("score"), col("best")
    matched_mass = F.sum(exp((score - best_score) / _FIXED_POINT_SCALE))
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0)) * exp(
        -F.max(best_score) / _FIXED_POINT_SCALE
    )
    return (
        lookup_join(title_words_df, weights_df, "word", "inner")
        .groupBy("risk_id", "theme", "prior")
        .agg((F.sum("weight") + _to_fixed_point(log("prior"))).alias("score"))
        .withColumn("best", F.max(score).over(Window.partitionBy("risk_id")))
        .groupBy("risk_id")
        .agg(
            F.min(when(score == best_score, col("theme"))).alias("suggested_category"),
            F.round(1 / (matched_mass + unmatched_mass), 6).alias("confidence"),
        )
    )


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _FIXED_POINT_SCALE).cast("long")
