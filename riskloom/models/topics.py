"""Detect recurring topics in risk titles that span the official themes, and measure their growth.

A topic is a phrase of any length that appears verbatim in many titles. Phrases are easy to
interpret and deterministic across runs. Short n-grams are counted first, then n-grams that overlap
within a title are merged, so the cost stays linear in title length.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.functions.text import words
from riskloom.history.movement import apply_register_updates
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import sums
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized

_MAX_NGRAM_WORDS = 5

# Stop words may appear inside a phrase, but not at its start or end.
_STOP_WORDS = (
    "a an and are as at be by for from has have in into is it of on or since that the then to "
    "was were with"
).split()

# A phrase must appear in this share of its rarest word's titles, to rule out chance co-occurrence.
_MIN_COHESION = 0.5

# A phrase is treated as a fragment if a longer phrase covers at least this share of its titles.
_FRAGMENT_SHARE = 0.8

# Exclude a topic as theme-specific if one theme accounts for at least this share of its risks.
_SINGLE_THEME_SHARE = 2 / 3

# Minimum change in a topic's share, in standard errors, to count as a trend.
_TREND_Z_THRESHOLD = 2.5


def emerging_risk_topics(
    tables: Tables,
    as_of: date,
    recent_days: int = 180,
    min_share: float = 0.003,
    min_risks: int = 5,
) -> DataFrame:
    """Find cross-theme topics in the updated risk register, with their growth among recent risks.

    A phrase is frequent if it appears in at least ``min_risks`` risks that make up ``min_share`` of
    either all risks or those identified in the last ``recent_days``. ``growth`` is its share of
    recent risks divided by its share of earlier risks. ``trend`` is Growing or Fading only if the
    change is statistically significant according to the two-proportion ``z_score``.
    """
    recent_start = as_of - timedelta(days=recent_days)
    identified_date = col("identified_date")
    titles_df = materialized(
        apply_register_updates(tables).risks.select(
            "risk_id",
            "risk_category",
            identified_date.between(recent_start, as_of).alias("is_recent"),
            (identified_date < lit(recent_start)).alias("is_earlier"),
            words("risk_title").alias("words"),
        )
    )
    total_risks, total_recent, total_earlier = titles_df.agg(*_risk_counts()).first()

    risk_count, recent_count, earlier_count, z_score = map(
        col, ("risks", "recent", "earlier", "z_score")
    )
    is_recently_frequent = recent_count >= max(min_risks, min_share * total_recent)
    is_frequent = (
        risk_count >= max(min_risks, min_share * total_risks)
    ) | is_recently_frequent
    ngram = explode(array_distinct(_extract_ngrams(col("words"))["topic"]))
    frequent_ngrams_df = materialized(
        _topic_counts(titles_df.withColumn("topic", ngram)).where(is_frequent)
    )
    topics_df = _topic_counts(
        _merge_overlapping_ngrams(
            titles_df,
            materialized(
                _drop_fragment_ngrams(_filter_cohesive_ngrams(frequent_ngrams_df))
            ),
        )
    )

    recent_share = try_divide(recent_count, lit(total_recent))
    earlier_share = try_divide(earlier_count, lit(total_earlier))
    pooled_count = (recent_count + earlier_count).cast("double")
    variance = try_divide(
        pooled_count * (total_recent + total_earlier - pooled_count),
        lit(float((total_recent + total_earlier) * total_recent * total_earlier)),
    )
    leading_share = col("leader.risks") / risk_count
    trend = when(z_score >= _TREND_Z_THRESHOLD, "Growing").when(
        z_score <= -_TREND_Z_THRESHOLD, "Fading"
    )
    return (
        topics_df.where(
            is_frequent & (col("themes") >= 2) & (leading_share < _SINGLE_THEME_SHARE)
        )
        .withColumn("z_score", try_divide(recent_share - earlier_share, sqrt(variance)))
        .select(
            "topic",
            risk_count.alias("risk_count"),
            col("themes").alias("theme_count"),
            col("leader.risk_category").alias("leading_theme"),
            leading_share.alias("leading_theme_share"),
            recent_count.alias("recent_risks"),
            earlier_count.alias("earlier_risks"),
            try_divide(recent_share, earlier_share).alias("growth"),
            z_score,
            trend.otherwise("Steady").alias("trend"),
        )
        .orderBy(desc("z_score"), "topic")
    )


def _extract_ngrams(title_words: Column) -> Column:
    """Extract the n-grams that neither start nor end with a stop word, with their positions."""

    def ngrams_starting_at(word: Column, position: Column) -> Column:
        def build_ngram(length: int) -> Column:
            last_word = get(title_words, position + length - 1)
            text = concat_ws(
                " ", *(get(title_words, position + offset) for offset in range(length))
            )
            ngram = struct(
                text.alias("topic"),
                position.alias("start"),
                (position + length).alias("end"),
            )
            return when(~word.isin(_STOP_WORDS) & ~last_word.isin(_STOP_WORDS), ngram)

        return array(*map(build_ngram, range(1, _MAX_NGRAM_WORDS + 1)))

    return array_compact(flatten(transform(title_words, ngrams_starting_at)))


def _risk_counts() -> list[Column]:
    return [
        count("*").alias("risks"),
        count_if("is_recent").alias("recent"),
        count_if("is_earlier").alias("earlier"),
    ]


def _topic_counts(risk_topics_df: DataFrame) -> DataFrame:
    """Count risks and themes per ``topic``. Expects one input row per risk and topic."""
    theme_risk_count = when(
        isnotnull("risk_category"), struct("risks", "risk_category")
    )
    return (
        risk_topics_df.groupBy("topic", "risk_category")
        .agg(*_risk_counts())
        .groupBy("topic")
        .agg(
            *sums("risks", "recent", "earlier"),
            count("risk_category").alias("themes"),
            F.max(theme_risk_count).alias("leader"),
        )
    )


def _filter_cohesive_ngrams(ngrams_df: DataFrame) -> DataFrame:
    """Keep multi-word n-grams that cover most overall or recent uses of one of their words."""
    unigrams_df = ngrams_df.select("topic", "risks", "recent").toDF(
        "word", "uses", "recent_uses"
    )
    is_recently_cohesive = col("recent") > greatest(
        _MIN_COHESION * col("recent_uses"), col("earlier")
    )
    cohesive_df = (
        ngrams_df.where(col("topic").contains(" "))
        .withColumn("word", explode(split("topic", " ")))
        .join(unigrams_df, "word")
        .where((col("risks") >= _MIN_COHESION * col("uses")) | is_recently_cohesive)
    )
    return ngrams_df.join(cohesive_df.select("topic"), "topic", "semi")


def _drop_fragment_ngrams(ngrams_df: DataFrame) -> DataFrame:
    """Drop n-grams that mostly occur as part of a longer n-gram."""
    sub_ngrams_df = (
        ngrams_df.withColumn(
            "part", explode(_extract_ngrams(split("topic", " "))["topic"])
        )
        .where(col("part") != col("topic"))
        .select("part", col("risks").alias("in_longer"))
    )
    is_fragment = col("in_longer") >= _FRAGMENT_SHARE * col("risks")
    return ngrams_df.join(
        sub_ngrams_df, (col("topic") == col("part")) & is_fragment, "anti"
    )


def _merge_overlapping_ngrams(titles_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Merge overlapping n-grams of similar frequency, returning one row per title and ``topic``."""
    occurrences_df = titles_df.select("risk_id", inline(_extract_ngrams(col("words"))))
    title_window = Window.partitionBy("risk_id").orderBy("start", "end")
    risk_count = col("risks")
    prev_risk_count = lag("risks").over(title_window)
    has_similar_count = least(
        risk_count, prev_risk_count
    ) >= _FRAGMENT_SHARE * greatest(risk_count, prev_risk_count)
    extends_span = (col("start") < lag("end").over(title_window)) & has_similar_count
    spans_df = (
        lookup_join(
            occurrences_df, ngrams_df.select("topic", "risks"), "topic", "inner"
        )
        .withColumn("breaks", ~extends_span)
        .withColumn("run", count_if("breaks").over(title_window))
        .groupBy("risk_id", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
    )
    topic = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    risk_topics_df = titles_df.join(spans_df, "risk_id").withColumn("topic", topic)
    return risk_topics_df.drop("words", "run", "start", "length").distinct()
