"""Extract identifier mentions and their preceding words using only built-in Spark functions.

All processing is row-local, so the many numeric candidates in a corpus require no shuffle.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    col,
    concat,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from riskloom.llm.documents import bind_once, row_key, sanitize_text, split_words
from riskloom.llm.identifier_rules import (
    CANDIDATE,
    SEED_RULES,
    PREFILTER_PATTERN,
    IdentifierRule,
)


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed match and per candidate match that does not overlap a seed.

    Each mention has ``row``, ``start``, ``end``, ``kind`` and ``value`` columns, plus two cues: the
    preceding ``word`` and the preceding ``pair`` of words. Cues are null if the word contains no
    letter, or if there are too few words since the previous match of the same kind.
    """
    text = col("text")
    spans = concat(*(_find_rule_spans(rule, text) for rule in (*SEED_RULES, CANDIDATE)))
    prev_words = col("before")
    word = when(get(prev_words, 0).rlike(r"\p{L}"), get(prev_words, 0))
    return (
        docs.where(text.rlike(PREFILTER_PATTERN))
        .select(row_key().alias("row"), sanitize_text())
        .select("row", inline(_drop_seed_overlaps(spans)))
        .withColumn("before", F.slice(reverse(split_words(col("gap"))), 1, 2))
        .withColumns({"word": word, "pair": concat(get(prev_words, 1), lit(" "), word)})
        .drop("gap", "before")
    )


def _find_rule_spans(rule: IdentifierRule, text: Column) -> Column:
    """Return the matches a rule accepts, each with the ``gap`` text since the previous match.

    Splitting the text on the pattern yields the gaps, so a cumulative sum of gap and match lengths
    gives the offset of each match.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match["value"])
        fields = start.alias("start"), end.alias("end"), lit(rule.kind).alias("kind")
        return struct(*fields, *(match[name].alias(name) for name in ("value", "gap")))

    def add_offsets(matches: Column) -> Column:
        lengths = transform(matches, lambda m: length(m["gap"]) + length(m["value"]))
        return zip_with(matches, _prefix_scan(lengths, add), build_span)

    def add_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, rule.pattern)).otherwise(values)
        return F.slice(
            arrays_zip(values.alias("value"), gaps.alias("gap")), 1, size(values)
        )

    matches = bind_once(regexp_extract_all(text, lit(rule.pattern), 0), add_gaps)
    return F.filter(
        bind_once(matches, add_offsets), lambda span: rule.accepts(span["value"])
    )


def _drop_seed_overlaps(spans: Column) -> Column:
    """Drop candidate spans that overlap a seed.

    A candidate is kept if every seed that starts before its end also ends at or before its start.
    """

    def is_seed(span: Column) -> Column:
        return span["kind"] != CANDIDATE.kind

    def add_sort_key(span: Column) -> Column:
        sort_key = when(is_seed(span), span["start"]).otherwise(span["end"] - 0.5)
        return struct(sort_key.alias("turn"), span.alias("span"))

    def drop_overlaps(sorted_spans: Column) -> Column:
        seed_ends = transform(
            sorted_spans, lambda s: when(is_seed(s), s["end"]).otherwise(0)
        )
        return bind_once(
            _prefix_scan(seed_ends, greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: is_seed(s) | (max_ends[i] <= s["start"])
            ),
        )

    return bind_once(sort_array(transform(spans, add_sort_key))["span"], drop_overlaps)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return bind_once(numbers, scan)
