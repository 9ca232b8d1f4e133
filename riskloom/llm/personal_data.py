"""Detect and redact personal data (PII) by bootstrapping, using only built-in Spark functions.

Identifiers in known formats are the seeds. The one or two words before a seed form a lexical
pattern, called a cue. Cues and the values that follow them form a graph, which is scored
iteratively as in Snowball (Agichtein and Gravano, 2000). A cue is trusted if known identifiers
follow most of its occurrences in the corpus. Other values that follow it become new identifiers,
which in turn support further cues. Confidence decays with each step from the seeds, which prevents
semantic drift.

A discovered value is scored across all its mentions. A date or round number that follows a trusted
cue once but appears in many other contexts therefore supports no cue and is not flagged elsewhere.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    element_at,
    encode,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.documents import (
    BROADCAST_ROWS,
    bind_once,
    row_key,
    bloom_prefilter,
    temp_column_name,
    sanitize_text,
    split_words,
)
from riskloom.llm.findings import join_findings
from riskloom.llm.identifier_rules import CANDIDATE
from riskloom.llm.mentions import extract_mentions
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for cue bootstrapping.

    A cue is trusted once it reaches ``threshold`` confidence and ``support`` distinct known values.
    ``passes`` is the maximum number of iterations; with 0, only seeds are detected. Phrases and
    values are prefiltered with Bloom filters of ``broadcast_rows`` cells before any shuffle.
    """

    passes: int = 3
    threshold: float = 0.5
    support: int = 3
    broadcast_rows: int = BROADCAST_ROWS


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``confidence``).

    Offsets are in code points, and ``end`` is exclusive. Seeds have confidence 1 and may overlap
    seeds of other kinds. A candidate of any length is labeled ``identifier`` where it follows a
    trusted cue. All mentions of a value are labeled if most follow a trusted cue or any is a seed.

    Null or empty text has no spans, and long text is not truncated. Spans are sorted by start, end
    and kind. Every row is returned, even if its ID is null or duplicated; a repeated value counts
    only once toward a cue's support. Other columns are ignored, and empty input produces empty
    output.
    """
    span = struct("start", "end", "kind", "confidence")
    spans_by_row = (
        _find_spans(docs, settings)
        .groupBy("row")
        .agg(collect_list(span).alias("spans"))
    )
    return lookup_join(docs.select(row_key().alias("row")), spans_by_row, "row").select(
        "row.doc_id", coalesce(sort_array("spans"), array()).alias("spans")
    )


def redact(docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder such as ``<EMAIL>``.

    All rows and columns are preserved. A span nested inside another gets no placeholder of its own.
    Text without spans, including null, is unchanged.
    """
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_col = temp_column_name()
    findings = materialized(
        _find_spans(docs, settings)
        .withColumn("resume", coalesce(F.max("end").over(preceding_window), lit(0)))
        .where(col("end") > col("resume"))
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("resume", "start", "end", "kind"))).alias(
                spans_col
            )
        )
    )
    redacted_text = when(isnull(spans_col), col("text")).otherwise(
        _replace_spans(sanitize_text(), col(spans_col))
    )
    docs_with_spans = join_findings(
        docs, row_key(), findings, "left", entries=size(spans_col)
    )
    return docs_with_spans.withColumn("text", redacted_text).drop(spans_col)


def learn_trusted_cues(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each learned ``cue`` with its ``confidence`` and 1-based ``step``, for review."""
    cues, _ = _bootstrap(docs, settings)
    return cues


def _find_spans(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    _, graph = _bootstrap(docs, settings)
    mean_trust = F.sum("trust") / count("*")
    score = when(bool_or("seeded"), 1.0).when(
        2 * count("trust") > count("*"), mean_trust
    )
    value_scores = graph.groupBy("value").agg(F.round(score, 9).alias("score"))
    return (
        lookup_join(graph, value_scores, "value")
        .select(
            "row",
            "start",
            "end",
            "kind",
            greatest("trust", "score").alias("confidence"),
        )
        .where(isnotnull("confidence"))
        .distinct()
    )


def _bootstrap(
    docs: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Run the bootstrapping passes and return the trusted cues and the final mention graph."""
    mentions = materialized(extract_mentions(docs))
    bloom_cells = max(1, settings.broadcast_rows)
    empty_cues = mentions.select(col("word").alias("cue")).limit(0)
    trusted_cues = empty_cues.withColumns({"confidence": lit(0.0), "step": lit(0)})
    cue_counts = empty_cues.withColumn("occurrences", lit(0).cast("long"))
    graph = _build_mention_graph(mentions, trusted_cues, bloom_cells)

    precision = least(col("vouched") / col("occurrences"), lit(1.0))
    confidence = F.round(precision * col("support") / (col("support") + 1), 9)
    for step in range(1, settings.passes + 1):
        supported_cues = materialized(
            _score_candidate_cues(graph).where(col("support") >= settings.support)
        )
        uncounted_cues = materialized(
            supported_cues.select("cue").join(cue_counts, "cue", "anti")
        )
        if not uncounted_cues.isEmpty():
            cue_counts = cue_counts.unionByName(
                materialized(_count_cue_occurrences(docs, uncounted_cues, bloom_cells))
            )
        new_cues = materialized(
            supported_cues.join(cue_counts, "cue")
            .select("cue", confidence.alias("confidence"), lit(step).alias("step"))
            .where(col("confidence") >= settings.threshold)
        )
        if new_cues.isEmpty():
            break
        trusted_cues = trusted_cues.unionByName(new_cues)
        graph = _build_mention_graph(mentions, trusted_cues, bloom_cells)
    return trusted_cues, graph


def _build_mention_graph(
    mentions: DataFrame, trusted_cues: DataFrame, bloom_cells: int
) -> DataFrame:
    """Return all mentions of values that are ``seeded`` or follow a trusted cue at least once.

    A mention's ``trust`` is the greater of ``word_trust`` and ``pair_trust``, or null if both are.
    """
    hash_column = {"hash": xxhash64("cue")}
    value_cues = mentions.select("value", explode(array("word", "pair")).alias("cue"))
    value_cues = bloom_prefilter(
        value_cues.withColumns(hash_column),
        trusted_cues.withColumns(hash_column),
        "hash",
        bloom_cells,
    )
    seeds = mentions.where(col("kind") != CANDIDATE.kind)
    known_values = materialized(
        seeds.select("value", lit(True).alias("seeded"))
        .union(
            lookup_join(value_cues, trusted_cues, "cue", "semi").select(
                "value", lit(False)
            )
        )
        .groupBy("value", xxhash64("value").alias("hash"))
        .agg(bool_or("seeded").alias("seeded"))
    )

    graph = bloom_prefilter(
        mentions.withColumn("hash", xxhash64("value")),
        known_values,
        "hash",
        bloom_cells,
    )
    graph = lookup_join(graph.drop("hash"), known_values.drop("hash"), "value", "inner")
    for cue_col in ("word", "pair"):
        graph = lookup_join(
            graph,
            trusted_cues.select("cue", "confidence").toDF(cue_col, f"{cue_col}_trust"),
            cue_col,
        )
    return materialized(graph.withColumn("trust", greatest("word_trust", "pair_trust")))


def _score_candidate_cues(graph: DataFrame) -> DataFrame:
    """Return each untrusted ``cue`` with its weighted mentions (``vouched``) and ``support``.

    Support is the number of distinct contributing values. A mention of a seed has weight 1. Any
    other value is weighted by the mean trust of its mentions after other words, so a cue is never
    reinforced by values that it discovered itself.
    """
    aggregates = {
        "mentions": count("*"),
        "cued": count("trust"),
        "trust": F.sum("trust"),
    }
    untrusted_cues = (
        when(isnull(f"{cue_col}_trust"), col(cue_col)) for cue_col in ("word", "pair")
    )
    edges = (
        graph.withColumn("cue", explode(array_compact(array(*untrusted_cues))))
        .groupBy("cue", "value", "seeded")
        .agg(
            *(zeroifnull(agg_expr).alias(name) for name, agg_expr in aggregates.items())
        )
    )
    totals = graph.groupBy("value").agg(
        *(aggregates[name].alias(f"all_{name}") for name in aggregates)
    )

    def total_excluding_cue(metric: str) -> Column:
        return col(f"all_{metric}") - col(metric)

    weight = when(col("seeded"), 1.0).when(
        total_excluding_cue("cued") > 0,
        total_excluding_cue("trust") / total_excluding_cue("mentions"),
    )
    return (
        lookup_join(edges, totals, "value")
        .groupBy("cue")
        .agg(
            F.sum(col("mentions") * weight).alias("vouched"),
            count(weight).alias("support"),
        )
    )


def _count_cue_occurrences(
    docs: DataFrame, cues: DataFrame, bloom_cells: int
) -> DataFrame:
    """Count each cue's occurrences in the corpus, hashing words to avoid building n-grams."""
    word = col("word")
    prev_word = get("words", col("place") - 1)
    ngram_hashes = array(
        xxhash64(word), when(col("place") > 0, xxhash64(prev_word, word))
    )
    corpus_ngrams = (
        docs.select(split_words(col("text")).alias("words"))
        .select("words", posexplode_outer("words").alias("place", "word"))
        .select(explode(ngram_hashes).alias("phrase"))
    )
    hashed_cues = cues.withColumn("phrase", xxhash64(split("cue", " ")))
    counts = (
        bloom_prefilter(corpus_ngrams, hashed_cues, "phrase", bloom_cells)
        .groupBy("phrase")
        .count()
    )
    return hashed_cues.join(counts, "phrase").select(
        "cue", col("count").alias("occurrences")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind.

    UTF-32 allows constant-time indexing, so replacing many spans in a long text takes linear time.
    """

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = substring(
                utf32_bytes, start * 4 + 1, greatest(end - start, lit(0)) * 4
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column) -> Column:
            prefix = decode_slice(span["resume"], span["start"])
            return concat(prefix, lit("<"), upper(span["kind"]), lit(">"))

        suffix = decode_slice(
            element_at(spans, -1)["end"], shiftright(length(utf32_bytes), 2)
        )
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    return bind_once(encode(text, "UTF-32"), build_redacted_text)
