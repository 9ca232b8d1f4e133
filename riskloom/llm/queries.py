"""Queries that run each corpus operator over its full input table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode,
    sha1,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from riskloom.llm.decontamination import build_contamination_report
from riskloom.llm.documents import read_table
from riskloom.llm.identifier_rules import (
    CANDIDATE,
    CONTACT_RULES,
    SEED_RULES,
    IdentifierRule,
)
from riskloom.llm.lexical_search import rank_documents
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.minhash import MinHashConfig, find_near_duplicate_groups
from riskloom.llm.packing import pack_sequences, explode_pieces
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.quality import score_quality
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.token_counts import count_section_tokens, prose_sections
from riskloom.llm.token_store import write_token_store
from riskloom.llm.tokens import Vocabulary
from riskloom.llm.top_k import top_inner_products
from riskloom.llm.vectors import quantize
from riskloom.llm.warc import resolve_revisits, write_warc
from riskloom.llm.whitening import WhiteningModel, fit_whitening
from riskloom.sources.workspace import materialized, new_shared_path

_NUM_COMPONENTS = 4


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(pack_sequences(docs, Vocabulary.load(tokenizer))).drop("ids")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write a token store, then read back each document's offset and checksum via its index."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = output_dir or new_shared_path(spark, "token-store")
    stored_tokens = write_token_store(
        docs, store_dir, Vocabulary.load(tokenizer)
    ).fetch(docs)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC bundles, then read back each payload's size and digest."""
    pages = read_table(spark, data_dir, "pages")
    records = write_warc(pages, output_dir or new_shared_path(spark, "warc")).records()
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    record_stats = materialized(
        records.withColumns(payload_columns).drop("payload", "url")
    )
    resolved = resolve_revisits(record_stats, *payload_columns)
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone span counts, and all its PII spans."""
    pii_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_spans.select(
        "doc_id",
        *(
            size(_filter_spans_by_rule(rule)).cast("long").alias(f"n_{rule.kind}")
            for rule in CONTACT_RULES
        ),
        sha2(_format_spans(CONTACT_RULES), 256).alias("base_sha256"),
        _format_spans([*SEED_RULES, CANDIDATE]).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of each vector with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item overlaps most."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def section_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens by section: its first sentence and its paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return count_section_tokens(
        docs, Vocabulary.load(tokenizer), find_sections=prose_sections
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, with its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "shared_lines", "furniture_lines"
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the first four whitened components, with fit diagnostics."""
    x = col("x")
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("x")
    )
    model = fit_whitening(vectors, x)
    explained = lit(model.explained[:_NUM_COMPONENTS].tolist()).cast("array<double>")
    projected = vectors.select(
        "vec_id",
        _scaled_squared_distance(x, model).alias("deviation"),
        model.whitened(x, _NUM_COMPONENTS).alias("all"),
    )
    return projected.select("*", posexplode("all").alias("place", "whitened")).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[col("place")].alias("explained"),
        lit(model.identity_error(_NUM_COMPONENTS)).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical relevance for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def _scaled_squared_distance(vector: Column, model: WhiteningModel) -> Column:
    """Return the squared distance from the mean times the squared count; null on int64 overflow."""

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = try_subtract(
            try_multiply(zeroifnull(value), lit(model.count)), total
        )
        return try_multiply(deviation, deviation)

    sums = lit([total if abs(total) < 2**63 else None for total in model.sums]).cast(
        "array<long>"
    )
    return aggregate(
        zip_with(vector, sums, squared_deviation), lit(0).cast("long"), try_add
    )


def _filter_spans_by_rule(rule: IdentifierRule) -> Column:
    return F.filter("spans", lambda span: span["kind"] == rule.kind)


def _format_spans(rules: Sequence[IdentifierRule]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in rule order and then by start."""
    spans = concat(*map(_filter_spans_by_rule, rules))
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
