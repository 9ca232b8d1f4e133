"""Detect benchmark items in training documents using only built-in Spark functions.

The Jaccard similarity of a short item and a long document is near zero, so standard MinHash
signatures would not collide. Instead, only the items are sketched, using their smallest shingle
hashes, and every document shingle is looked up in the sketches. The fraction of a sketch found in
a document estimates the item's containment, regardless of document length.

Items are bucketed by size in powers of two. A bucket's upper bound limits how many shingles of a
contained item can be missing, and its sketches are a few hashes longer than that limit, so there
are no false negatives. Each candidate is then verified against the text of all its shingles.
Items shorter than a shingle get one extra bucket per length, with shingles of that length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log2,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.documents import (
    BROADCAST_ROWS,
    UNSPACED_LETTERS,
    row_key,
    bloom_prefilter,
    split_words,
)
from riskloom.llm.findings import get_row_address, join_findings
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_EXTRA_SKETCH_HASHES = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for shingle-based containment matching.

    A document contains an item if it has at least the fraction ``threshold`` of the item's distinct
    shingles. A shingle is ``shingle_words`` consecutive lowercase alphanumeric tokens. Scripts
    without spaces are tokenised by character. An item written mostly in an alphabet without spaces,
    such as Thai, uses shingles of ``shingle_letters`` characters. An item shorter than a shingle
    must match in full.

    Benchmark hashes are broadcast if there are at most ``broadcast_rows``. Otherwise they are
    shuffle-joined with the document shingles that pass a Bloom filter of those hashes.
    """

    shingle_words: int = 5
    shingle_letters: int = 10
    threshold: float = 0.8
    broadcast_rows: int = BROADCAST_ROWS

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shingle_letters) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"{self} is out of range")


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose exact ``containment`` meets the threshold.

    Every item with at least one word is searched for. Null or empty text never matches, and long
    text is not truncated. Rows are deduplicated by id and text; null ids are preserved. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, config).select(
        "row.doc_id", "item.item_id", "containment"
    )


def summarise_item_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each ``item_id`` with its counts of ``words`` and distinct matching ``documents``.

    A short item that matches many documents is more likely a common phrase than a leak.
    """
    item_stats = _count_documents_per_item(
        benchmark, _find_matches(docs, benchmark, config)
    )
    return item_stats.select("item.item_id", "words", "documents")


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    excused: Column | None = None,
) -> DataFrame:
    """Return a ``contaminated`` flag, a count of matching ``items`` and the top match for each row.

    ``worst_item_id`` is the item with the highest ``containment``, with ties broken by smallest id.
    Both columns are null for clean documents. To exclude items, pass ``excused``, a predicate on
    the columns returned by ``summarise_item_leaks``.
    """
    sort_key = struct(-col("containment"), "item")
    findings = (
        _find_leaks(docs, benchmark, config, excused)
        .groupBy("row")
        .agg(
            count("*").alias("items"),
            min_by("item.item_id", sort_key).alias("worst_item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return lookup_join(docs.select(row_key().alias("row")), findings, "row").select(
        "row.doc_id",
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("items"),
        "worst_item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    excused: Column | None = None,
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` flags, preserving all input columns."""
    contaminated_keys = (
        _find_leaks(docs, benchmark, config, excused).select("row").distinct()
    )
    return join_findings(docs, row_key(), materialized(contaminated_keys), "anti")


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig,
    excused: Column | None,
) -> DataFrame:
    matches = _find_matches(docs, benchmark, config)
    if excused is None:
        return matches
    matches = materialized(matches)
    item_stats = _count_documents_per_item(benchmark, matches).withColumn(
        "item_id", col("item.item_id")
    )
    return lookup_join(
        matches, item_stats.where(excused).select("item"), "item", "anti"
    )


def _count_documents_per_item(benchmark: DataFrame, matches: DataFrame) -> DataFrame:
    word_counts = (
        _tokenize_items(benchmark).withColumn("words", size("words")).distinct()
    )
    doc_counts = matches.groupBy("item").agg(count("*").alias("documents"))
    return word_counts.join(doc_counts, "item", "left").fillna(
        0, ["words", "documents"]
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("contents"))
    return benchmark.select(
        item_key.alias("item"), split_words(col("text")).alias("words")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    item_shingles = materialized(_build_item_shingles(benchmark, config))
    shingle_count, sketch_count, widths = item_shingles.agg(
        count("*"), count_if("in_sketch"), collect_set("width")
    ).first()
    widths = sorted(widths) or [config.shingle_words]

    def build_doc_shingles(df: DataFrame) -> DataFrame:
        words_df = df.select(
            row_key().alias("row"), split_words(col("text")).alias("words")
        )
        return _explode_shingles(
            words_df.withColumn("width", explode(lit(widths))), widths[-1]
        )

    def join_on_hash(
        shingles: DataFrame, hashes: DataFrame, num_hashes: int, how: str
    ) -> DataFrame:
        if num_hashes <= config.broadcast_rows:
            return shingles.join(broadcast(hashes), "hash", how).distinct()
        return lookup_join(
            bloom_prefilter(shingles, hashes, "hash").distinct(), hashes, "hash", how
        )

    sketches = item_shingles.where("in_sketch").select("hash", "item", "hits_needed")
    candidates = materialized(
        join_on_hash(
            build_doc_shingles(docs).select("row", "hash"),
            sketches,
            sketch_count,
            "inner",
        )
        .groupBy("row", "item", "hits_needed")
        .count()
        .where(col("count") >= col("hits_needed"))
        .select("row", "item")
    )

    # Without a row address, semi-joining to a large candidate set would shuffle all document text.
    # If the item shingles can be broadcast, it is cheaper to skip that join and re-shingle every
    # document within its partition.
    docs_to_verify = docs.select("doc_id", "text")
    avoids_shuffle = (
        get_row_address(docs_to_verify) or candidates.count() <= config.broadcast_rows
    )
    if avoids_shuffle or shingle_count > config.broadcast_rows:
        docs_to_verify = join_findings(
            docs_to_verify, row_key(), candidates.select("row"), "semi"
        )
    doc_shingles = build_doc_shingles(docs_to_verify).select("row", "hash", "shingle")
    matched_shingles = join_on_hash(
        doc_shingles, item_shingles.select("hash").distinct(), shingle_count, "semi"
    ).drop("hash")
    expected_shingles = lookup_join(
        candidates, item_shingles.select("item", "size", "shingle"), "item", "inner"
    )
    return (
        lookup_join(expected_shingles, matched_shingles, ["row", "shingle"], "semi")
        .groupBy("row", "item")
        .agg((count("*") / F.max("size")).alias("containment"))
        .where(col("containment") >= config.threshold)
    )


def _build_item_shingles(benchmark: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return the distinct shingles of each item, flagging those included in its sketch.

    Shingles shared by several items, such as a question template, are chosen for a sketch last.
    Otherwise a common phrase would pair every document containing it with all of those items.
    """
    unspaced_count = size(
        F.filter("words", lambda word: word.rlike(f"[{UNSPACED_LETTERS}]"))
    )
    widths = config.shingle_letters, config.shingle_words
    full_width = when(2 * unspaced_count > size("words"), widths[0]).otherwise(
        widths[1]
    )
    words_df = _tokenize_items(benchmark).where(size("words") > 0)
    with_width_df = words_df.withColumn("width", least(size("words"), full_width))
    shingles = _explode_shingles(with_width_df, max(widths)).distinct()
    hash_counts = shingles.groupBy("hash").agg(count("*").alias("sharers"))

    item_window = Window.partitionBy("item")
    bucket_bound = F.pow(lit(2), ceil(log2("size")))
    max_missing = floor(bucket_bound * (1 - config.threshold) + _ROUNDING_TOLERANCE)
    sketch_size = least(max_missing + _EXTRA_SKETCH_HASHES, col("size"))
    rank = row_number().over(item_window.orderBy("sharers", "hash"))
    return (
        lookup_join(shingles, hash_counts, "hash")
        .withColumn("size", count("*").over(item_window))
        .withColumn("in_sketch", rank <= sketch_size)
        .withColumn("hits_needed", sketch_size - max_missing)
    )


def _explode_shingles(df: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into one row per ``width``-word ``shingle``, along with its ``hash``."""

    def get_word(offset: int) -> Column:
        return when(col("width") > offset, get("words", col("first") + offset))

    last_start = size("words") - col("width")
    word_cols = [get_word(offset) for offset in range(max_width)]
    return (
        df.withColumn(
            "first", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumns(
            {"hash": xxhash64(*word_cols), "shingle": concat_ws(" ", *word_cols)}
        )
        .drop("words", "first")
    )
