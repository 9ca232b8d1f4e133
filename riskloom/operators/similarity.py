"""Near-duplicate detection: match each token set to an earlier, similar set in its group.

Two sets are similar if their Jaccard similarity is at least 0.8. Every match is verified, and the
search avoids an all-pairs comparison in four steps:

1. Exact duplicates are matched by grouping, and only the earliest is kept for the later steps.
2. A set is pruned if too many of its tokens occur nowhere else in its group.
3. Short sets find candidates by grouping on every subset that could be their overlap with another.
4. Long sets find candidates by MinHash LSH banding, one block at a time, and each stops at its
   first match. Only this step has false negatives: about one in 600 pairs at the threshold.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_prepend,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.sources.workspace import materialized

# A set of this size may differ from a match by three tokens: too many subsets to enumerate.
_LONG_SET_MIN_SIZE = 15
_CANDIDATES_PER_BLOCK = 32
_BANDS, _HASHES_PER_BAND = 56, 10
_BUCKET_KEYS = ("group", "band", "match_size", "match_shared")


def match_earlier_sets(items: DataFrame) -> DataFrame:
    """Return the ``id``, a smaller ``match_id`` and their ``similarity`` for each matched item.

    ``items`` must have a unique ``id``, a non-null ``group`` and a non-empty array of ``tokens``.
    """
    items = materialized(
        items.withColumn("tokens", sort_array(array_distinct("tokens")))
    )
    sets = materialized(items.groupBy("group", "tokens").agg(F.min("id").alias("id")))
    exact_matches = (
        lookup_join(
            items, sets.withColumnRenamed("id", "match_id"), ["group", "tokens"]
        )
        .where(col("match_id") < col("id"))
        .select("id", "match_id", lit(1.0).alias("similarity"))
    )
    candidate_sets = materialized(_drop_singleton_tokens(sets))
    short_matches = materialized(
        _verified(_find_subset_candidates(candidate_sets), candidate_sets)
    )
    return union_by_name(
        [
            exact_matches,
            short_matches,
            *_iter_band_matches(candidate_sets, short_matches),
        ]
    )


def _min_overlap(size: Column) -> Column:
    return ceil(size * 4 / 5).cast("int")


def _union_size(overlap: Column) -> Column:
    return col("size") + col("match_size") - overlap


def _is_similar(overlap: Column) -> Column:
    return overlap * 5 >= _union_size(overlap) * 4


def _disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Force a sort-merge join, as Spark estimates exploded data at its pre-explode size."""
    return exploded.hint("merge")


def _drop_singleton_tokens(sets: DataFrame) -> DataFrame:
    """Drop tokens that occur in only one set of a group, and prune sets left with too few to match.

    Returns each set's original ``size``, its shared ``tokens`` (rarest first) and ``spare``, the
    number of shared tokens beyond the minimum overlap.
    """
    set_tokens = sets.select(
        "group", "id", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    shared_tokens = set_tokens.groupBy("group", "token").count().where(col("count") > 1)
    return (
        lookup_join(
            _disable_broadcast(set_tokens), shared_tokens, ["group", "token"], "inner"
        )
        .groupBy("group", "id", "size")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
        .withColumn("spare", F.size("tokens") - _min_overlap(col("size")))
        .where(col("spare") >= 0)
    )


def _find_subset_candidates(sets: DataFrame) -> DataFrame:
    """For each subset of each short set, find the earliest set that is similar by sharing it.

    A subset is keyed by the XOR of its token hashes. Index 0 is a sentinel for "no token omitted".
    """
    no_omission = array(lit(0))
    token_count = F.size("tokens")
    first_indices = when(col("spare") >= 1, sequence(lit(0), token_count)).otherwise(
        no_omission
    )
    lower_indices = sequence(lit(0), greatest(col("first") - 1, lit(0)))
    second_indices = when(col("spare") >= 2, lower_indices).otherwise(no_omission)
    hashes = array_prepend(transform("tokens", lambda token: xxhash64(token)), 0)
    set_hash = aggregate(
        "hashes", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    omitted_hash = get("hashes", "first").bitwiseXOR(get("hashes", "second"))
    subset_size = token_count - least("first", lit(1)) - least("second", lit(1))
    subsets = (
        sets.where(col("size") < _LONG_SET_MIN_SIZE)
        .withColumn("hashes", hashes)
        .withColumn("whole", set_hash)
        .withColumn("first", explode(first_indices))
        .withColumn("second", explode(second_indices))
        .select(
            "group",
            "id",
            col("whole").bitwiseXOR(omitted_hash).alias("subset"),
            (col("size") - subset_size).alias("extra"),
            # The union of two similar sets can be at most 25% larger than their overlap.
            (floor(subset_size * 5 / 4) - col("size")).alias("allowance"),
        )
    )
    earliest_by_extra = [
        F.min(when(col("extra") <= extra, col("id"))) for extra in range(3)
    ]
    shared_subsets = (
        subsets.groupBy("group", "subset")
        .agg(array(*earliest_by_extra).alias("earliest"), count("*").alias("sets"))
        .where(col("sets") > 1)
    )
    candidate_id = get("earliest", least("allowance", lit(2)).cast("int"))
    joined = lookup_join(
        _disable_broadcast(subsets), shared_subsets, ["group", "subset"], "inner"
    )
    return joined.select("id", candidate_id.alias("match_id"))


def _bands(sets: DataFrame) -> DataFrame:
    """Return one row per band of each set's MinHash signature, with its ``shared`` token count."""

    def min_hash(index: int) -> Column:
        seed = col("number") * _HASHES_PER_BAND + index
        return array_min(transform("tokens", lambda token: xxhash64(seed, token)))

    band_hash = xxhash64(*map(min_hash, range(_HASHES_PER_BAND)))
    exploded = sets.withColumn("number", explode(sequence(lit(1), lit(_BANDS))))
    return exploded.select(
        "group", "id", "size", F.size("tokens").alias("shared"), band_hash.alias("band")
    )


def _iter_band_matches(sets: DataFrame, matches: DataFrame) -> Iterator[DataFrame]:
    """Yield matches involving at least one long set, probing more candidate blocks in each pass.

    Sets in a band are bucketed by size, so pairs that cannot overlap enough are never compared.
    Each set starts at a block chosen by its hash, which spreads a skewed bucket evenly, and only
    sets not yet found in ``matches`` go on to probe the remaining blocks.
    """
    num_blocks = col("blocks")
    bands = materialized(_bands(sets.where(col("size") * 5 >= _LONG_SET_MIN_SIZE * 4)))
    candidate_bands = bands.withColumnsRenamed(
        {"size": "match_size", "shared": "match_shared"}
    )
    buckets = materialized(
        candidate_bands.groupBy(*_BUCKET_KEYS).agg(
            ceil(count("*") / _CANDIDATES_PER_BLOCK).alias("blocks"),
            F.min("id").alias("earliest"),
        )
    )
    assigned_block = pmod(xxhash64("id"), num_blocks)
    candidates = lookup_join(candidate_bands, buckets, _BUCKET_KEYS).select(
        *_BUCKET_KEYS, assigned_block.alias("block"), col("id").alias("match_id")
    )
    unmatched = (
        lookup_join(bands, buckets, ["group", "band"], "inner")
        .where(col("earliest") < col("id"))
        .where(greatest("size", "match_size") >= _LONG_SET_MIN_SIZE)
        .where(_is_similar(least("shared", "match_shared")))
    )

    start_offset = 0
    while True:
        unmatched = materialized(
            unmatched.where(num_blocks > start_offset).join(matches, "id", "anti")
        )
        if unmatched.isEmpty():
            return
        end_offset = 4 * start_offset + 2
        offsets = explode(
            sequence(lit(start_offset), least(num_blocks, lit(end_offset)) - 1)
        )
        probes = unmatched.withColumn("step", offsets)
        probes = probes.withColumn(
            "block", pmod(assigned_block + col("step"), num_blocks)
        )
        candidate_pairs = _disable_broadcast(probes).join(
            candidates, [*_BUCKET_KEYS, "block"]
        )
        matches = materialized(_verified(candidate_pairs, sets))
        yield matches
        start_offset = end_offset


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each id's earliest candidate that has a smaller id and meets the Jaccard threshold."""
    left_sets = sets.select("id", "size", "tokens")
    right_sets = left_sets.toDF("match_id", "match_size", "match_tokens")
    ordered_pairs = (
        pairs.where(col("match_id") < col("id")).select("id", "match_id").distinct()
    )
    overlap = col("overlap")
    return (
        lookup_join(lookup_join(ordered_pairs, right_sets, "match_id"), left_sets, "id")
        .withColumn("overlap", F.size(array_intersect("tokens", "match_tokens")))
        .where(_is_similar(overlap))
        .groupBy("id")
        .agg(
            F.min("match_id").alias("match_id"),
            min_by(overlap / _union_size(overlap), "match_id").alias("similarity"),
        )
    )
