"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages with similar URLs are assumed to share a template. Each page is paired with the page on the
same host that has the nearest path, their lines are aligned by longest common subsequence, and the
shared lines are removed. Lines are shared if they have the same text or fill the same template slot,
such as a menu or ad. A neighbour with the same article is skipped in favour of the next nearest.
Only page outlines are compared, and each host's pages are distributed across many tasks.

Markup resolves the cases that the diff cannot. Prose marked up as an article is kept even if the
neighbour has the same sentence, and marked-up boilerplate is removed even if the neighbour lacks it.
"""

from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, max_by, struct

from riskloom.llm.documents import sanitize_text
from riskloom.llm.html_lines import LineCategory, parse_page
from riskloom.llm.page_outlines import (
    Outline,
    are_near_duplicates,
    serialize_outlines,
    find_shared_positions,
    version_of,
)
from riskloom.llm.row_notes import ROW_ADDRESS_COLUMNS, RowNotes, with_row_address
from riskloom.llm.tasks import Batches, map_batches, map_text_column, slice_batches
from riskloom.llm.urls import extract_host, extract_path
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import add_row_number
from riskloom.sources.workspace import materialized

_VERSION_KEYS = ["host", "version"]
_POSITIONS_TYPE = pa.list_(pa.int32())
_COMPARISON_SCHEMA = "host string, version long, seat long, partner long, common_path long, shared array<int>"


def extract_main_text(pages: DataFrame, copy_share: float = 0.8) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with one line per ``html`` block.

    ``shared_lines`` counts the lines removed by the diff, and ``furniture_lines`` the additional
    boilerplate lines removed by markup. No line is removed for its length or share of the page.

    The nearest page has the longest common path prefix; ties go to the page that sorts first. Pages
    on a host with identical lines are treated as one. So is a run of adjacent near-duplicates, which
    share at least ``copy_share`` of either page's text. Pages with distinct headlines and distinct
    paragraphs under them are never treated as duplicates.

    Null or empty HTML yields empty text, and long pages are never truncated. A page with no host,
    or the only page on its host, is cleaned by markup alone. Every row is returned, even if its ID
    is null or duplicated. Other columns are ignored, and empty input yields an empty result.
    """
    pages = with_row_address(pages.select("page_id", "url", sanitize_text("html")))
    url = col("url")
    with_url_parts = pages.select(
        *ROW_ADDRESS_COLUMNS,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "html",
    )
    outlines = materialized(
        map_text_column(
            with_url_parts.where("host != ''"),
            "html",
            _compute_outline_columns,
            "version long, outline binary",
        )
    )
    deletions = _find_shared_lines(outlines, copy_share).withColumnRenamed(
        "shared", "note"
    )
    row_deletions = RowNotes.store(
        lookup_join(outlines, deletions, _VERSION_KEYS, "inner")
    )

    # Re-reading the pages is cheaper than materializing or shuffling all of their text.
    id_columns_ddl = pages.select("page_id", "url").schema.toDDL()
    schema = f"{id_columns_ddl}, text string, shared_lines long, furniture_lines long"
    return map_batches(pages, partial(_extract_partition, row_deletions), schema)


def _find_shared_lines(outlines: DataFrame, copy_share: float) -> DataFrame:
    """Return the positions of the ``shared`` lines for each page version that has a neighbour."""

    def compare(pairs: DataFrame, page_ranks: DataFrame) -> DataFrame:
        page = struct("seat", "version", "path", "outline")
        pages = outlines.join(page_ranks.drop("host"), ROW_ADDRESS_COLUMNS).select(
            "host", "seat", page
        )
        for rank_col, side in (("seat", "one"), ("partner", "other")):
            pairs = lookup_join(
                pairs, pages.toDF("host", rank_col, side), ["host", rank_col], "inner"
            )
        return materialized(
            map_batches(pairs, partial(_compare_pairs, copy_share), _COMPARISON_SCHEMA)
        )

    # Rank pages by host and path (the "seat" column), so the nearest path is in an adjacent row.
    rank = col("seat")
    neighbour_rank = col("partner")
    unique_pages = outlines.groupBy(*_VERSION_KEYS).agg(
        F.min(struct("path", *ROW_ADDRESS_COLUMNS)).alias("first")
    )
    numbered_pages = add_row_number(unique_pages, ["host", "first.path", "version"])
    ranks = numbered_pages.withColumnRenamed("position", "seat").select(
        "host", rank, "first.*"
    )
    ranks = materialized(ranks.drop("path"))
    comparisons = compare(
        ranks.select("host", rank, (rank + 1).alias("partner")), ranks
    )

    near_duplicates = comparisons.where(
        isnull("shared") & (rank < neighbour_rank)
    ).select("host", rank)
    if not near_duplicates.isEmpty():
        fallback_pairs = materialized(_pair_around_near_duplicates(near_duplicates))
        required_ranks = fallback_pairs.select(
            explode(array(rank, neighbour_rank)).alias("seat")
        ).distinct()
        fallback_ranks = materialized(ranks.join(required_ranks, "seat"))
        comparisons = comparisons.union(compare(fallback_pairs, fallback_ranks))

    proximity = struct(
        "common_path", neighbour_rank < rank, -F.abs(neighbour_rank - rank)
    )
    return (
        comparisons.where(isnotnull("shared"))
        .groupBy(*_VERSION_KEYS)
        .agg(max_by("shared", proximity).alias("shared"))
    )


def _pair_around_near_duplicates(near_duplicates: DataFrame) -> DataFrame:
    """Pair each page in a run of near-duplicates with the pages just before and after that run.

    ``near_duplicates`` holds the rank (``seat``) of each page that is a near-duplicate of the next.
    """
    rank = col("seat")
    runs = add_row_number(near_duplicates, ["seat"]).withColumn(
        "run", rank - col("position")
    )
    run_neighbours = runs.groupBy("run").agg(
        array(F.min(rank) - 1, F.max(rank) + 2).alias("around")
    )
    return (
        lookup_join(runs, run_neighbours, "run")
        .select("host", explode(array(rank, rank + 1)).alias("seat"), "around")
        .select("host", rank, explode("around").alias("partner"))
        .distinct()
    )


def _compare_pairs(copy_share: float, batches: Batches) -> Batches:
    """Emit a comparison row for both pages of each pair. ``shared`` is null for near-duplicates."""
    for batch in filter(len, batches):
        comparisons = []
        for pair in batch.to_pylist():
            pages = pair["one"], pair["other"]
            outlines = [Outline.unpack(page["outline"]) for page in pages]
            is_near_duplicate = are_near_duplicates(*outlines, copy_share)
            positions = (
                [None, None] if is_near_duplicate else find_shared_positions(*outlines)
            )
            prefix_length = len(commonprefix([page["path"] for page in pages]))
            comparisons += (
                (
                    pair["host"],
                    page["version"],
                    page["seat"],
                    neighbour["seat"],
                    prefix_length,
                    shared,
                )
                for page, neighbour, shared in zip(pages, reversed(pages), positions)
            )
        *keys, shared = zip(*comparisons)
        column_names = [column.split()[0] for column in _COMPARISON_SCHEMA.split(",")]
        yield pa.record_batch(
            [*map(pa.array, keys), pa.array(shared, _POSITIONS_TYPE)],
            names=column_names,
        )


def _compute_outline_columns(htmls: pa.Array) -> list[pa.Array]:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    return [pa.array(map(version_of, pages)), serialize_outlines(pages)]


def _extract_partition(deletions: RowNotes, batches: Batches) -> Batches:
    for batch in slice_batches(deletions.attached(batches), "html"):
        texts, shared_counts, boilerplate_counts = zip(
            *map(_strip_boilerplate, batch["html"].to_pylist(), batch["note"])
        )
        results = {
            "text": texts,
            "shared_lines": shared_counts,
            "furniture_lines": boilerplate_counts,
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **results}
        )


def _strip_boilerplate(html: str, shared: pa.ListScalar) -> tuple[str, int, int]:
    """Remove shared lines, then boilerplate lines, and return the text and both removal counts."""
    shared_positions = set(shared.as_py() or ())
    unshared_lines = [
        line
        for idx, line in enumerate(parse_page(html).lines)
        if idx not in shared_positions
    ]
    content_lines = [
        line.text
        for line in unshared_lines
        if line.standing is not LineCategory.FURNITURE
    ]
    return (
        "\n".join(content_lines),
        len(shared_positions),
        len(unshared_lines) - len(content_lines),
    )
