"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring

from riskloom.llm.documents import sanitize_text
from riskloom.llm.tasks import (
    Batches,
    estimate_size_bytes,
    map_batches,
    slice_batches,
    get_column_type,
)
from riskloom.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, encoder_for

_PIECE_NUMERIC_FIELDS = ("start", "length", "doc_tokens", "offset")
_SEQUENCES_PER_TASK = 1 << 33
_MOST_TASKS = 1 << 30
_MIN_BYTES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Documents longer than ``capacity`` are split. They are split further only if the padding ratio
    of their pool would otherwise exceed ``padding_goal``. A pool is a group of pieces that are
    packed together: ``pool_pieces`` of them, plus enough to fill the last window. The pool size
    bounds memory use per task.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    padding_goal: float = 0.01
    pool_pieces: int = 1024

    def __post_init__(self) -> None:
        if min(self.capacity, self.pool_pieces) < 1 or self.padding_goal < 0:
            raise ValueError(
                "capacity and pool_pieces must be positive, padding_goal at least 0"
            )


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> list["Piece"]:
        """Split into pieces of ``length`` tokens; the last piece may be shorter."""
        return [
            Piece(
                self.doc_id,
                self.doc_tokens,
                self.start + offset,
                self.ids[offset : offset + length],
            )
            for offset in range(0, len(self.ids), length)
        ]

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents so that every token appears in exactly one sequence.

    Each output row has a unique ``sequence_id``, ``n_tokens``, the token ``ids`` as little-endian
    uint32 values, and the document ``pieces`` it contains. Sequences are padded to capacity unless
    their length is a power of two. Each task packs its own partition, so there is no shuffle. Rows
    are sorted within each partition so that task retries are deterministic.

    Null or empty text yields only the end token. Long text spans as many sequences as needed and
    uses a few times its own size in memory. Each row is packed as a separate document, even if its
    ID is null or duplicated. Ties in length are broken by document ID. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    # Coalesce small partitions first, since every task ends with a partially filled sequence.
    num_tasks = min(estimate_size_bytes(docs) // _MIN_BYTES_PER_TASK + 1, _MOST_TASKS)
    texts = docs.select("doc_id", sanitize_text()).coalesce(num_tasks)
    texts = texts.sortWithinPartitions("doc_id", "text")
    numeric_fields = ", ".join(f"{name}: long" for name in _PIECE_NUMERIC_FIELDS)
    schema = (
        "sequence_id long, n_tokens long, ids binary, "
        f"pieces array<struct<doc_id: {get_column_type(texts, 'doc_id')}, {numeric_fields}>>"
    )
    return map_batches(texts, partial(_pack_partition, vocabulary, packing), schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of the token ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    ids = substring(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def karmarkar_karp_partition(
    lengths: Sequence[int], num_subsets: int
) -> list[list[int]]:
    """Partition the indices of ``lengths`` into at most ``num_subsets`` subsets of near-equal sum.

    Each item starts in its own partition. The two partitions with the largest spread are merged
    repeatedly, pairing the largest-sum subset of one with the smallest-sum subset of the other.
    """
    # A partition is a sorted list of its non-empty subsets, each encoded as sum * n + first item.
    n = len(lengths)
    members = [[item] for item in range(n)]
    partitions = [
        (-length, item, [length * n + item]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, merged = heapq.heappop(partitions)
        _, _, other = heapq.heappop(partitions)
        if len(merged) < len(other):
            merged, other = other, merged
        if (num_pairs := len(merged) + len(other) - num_subsets) > 0:
            for i, paired_subset in enumerate(reversed(merged[:num_pairs])):
                members[paired_subset % n] += members[other[i] % n]
                other[i] += paired_subset - other[i] % n
            del merged[:num_pairs]
        for subset in other:
            insort(merged, subset)
        min_sum = merged[0] // n if len(merged) == num_subsets else 0
        heapq.heappush(partitions, (min_sum - merged[-1] // n, tiebreaker, merged))
    return [members[subset % n] for _, _, subsets in partitions for subset in subsets]


def pack_pool(pool: list[Piece], packing: PackingConfig) -> list[list[Piece]]:
    """Balance pieces across the minimum number of windows, adding windows while any overflows.

    Once more windows would exceed the padding goal, overflow is trimmed and redistributed instead.
    """
    capacity = packing.capacity
    full_windows = [[piece] for piece in pool if len(piece.ids) == capacity]
    short_pieces = sorted(
        (piece for piece in pool if len(piece.ids) < capacity), key=_piece_length
    )
    lengths = list(map(_piece_length, short_pieces))
    num_windows = ceil(sum(lengths) / capacity)
    max_windows = max(
        num_windows, floor(sum(lengths) / capacity * (1 + packing.padding_goal))
    )
    while True:
        windows = [
            [short_pieces[i] for i in sorted(subset)]
            for subset in karmarkar_karp_partition(lengths, num_windows)
        ]
        excess = sum(max(0, _window_length(window) - capacity) for window in windows)
        if not excess or num_windows == max_windows:
            return full_windows + _redistribute_overflow(windows, capacity)
        num_windows = min(max_windows, num_windows + ceil(excess / capacity))


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Merge overflow back as a partial partition, assigning the longest to the emptiest window."""
    while any(overflows := [_trim_overflow(window, capacity) for window in windows]):
        for window, overflow in zip(
            sorted(windows, key=_window_length),
            sorted(overflows, key=_window_length)[::-1],
        ):
            window += overflow
    return windows


def _trim_overflow(window: list[Piece], capacity: int) -> list[Piece]:
    """Trim the end of a window to capacity in place and return the removed pieces."""
    overflow = []
    while (excess := _window_length(window) - capacity) > 0:
        last = window.pop()
        if (head_length := _piece_length(last) - excess) > 0:
            head, last = last.split(head_length)
            window.append(head)
        overflow.append(last)
    return overflow


def _piece_length(piece: Piece) -> int:
    return len(piece.ids)


def _window_length(window: list[Piece]) -> int:
    return sum(map(_piece_length, window))


def _iter_pieces(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Batches
) -> Iterator[Piece]:
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder_for(vocabulary).encode(batch["text"], packing.end_id)
        for doc_id, token_ids in zip(batch["doc_id"], np.split(ids, offsets[1:-1])):
            yield from Piece(doc_id, len(token_ids), 0, token_ids).cut(packing.capacity)


def _iter_pools(
    pieces: Iterator[Piece], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Group pieces into pools that end on a window boundary.

    A pool of short documents fills only a few windows, so a partial one would add too much padding.
    """
    pool, num_tokens = [], 0
    for piece in pieces:
        remaining_capacity = -num_tokens % packing.capacity
        if (
            len(pool) >= packing.pool_pieces
            and _piece_length(piece) > remaining_capacity
        ):
            if remaining_capacity > packing.padding_goal * num_tokens:
                head, piece = piece.split(remaining_capacity)
                pool.append(head)
            yield pool
            pool, num_tokens = [], 0
        pool.append(piece)
        num_tokens += _piece_length(piece)
    if pool:
        yield pool


def _pack_partition(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Batches
) -> Batches:
    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
    for pool in _iter_pools(_iter_pieces(vocabulary, packing, batches), packing):
        windows = pack_pool(pool, packing)
        sequences = [
            np.concatenate([piece.ids for piece in window]) for window in windows
        ]
        yield pa.record_batch(
            {
                "sequence_id": [next(sequence_ids) for _ in windows],
                "n_tokens": [len(ids) for ids in sequences],
                "ids": [_pad_and_serialize(ids, packing) for ids in sequences],
                "pieces": _build_piece_lists(windows),
            }
        )


def _pad_and_serialize(ids: np.ndarray, packing: PackingConfig) -> bytes:
    pad_length = 0 if len(ids).bit_count() == 1 else packing.capacity - len(ids)
    return (
        ids.astype(TOKEN_ID_DTYPE).tobytes()
        + np.full(pad_length, packing.pad_id, TOKEN_ID_DTYPE).tobytes()
    )


def _build_piece_lists(windows: list[list[Piece]]) -> pa.Array:
    doc_ids, numeric_rows = [], []
    for window in windows:
        offset = 0
        for piece in window:
            doc_ids.append(piece.doc_id)
            numeric_rows.append((piece.start, len(piece.ids), piece.doc_tokens, offset))
            offset += len(piece.ids)
    columns = [pa.array(doc_ids, doc_ids[0].type), *np.array(numeric_rows, np.int64).T]
    pieces = pa.StructArray.from_arrays(
        columns, names=["doc_id", *_PIECE_NUMERIC_FIELDS]
    )
    return pa.ListArray.from_arrays([0, *accumulate(map(len, windows))], pieces)
