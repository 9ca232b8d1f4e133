"""Token ids stored in raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a directory containing:

* ``shards/<number>.ids``: raw little-endian ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. Reading the shards in filename order yields the documents in ascending key order.
* ``index/<number>.mph``: the key count, the pilots of the perfect hash function, and one slot per
  key with its fingerprint, shard, offset and length. Keys are hash-partitioned across these files.
* ``shard_starts``: a Parquet table of the number of ids preceding each shard.
* ``store.json``: the id width and the number of index files. Written last, as the commit marker.

The keys themselves are not stored. An unknown key still hashes to a slot, and is rejected by
comparing its 64-bit fingerprint with the one stored there.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from riskloom.llm.documents import sanitize_text
from riskloom.llm.files import (
    creating,
    generate_file_numbers,
    open_file,
    require_new_location,
)
from riskloom.llm.findings import join_findings
from riskloom.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from riskloom.llm.tasks import (
    Batches,
    map_batches,
    find_run_bounds,
    slice_batches,
    repartition_by_keys,
    get_column_type,
)
from riskloom.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, encoder_for
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import create_file, materialized, short_lived_scratch

_KEY_COUNT_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"
_SPARK_HASH_SEED = 42
_FINGERPRINT_PREFIX = "fingerprint:"
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    folder: str
    id_bytes: int
    index_files: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or URI. An incomplete store is treated as missing."""
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        A lookup takes four small reads regardless of store size and does not run a Spark job.
        """
        hashes, fingerprints = (
            np.array(
                [xxh64_intdigest(f"{prefix}{key}".encode(), _SPARK_HASH_SEED)],
                np.uint64,
            )
            for prefix in ("", _FINGERPRINT_PREFIX)
        )
        partition = int(hashes.view(np.int64)[0]) % self.index_files
        with open_file(_index_path(self.folder, partition)) as file:
            num_keys = int(_read_array(file, _KEY_COUNT_DTYPE, 0, 1)[0])
            if not num_keys:
                return None
            pilots_offset, slots_offset = _index_layout(num_keys)
            pilot = _read_array(
                file, PILOT_TYPE, compute_buckets(hashes, num_keys)[0], 1, pilots_offset
            )
            slot = _read_array(
                file,
                _SLOT_DTYPE,
                compute_slots(fingerprints, pilot, num_keys)[0],
                1,
                slots_offset,
            )[0]
        if slot["fingerprint"] != fingerprints[0]:
            return None
        with open_file(_shard_path(self.folder, slot["shard"])) as file:
            return self._read_ids(file, slot["offset"], slot["n_tokens"])

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read the document for each distinct ``doc_id``, skipping null and unknown keys.

        The result has ``doc_id``, ``start`` (the number of ids stored before the document),
        ``n_tokens``, and ``ids`` (packed little-endian unsigned 32-bit integers).
        """
        key_ddl = f"doc_id {get_column_type(keys_df, 'doc_id')}"
        hashed_keys_df = _with_key_hashes(
            keys_df.select("doc_id").dropna().distinct(), self.index_files
        )
        partitioned_keys_df = hashed_keys_df.repartition("part").sortWithinPartitions(
            "part"
        )
        locations_df = map_batches(
            partitioned_keys_df, self._locate, f"{key_ddl}, {_LOCATION_SCHEMA}"
        )
        shard_starts_df = keys_df.sparkSession.read.parquet(
            f"{self.folder}/shard_starts"
        )
        start = (col("ids_before") + col("offset")).alias("start")
        joined_df = lookup_join(locations_df, shard_starts_df, "shard").select(
            "doc_id", start, *_LOCATION_COLUMNS
        )
        by_shard_df = repartition_by_keys(joined_df, "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return map_batches(
            by_shard_df, self._read, f"{key_ddl}, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Batches) -> Batches:
        loaded_partition = None
        for batch in batches:
            for start, end in find_run_bounds(batch["part"].to_numpy()):
                key_batch = batch[start:end]
                if loaded_partition != (partition := key_batch["part"][0].as_py()):
                    loaded_partition, (pilots, slots) = partition, self._load_index(
                        partition
                    )
                if len(slots):
                    hashes, fingerprints = _get_hash_arrays(key_batch)
                    key_pilots = pilots[compute_buckets(hashes, len(slots))]
                    candidate_slots = slots[
                        compute_slots(fingerprints, key_pilots, len(slots))
                    ]
                    locations = {
                        name: candidate_slots[name].astype(np.int64)
                        for name in _LOCATION_COLUMNS
                    }
                    location_batch = pa.record_batch(
                        {"doc_id": key_batch["doc_id"], **locations}
                    )
                    yield location_batch.filter(
                        pa.array(candidate_slots["fingerprint"] == fingerprints)
                    )

    def _load_index(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        with open_file(_index_path(self.folder, partition)) as file:
            num_keys = int(_read_array(file, _KEY_COUNT_DTYPE, 0, 1)[0])
            pilots_offset, slots_offset = _index_layout(num_keys)
            pilots = _read_array(
                file, PILOT_TYPE, 0, bucket_count(num_keys), pilots_offset
            )
            return pilots, _read_array(file, _SLOT_DTYPE, 0, num_keys, slots_offset)

    def _read(self, batches: Batches) -> Batches:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            # Both terms are non-decreasing, so their sum changes at each new shard or full batch.
            for start, end in find_run_bounds(
                shards + np.cumsum(lengths) // _IDS_PER_BATCH
            ):
                with open_file(_shard_path(self.folder, shards[start])) as file:
                    ids = [
                        self._read_ids(file, offset, length).tobytes()
                        for offset, length in zip(
                            offsets[start:end], lengths[start:end]
                        )
                    ]
                doc_batch = batch[start:end].select(["doc_id", "start", "n_tokens"])
                yield doc_batch.append_column("ids", pa.array(ids, pa.binary()))

    def _read_ids(self, file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        return _read_array(file, np.dtype(f"<u{self.id_bytes}"), offset, length).astype(
            TOKEN_ID_DTYPE
        )


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = 2,
    shard_tokens: int = 1 << 28,
    keys_per_index_file: int = 1 << 16,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and store the ids under the text's ``doc_id``.

    Keys must be integers or strings, and ``folder`` must be a new location. A task rolls over to a
    new shard once the current one reaches ``shard_tokens`` ids. Each file's contents depend only on
    its rows, so task retries are idempotent.

    A null or empty text is stored as just ``end_id``. A very long text is never split across shards
    and needs a few times its own size in memory. Rows with a null key are dropped because they
    could never be looked up. Rows that share a key are deduplicated, keeping the lexicographically
    smallest text. Other columns are ignored, and empty input produces an empty store.
    """
    if not 0 < shard_tokens <= 1 << 31:
        raise ValueError("shard_tokens must lie between 1 and 2**31")
    spark = docs_df.sparkSession
    folder = require_new_location(spark, folder)
    id_bytes = 2 if max(encoder_for(vocabulary).id_count - 1, end_id) < 1 << 16 else 4
    write_partition = partial(
        _write_shards, folder, vocabulary, end_id, id_bytes, shard_tokens
    )

    with short_lived_scratch():
        texts_df = _deduplicate_by_key(docs_df)
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        schema = f"doc_id {get_column_type(sorted_df, 'doc_id')}, {_LOCATION_SCHEMA}"
        locations_df = materialized(map_batches(sorted_df, write_partition, schema))
        num_index_files = max(1, ceil(locations_df.count() / keys_per_index_file))
        _write_index(locations_df, folder, num_index_files)
        _compute_shard_offsets(locations_df).write.parquet(f"{folder}/shard_starts")
    metadata = {"id_bytes": id_bytes, "index_files": num_index_files}
    create_file(spark, f"{folder}/store.json", json.dumps(metadata).encode())
    return TokenStore(folder, **metadata)


def _deduplicate_by_key(docs_df: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest text for each non-null ``doc_id``.

    Duplicates are reduced map-side, because sorting would send all rows of a hot key to one task.
    """
    key = col("doc_id")
    texts_df = docs_df.select("doc_id", sanitize_text()).dropna(subset="doc_id")
    key_counts_df = texts_df.groupBy(key.alias("row")).count()
    duplicate_keys_df = materialized(
        key_counts_df.where(col("count") > 1).select("row")
    )
    if duplicate_keys_df.isEmpty():
        return texts_df
    min_text_df = (
        join_findings(texts_df, key, duplicate_keys_df, "semi")
        .groupBy(key)
        .agg(F.min("text").alias("text"))
    )
    return join_findings(texts_df, key, duplicate_keys_df, "anti").unionByName(
        min_text_df
    )


def _write_shards(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_bytes: int,
    shard_tokens: int,
    batches: Batches,
) -> Batches:
    remaining_batches = slice_batches(batches, "text")
    for shard, first_batch in zip(generate_file_numbers(), remaining_batches):
        tokens_written = 0
        with creating(_shard_path(folder, shard)) as file:
            for batch in chain([first_batch], remaining_batches):
                ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
                file.write(ids.astype(f"<u{id_bytes}").tobytes())
                locations = (
                    np.full(len(batch), shard),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                )
                yield pa.record_batch(
                    [batch["doc_id"], *locations], names=["doc_id", *_LOCATION_COLUMNS]
                )
                tokens_written += len(ids)
                if tokens_written >= shard_tokens:
                    break


def _compute_shard_offsets(locations_df: DataFrame) -> DataFrame:
    """Count the ids preceding each shard. The unpartitioned window sees only one row per shard."""
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    ids_before = F.sum("size").over(Window.orderBy("shard")) - col("size")
    return shard_sizes_df.select("shard", ids_before.alias("ids_before"))


def _write_index(locations_df: DataFrame, folder: str, num_index_files: int) -> None:
    def write_index_file(partition_table: pa.Table, entries: pa.Table) -> pa.Table:
        num_keys = len(entries)
        hashes, fingerprints = _get_hash_arrays(entries)
        pilots = find_pilots(hashes, fingerprints)
        slot_indices = compute_slots(
            fingerprints, pilots[compute_buckets(hashes, num_keys)], num_keys
        )
        slots = np.zeros(num_keys, _SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_COLUMNS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with creating(_index_path(folder, partition_table["part"][0].as_py())) as file:
            file.write(
                np.array(num_keys, _KEY_COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return partition_table

    all_partitions = (
        locations_df.sparkSession.range(num_index_files).toDF("part").groupBy("part")
    )
    grouped_entries = _with_key_hashes(locations_df, num_index_files).groupBy("part")
    all_partitions.cogroup(grouped_entries).applyInArrow(
        write_index_file, "part long"
    ).count()


def _with_key_hashes(df: DataFrame, num_index_files: int) -> DataFrame:
    def hash_key(prefix: str) -> Column:
        return xxhash64(concat(lit(prefix), col("doc_id").cast("string")))

    hash_cols = {"hash": hash_key(""), "fingerprint": hash_key(_FINGERPRINT_PREFIX)}
    return df.withColumns(hash_cols).withColumn(
        "part", pmod("hash", lit(num_index_files))
    )


def _get_hash_arrays(table: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (table[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint"))


def _index_layout(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the pilots and the slots in an index file."""
    return (
        _KEY_COUNT_DTYPE.itemsize,
        _KEY_COUNT_DTYPE.itemsize + bucket_count(num_keys) * PILOT_TYPE.itemsize,
    )


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    length: int,
    base_offset: int = 0,
) -> np.ndarray:
    byte_offset = base_offset + int(start_index) * dtype.itemsize
    return np.frombuffer(
        file.read_at(int(length) * dtype.itemsize, byte_offset), dtype, int(length)
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:014d}.ids"


def _index_path(folder: str, partition: int) -> str:
    return f"{folder}/index/{partition:08d}.mph"
