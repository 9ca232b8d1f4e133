"""Readers, column expressions and joins shared by the document operators."""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from riskloom.sources.tables import table_path

# Row limit for broadcasting a table with a few numeric columns (tens of megabytes).
BROADCAST_ROWS = 1_000_000

# Bits set per hash in one 64-bit Bloom filter cell. Each position comes from six bits of the hash.
_BLOOM_BITS = 4

# Unicode blocks of scripts that are written without spaces. First the alphabets: Thai and Lao,
# Myanmar, Khmer, the Tai scripts, Balinese and Javanese. Then kana, Han characters and Yi.
UNSPACED_LETTERS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u1AAF\u1B00-\u1B7F\uA980-\uA9FF"
)
_UNSPACED_SYLLABLES = (
    r"\u3005-\u31FF\u3400-\uA48F\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
_UNSPACED = UNSPACED_LETTERS + _UNSPACED_SYLLABLES
# List the ASCII ranges first so that most characters skip the Unicode class checks.
_WORD_PATTERN = (
    rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED}]]]+"
    rf"|[\p{{L}}\p{{N}}&&[{_UNSPACED}]]\p{{M}}*"
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def compute_dataset_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed, so no file contents are read.
    """
    paths = [table_path(data_dir, table) for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def split_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens.

    In scripts written without spaces, each character and its combining marks form one token.
    """
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if a higher-order function in ``body`` uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(*extra_cols: Column) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text", *extra_cols, *map(isnull, extra_cols)).alias("contents"),
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, cells: int = BROADCAST_ROWS
) -> DataFrame:
    """Keep the rows whose 64-bit ``hash_col`` is in ``keys_df``, plus a few false positives.

    ``df`` is not shuffled. The broadcast Bloom filter has at most ``cells`` rows, regardless of the
    number of keys. At five hashes per cell, the false positive rate is about 1%.
    """
    hash_value = col(hash_col)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(hash_value, 6 * i).bitwiseAND(63) for i in range(_BLOOM_BITS)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cell_index = shiftrightunsigned(hash_value, 6 * _BLOOM_BITS) % cells

    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_df = keys_df.groupBy(cell_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (cell_index == col(index_col)) & (
        bitwise_not(bits_col).bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom_df), might_contain, "semi")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"
