"""Hash partitioning into fixed-size slices, so that more data means more tasks, not larger ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.riskloom.rowsPerSlice"

_DEFAULT_ROWS_PER_SLICE = 500_000


def repartition_into_slices(
    df: DataFrame, keys: Sequence[Column | str], estimated_rows: int
) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into slices, and add each row's ``SLICE_COLUMN``.

    The slice count scales with ``estimated_rows``. An aggregation or window whose keys include
    ``SLICE_COLUMN`` then runs without another shuffle, on one slice per task. Spark's own shuffle
    partitions are limited in number and coalesced by compressed size, and a few megabytes of short
    ids can expand to hundreds of megabytes in a hash table.
    """
    spark = df.sparkSession
    rows_per_slice = int(
        spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_ROWS_PER_SLICE))
    )
    num_slices = max(
        -(-estimated_rows // rows_per_slice), spark.sparkContext.defaultParallelism
    )
    slice_id = pmod(xxhash64(*keys), lit(num_slices)).cast("int")
    return df.withColumn(SLICE_COLUMN, slice_id).repartitionById(
        num_slices, SLICE_COLUMN
    )
