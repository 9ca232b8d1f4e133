"""Split a log into named loads, by arrival month, for merging into an incremental table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, xxhash64

from riskloom.functions.dates import utc_month
from riskloom.functions.scoring import translate
from riskloom.sources.stored import StoredTable
from riskloom.sources.workspace import write_scratch


def assign_monthly_loads(log_df: DataFrame) -> DataFrame:
    """Add a ``load`` column built from each row's UTC month and a checksum of that month's rows.

    The checksum is independent of row order. A month whose contents have changed since it was
    merged gets a new name and is treated as a new load.
    """
    month = utc_month("recorded_at").cast("string")
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*log_df.columns, *map(isnull, log_df.columns)).cast(
        "decimal(28,0)"
    )
    load_names = {
        month_start: f"{month_start.removesuffix('-01')}.{int(checksum) % 2**64:016x}"
        for month_start, checksum in log_df.groupBy(month)
        .agg(F.sum(row_hash))
        .collect()
    }
    return log_df.withColumn(
        "load", translate(month, load_names) if load_names else month
    )


def filter_pending_loads(df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the rows whose load has not been committed to the table yet."""
    committed_loads = [write.batch for write in table.writes()]
    return df.where(~col("load").isin(committed_loads))


def list_load_names(df: DataFrame) -> list[str]:
    """Return the distinct load names in sorted order."""
    return sorted(df.select(collect_set("load")).first()[0])


def split_loads(df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per ``load``, ordered by load name.

    The input is written once, partitioned by load, so each DataFrame scans only its own partition.
    """
    scratch_dir = write_scratch(df.hint("rebalance", "load"), ["load"])
    load_names = list_load_names(
        df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
    )
    reader = df.sparkSession.read.schema(df.drop("load").schema)
    return {name: reader.parquet(f"{scratch_dir}/load={name}") for name in load_names}
