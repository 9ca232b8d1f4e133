"""Export the worklist as CSV files partitioned by business unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
)

from riskloom.sources.csv_files import lossless_csv_writer, read_lossless_csv
from riskloom.sources.stored import SnapshotTable


def unit_folder_name(unit: Column) -> Column:
    """Return a filesystem-safe directory name for a business unit, such as ``north-7f3a...``.

    The hash suffix prevents collisions between units that differ only in case, whitespace or
    punctuation. The original name is preserved in the data files.
    """
    slug = substring(lower(regexp_replace(unit, "[^A-Za-z0-9]+", "-")), 1, 60)
    digest = substring(sha2(unit, 256), 1, 16)
    return coalesce(concat(slug, lit("-"), digest), lit("none"))


def export_worklist(worklist_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export with one CSV partition per business unit and read the rows back.

    Each unit's files are always at ``current/unit=<name>``. Rebalancing gives a small unit a
    single file and spreads a very large one across many tasks.
    """
    folder_name = unit_folder_name(col("business_unit"))
    rebalanced_df = worklist_df.withColumn("unit", folder_name).hint(
        "rebalance", "unit"
    )
    export_table = SnapshotTable(worklist_df.sparkSession, output_dir)
    snapshot = export_table.publish(
        lossless_csv_writer(rebalanced_df).partitionBy("unit")
    )
    return read_lossless_csv(
        worklist_df.sparkSession, snapshot.folder, worklist_df.schema
    )
