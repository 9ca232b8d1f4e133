"""Per-row annotations, loaded from shared storage by the task that reads the matching rows.

A Parquet row is addressed by its ``slab`` (a contiguous row range within one file) and its
``position``. Annotations are stored partitioned by slab. This allows a map-side join of a small
value onto each large row without shuffling the rows or broadcasting the annotations.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.files import read_parquet_folder
from riskloom.llm.findings import get_row_address
from riskloom.llm.tasks import Batches, find_run_bounds
from riskloom.sources.workspace import materialized, qualify_path, write_scratch

ROW_ADDRESS_COLUMNS = ["slab", "position"]

_SLAB_BITS = 16


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS``, materializing the input unless it is a direct file scan."""
    if get_row_address(df) is None:
        df = materialized(df)
    file, position = get_row_address(df)
    slab = xxhash64(file, shiftright(position, _SLAB_BITS))
    return df.withColumns({"slab": slab, "position": position})


@dataclass(frozen=True)
class RowNotes:
    """Stored annotations, with at most one ``note`` per row address."""

    folder: str
    schema: pa.Schema

    @classmethod
    def store(cls, notes: DataFrame) -> "RowNotes":
        """Write the row address and ``note`` columns to scratch space, partitioned by slab."""
        notes = notes.select(*ROW_ADDRESS_COLUMNS, "note")
        scratch_dir = write_scratch(notes.hint("rebalance", "slab"), ["slab"])
        schema = to_arrow_schema(notes.drop("slab").schema.toNullable())
        return cls(qualify_path(notes.sparkSession, scratch_dir), schema)

    def attached(self, batches: Batches) -> Batches:
        """Left-join the ``note`` column onto batches by row address; unmatched rows get null."""
        slab = notes = None
        for batch in batches:
            for start, end in find_run_bounds(batch["slab"].to_numpy()):
                slab_rows = batch[start:end]
                if slab != (slab := slab_rows["slab"][0].as_py()):
                    notes = read_parquet_folder(
                        f"{self.folder}/slab={slab}", self.schema
                    )
                note_indices = pc.index_in(
                    slab_rows["position"], notes["position"].combine_chunks()
                )
                yield slab_rows.append_column(
                    "note", notes["note"].take(note_indices).combine_chunks()
                )
