"""A stored action register, updated incrementally from batches of changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.jobs.loads import filter_pending_loads, split_loads
from riskloom.operators.latest import CHANGE_ORDER, get_latest_records
from riskloom.sources.schemas import ACTION_UPDATES, ISSUES_ACTIONS
from riskloom.sources.stored import UpsertTable


class ActionRegister:
    """The latest state of each action.

    Deletes are kept as timestamped tombstones, so a late-arriving older change can neither
    overwrite a newer one nor restore a deleted action. Batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, ACTION_UPDATES, ["action_id"])

    def initialise(self, snapshot: DataFrame) -> None:
        """Seed the register from a snapshot of the actions, unless it already exists."""
        if not self._table.writes():
            initial_records = snapshot.withColumn("is_delete", lit(False)).to(
                ACTION_UPDATES
            )
            self._table.merge("snapshot", initial_records)

    def merge(self, batch: str, updates: DataFrame) -> None:
        """Apply a named batch of inserts, updates and deletes, writing only the actions in it."""
        existing_records = self._table.read(matching=updates.select("action_id"))
        latest_records = get_latest_records(
            existing_records.unionByName(updates), "action_id", CHANGE_ORDER
        )
        self._table.merge(batch, latest_records)

    def merge_loads(self, updates: DataFrame) -> None:
        """Apply changes one ``load`` at a time, skipping loads that are already committed."""
        for load, changes in split_loads(
            filter_pending_loads(updates, self._table)
        ).items():
            self.merge(load, changes)

    def read(self) -> DataFrame:
        """Return the non-deleted actions, each with the ``last_update_id`` applied to it."""
        return _drop_tombstones(self._table.read())

    def left_by(self, batch: str) -> DataFrame:
        """Return the actions written by the named batch, excluding tombstones."""
        return _drop_tombstones(self._table.written_by(batch))


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    last_update_id = col("update_id").alias("last_update_id")
    return changes.where(~col("is_delete")).select(
        *ISSUES_ACTIONS.names, last_update_id
    )
