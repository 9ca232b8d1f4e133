"""Archive old control tests and incidents from the live logs without changing exposure scores."""

from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import utc_date
from riskloom.functions.scoring import SCORED_MEASURES, null_as_false
from riskloom.operators.joins import lookup_join, filter_by_batch_keys
from riskloom.operators.reshape import sum_by_key
from riskloom.plans.executive import executive_summary, with_exposure_score
from riskloom.plans.links import control_units
from riskloom.sources.schemas import LOG_TABLES, id_column
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables
from riskloom.sources.workspace import materialized, short_lived_scratch


class _LogSpec(NamedTuple):
    table: str
    source: str
    parent_id: str
    day: Column
    measure: str
    is_scored: Column

    def totals(self, df: DataFrame, sign: int = 1) -> DataFrame:
        counts = {"entries": F.count("*"), self.measure: count_if(self.is_scored)}
        signed_counts = ((sign * count).alias(name) for name, count in counts.items())
        return df.groupBy(self.parent_id).agg(*signed_counts)


def _get_log_specs() -> list[_LogSpec]:
    return [
        _LogSpec(
            table="control_tests",
            source=policy.TEST_SOURCE,
            parent_id="control_id",
            day=col("test_date"),
            measure="failed_control_tests",
            is_scored=rules.has_result(policy.FAIL),
        ),
        _LogSpec(
            table="incidents",
            source=policy.INCIDENT_SOURCE,
            parent_id="application_id",
            day=utc_date("opened_at"),
            measure="high_severity_incidents",
            is_scored=rules.is_severe_incident(),
        ),
    ]


class LogArchive:
    """The live rows of both logs, plus an append-only archive and its running totals.

    Each retention cycle writes only the newly archived rows, as a new part under ``_archive``. It
    commits atomically by replacing the live logs, the totals and the part manifest together. A part
    left by an interrupted cycle is not in the manifest, so it is never read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._state = TableSet(spark, path)

    def run_cycle(self, tables: Tables, keep_from: date) -> None:
        """Archive each id whose rows all predate ``keep_from`` and that no open action references.

        The input may be the full logs, the live logs or only the new rows. Stored rows are always
        retained and input rows are deduplicated against them, so reruns are idempotent. If an
        archived id gains a recent row or an open action, all of its rows are restored to the live
        log.
        """
        open_actions = tables.issues_actions.where(rules.is_open_action())
        outputs = {}
        with short_lived_scratch():
            for spec in _get_log_specs():
                linked_ids = open_actions.where(rules.has_source(spec.source)).select(
                    "linked_record_id"
                )
                outputs |= self._shelve(spec, tables[spec.table], linked_ids, keep_from)
            self._state.replace(outputs)

    def with_live_logs(self, tables: Tables) -> Tables:
        """Return ``tables`` with both logs replaced by the stored live logs."""
        return tables.replace(**{name: self._state.read(name) for name in LOG_TABLES})

    def archived(self, log_name: str) -> DataFrame:
        """Return the archived rows from all cycles."""
        return self._in_parts(log_name).drop("part")

    def totals(self, log_name: str) -> DataFrame:
        """Return the archived row count and scored row count per control or application."""
        return self._state.read(f"archived_{log_name}_totals")

    def _shelve(
        self, spec: _LogSpec, log_df: DataFrame, linked_ids: DataFrame, keep_from: date
    ) -> dict[str, DataFrame]:
        """Write a new archive part for one log and return the state tables that commit it."""
        id_col = id_column(spec.table)
        part_id = uuid4().hex
        if self._state.writes():
            live_df = self._state.read(spec.table)
            log_df = materialized(log_df.exceptAll(live_df).union(live_df))
        recent_ids = log_df.where(~null_as_false(spec.day < lit(keep_from))).select(
            id_col
        )
        live_ids = materialized(
            recent_ids.union(linked_ids).distinct().withColumn("shelf", lit("live"))
        )

        archived_df = self._archived_among(spec.table, log_df, linked_ids)
        restored_df = lookup_join(archived_df, live_ids, id_col, "semi")
        if not archived_df.isEmpty():
            log_df = log_df.exceptAll(archived_df.drop("part")).union(
                restored_df.drop("part")
            )
        tagged_df = lookup_join(log_df, live_ids, id_col).fillna({"shelf": "archive"})
        tiered_df = materialized(tagged_df, ["shelf"])
        live_df, expired_df = (
            tiered_df.where(f"shelf = '{tier}'").drop("shelf")
            for tier in ("live", "archive")
        )
        expired_df.withColumn("part", lit(part_id)).write.parquet(
            self._folder(spec.table, part_id)
        )

        metadata = {
            "parts": self._spark.range(0, 1, 1, 1).select(lit(part_id).alias("part")),
            "recalled": restored_df.select(id_col, "part").distinct(),
            "totals": spec.totals(expired_df).union(spec.totals(restored_df, sign=-1)),
        }
        metadata = {
            f"archived_{spec.table}_{name}": df for name, df in metadata.items()
        }
        if self._state.writes():
            metadata = {
                name: self._state.read(name).union(df) for name, df in metadata.items()
            }
        totals_table = f"archived_{spec.table}_totals"
        metadata[totals_table] = sum_by_key(
            spec.parent_id, metadata[totals_table]
        ).where("entries > 0")
        return {spec.table: live_df, **metadata}

    def _archived_among(
        self, log_name: str, log_df: DataFrame, linked_ids: DataFrame
    ) -> DataFrame:
        """Return the archived rows whose id appears in ``log_df`` or ``linked_ids``.

        Ids are checked first, so the other columns are read only when there is a match.
        """
        id_col = id_column(log_name)
        empty_df = log_df.withColumn("part", lit("")).limit(0)
        if not self._state.writes():
            return empty_df
        archived_df = self._in_parts(log_name)
        lookup_ids = log_df.select(id_col).union(linked_ids)
        matched_ids = materialized(
            filter_by_batch_keys(archived_df.select(id_col), lookup_ids, id_col)
        )
        if matched_ids.isEmpty():
            return empty_df
        return materialized(
            filter_by_batch_keys(archived_df, matched_ids, id_col).select(
                empty_df.columns
            )
        )

    def _in_parts(self, log_name: str) -> DataFrame:
        parts = self._state.read(f"archived_{log_name}_parts").collect()
        df = self._spark.read.parquet(
            *(self._folder(log_name, part_id) for (part_id,) in parts)
        )
        restored_df = self._state.read(f"archived_{log_name}_recalled")
        return lookup_join(df, restored_df, [id_column(log_name), "part"], "anti")

    def _folder(self, log_name: str, part_id: str) -> str:
        return f"{self._path}/_archive/{log_name}/{part_id}"


def build_retention_report(
    tables: Tables, archive: LogArchive, as_of: date
) -> DataFrame:
    """Return live and archived row counts and the exposure score for each business unit.

    Scores are computed from the live logs and the archived totals. Rows with no matching unit are
    counted under a null unit and do not contribute to any score.
    """
    live_tables = archive.with_live_logs(tables)

    def count_by_unit(log_name: str, suffix: str, unit_lookup: DataFrame) -> DataFrame:
        totals = archive.totals(log_name).withColumnRenamed(
            "entries", f"archived_{suffix}"
        )
        parent_id, _, measure = totals.columns
        live_counts = (
            live_tables[log_name]
            .groupBy(parent_id)
            .agg(F.count("*").alias(f"live_{suffix}"))
        )
        joined_df = (
            sum_by_key(parent_id, live_counts, totals)
            .join(unit_lookup, parent_id, "left")
            .drop(parent_id)
        )
        return joined_df.withColumn(
            measure, when(isnotnull("business_unit"), col(measure))
        )

    null_unit = lit(None).cast("string").alias("business_unit")
    unit_totals = sum_by_key(
        "business_unit",
        count_by_unit("control_tests", "tests", control_units(tables)),
        count_by_unit(
            "incidents",
            "incidents",
            tables.applications["application_id", "business_unit"],
        ),
        executive_summary(live_tables, as_of).select("business_unit", *SCORED_MEASURES),
        tables.risks.sparkSession.range(0, 1, 1, 1).select(null_unit),
    )
    return with_exposure_score(unit_totals).drop(*SCORED_MEASURES)
