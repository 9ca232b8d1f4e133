"""Incident log compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.analysis.incidents import get_latest_incidents
from riskloom.functions.dates import utc_month
from riskloom.sources.stored import SnapshotTable


def compact_incident_log(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Write each incident's latest entry, partitioned by month opened, and return the stored rows.

    ``entries`` is the number of log rows compacted into each output row.
    """
    latest_incidents = get_latest_incidents(incidents, entries=count("*"))
    incidents_with_month = latest_incidents.withColumn(
        "opened_month", utc_month("opened_at")
    )
    table = SnapshotTable(incidents.sparkSession, output_dir)
    return table.replace(incidents_with_month, partition_by=["opened_month"])
