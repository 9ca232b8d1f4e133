"""Write the nine reports for a series of reporting dates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.reshape import union_by_name
from riskloom.plans.shared import SharedStages
from riskloom.sources.stored import TableSet
from riskloom.sources.tables import Tables


class ReportArchive:
    """The nine report tables under one directory, partitioned by reporting date.

    All reports for a date are replaced atomically, so readers never see a mix of two runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def refresh(
        self, tables: Tables, dates: Iterable[date], resume: bool = False
    ) -> None:
        """Write or overwrite the reports for the given dates, leaving other dates unchanged.

        With ``resume``, completed dates are skipped instead of overwritten.
        """
        pending = [
            day for day in sorted(set(dates)) if not (resume and self.is_finished(day))
        ]
        if pending:
            stages = SharedStages(tables, pending)
            for as_of in pending:
                self._reports_on(as_of).replace(stages.reports(as_of))

    def is_finished(self, as_of: date) -> bool:
        """Return whether any run has committed all nine reports for the date."""
        return bool(self._reports_on(as_of).writes())

    def read(self, report_name: str, dates: Iterable[date]) -> DataFrame:
        """Read one report for the given dates, with ``as_of`` as the first column."""
        return union_by_name(
            self._reports_on(as_of)
            .read(report_name)
            .select(lit(as_of).alias("as_of"), "*")
            for as_of in sorted(set(dates))
        )

    def _reports_on(self, as_of: date) -> TableSet:
        return TableSet(self.spark, f"{self.output_dir}/as_of={as_of}")
