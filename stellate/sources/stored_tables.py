"""Stored tables that runs append to or replace, and that stay readable when a run fails.

Every write goes into a new folder of its own. Only when all its files are there, a
log entry makes it part of the table: one small file, so it appears as a whole or
not at all. What a failed run left behind is never read. An entry names its run,
and a run that is repeated finds its entry and adds nothing twice.

One writer at a time; any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_LOG = "number long, run string, replaces boolean, folder string"


class StoredTable:
    """The table at ``path``. A table that was never written reads as None."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def history(self) -> list[Row]:
        """All writes, oldest first: number, run, replaces, folder. As many rows as there were runs."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return log.orderBy("number").collect()

    def has(self, run: str) -> bool:
        return any(entry.run == run for entry in self.history())

    def read(self) -> DataFrame | None:
        """The rows of the last replacement and of everything appended since."""
        live: list[str] = []
        for entry in self.history():
            live = [entry.folder] if entry.replaces else [*live, entry.folder]
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in live]) if live else None

    def _write(self, rows: DataFrame, run: str, replaces: bool) -> None:
        history = self.history()
        if any(entry.run == run for entry in history):
            return
        folder = f"rows/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        number = history[-1].number + 1 if history else 1
        self.spark.createDataFrame([(number, run, replaces, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def append(self, rows: DataFrame, run: str) -> None:
        """Add ``rows``, unless ``run`` has written to this table before."""
        self._write(rows, run, False)

    def replace(self, rows: DataFrame, run: str) -> None:
        """Put ``rows`` in place of all earlier ones, unless ``run`` has written to this table before.

        ``rows`` may come from the table itself; the old rows stay readable until the new ones are complete.
        """
        self._write(rows, run, True)
