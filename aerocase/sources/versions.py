"""Tables that change at once for all who read them.

Layout under one location::

    versions/<version>-<id>/           what each change added to and took from which table
    <table>/run=<id>/...               the rows of one write, never changed afterwards

A write goes to a folder of its own, where nobody looks yet. A change, of one table
or of several together, is published by one small file under ``versions``, which
Spark's commit makes visible as a whole. A stopped write therefore leaves the old
tables as they were, and every earlier version stays readable.

Rows that a load may later replace as a unit are stored by ``load_batch``, and a
version names the batches that belong to it. Folders that no version names any more
are kept; nothing here deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocase.sources.schemas import LOAD_BATCH

LOG = "versions"
_LOG_FIELDS = "version bigint, table_name string, run string, batch string, rows bigint, live boolean, fields string, restored bigint"


class Tables:
    """The tables under a location as of one version, by default the current one."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark, self.location = spark, location
        entries = self._entries()
        self.versions = sorted({e["version"] for e in entries})
        self.restored = {e["version"]: e["restored"] for e in entries if e["restored"] is not None}
        self.version = (self.versions or [-1])[-1] if version is None else version
        self._rows: dict[str, dict[tuple, int]] = defaultdict(dict)  # of each live part: (run, batch)
        self._left: dict[str, set] = defaultdict(set)  # parts that are not live
        self._fields: dict[str, str] = {}
        for e in sorted(entries, key=lambda e: (e["version"], e["live"])):
            if e["version"] <= self.version and e["table_name"] is not None:
                self._set(e["table_name"], (e["run"], e["batch"]), e["rows"], e["live"], e["fields"])

    def _entries(self) -> list:
        try:
            log = self.spark.read.schema(_LOG_FIELDS).option("recursiveFileLookup", True).parquet(f"{self.location}/{LOG}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return log.collect()

    def _set(self, table: str, part: tuple, rows: int, live: bool, fields: str | None) -> None:
        if live:
            self._rows[table][part] = rows
            self._left[table].discard(part)
        else:
            self._rows[table].pop(part, None)
            self._left[table].add(part)
        if fields:
            self._fields[table] = fields

    def __contains__(self, table: str) -> bool:
        return table in self._fields

    def rows(self, table: str) -> int:
        """Number of rows, known without reading them."""
        return sum(self._rows[table].values())

    def batches(self, table: str) -> dict[str, int]:
        """Rows of each load batch that has any."""
        found: dict[str, int] = defaultdict(int)
        for (_, batch), rows in self._rows[table].items():
            if rows:
                found[batch or ""] += rows
        return dict(found)

    def read(self, table: str, *more: Column) -> DataFrame:
        """A table's rows; without any, an empty one with its columns.

        ``more`` are columns such as those of ``_metadata``, which only stored rows have.
        """
        schema = T.StructType.fromJson(json.loads(self._fields[table]))
        runs = sorted({run for (run, _), rows in self._rows[table].items() if rows})
        if not runs:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.location}/{table}"
        found = self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/run={r}" for r in runs])
        left = defaultdict(list)
        for run, batch in self._left[table]:
            if run in runs and batch is not None:
                left[run].append(batch)
        for run, batches in left.items():  # partition columns, so these folders are not read
            found = found.where((F.col("run") != run) | F.col(LOAD_BATCH).isNull() | ~F.col(LOAD_BATCH).isin(batches))
        return found.select(*schema.names, *more)


class Change(Tables):
    """A new version in the making: reads as it will be, and shows to others once published."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._log: dict[tuple, tuple] = {}

    def _mark(self, table: str, part: tuple, rows: int, live: bool, fields: str | None = None) -> None:
        self._set(table, part, rows, live, fields)
        known = self._log.get((table, *part), (0, False, None))[2]
        self._log[table, *part] = (rows, live, fields or known)

    def add(self, table: str, df: DataFrame, partition_by: list[str] | None = None, show: bool = True) -> dict[str, int]:
        """Write rows beside those that the table has; returns the rows of each load batch.

        ``partition_by`` names folder columns; Spark first gathers the rows so that
        the number of files follows their size. With ``show=False`` the batches
        wait until :meth:`show`.
        """
        run = uuid.uuid4().hex[:12]
        folder, fields = f"{self.location}/{table}/run={run}", df.schema.json()
        if partition_by:
            df.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by).parquet(folder)
        else:
            df.write.parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        batches = {None: 0}
        if partition_by and LOAD_BATCH in partition_by:
            batches |= {r[0]: r[1] for r in written.groupBy(LOAD_BATCH).count().collect()}
        else:
            batches[None] = written.count()
        for batch, rows in batches.items():
            self._mark(table, (run, batch), rows, show or not rows, fields)
        self._waiting = {(table, batch or ""): ((run, batch), rows) for batch, rows in batches.items()} if not show else {}
        return {batch or "": rows for batch, rows in batches.items() if rows}

    def show(self, table: str, batch: str) -> None:
        """Make a batch that :meth:`add` wrote, and still holds back, part of the table."""
        if (table, batch) in self._waiting:
            part, rows = self._waiting.pop((table, batch))
            self._mark(table, part, rows, True)

    def drop(self, table: str, batches: list[str] | None = None) -> None:
        """Take load batches, by default everything, out of a table."""
        for part, rows in list(self._rows[table].items()):
            if batches is None or (part[1] or "") in batches:
                self._mark(table, part, rows, False)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> dict[str, int]:
        """Write a table anew."""
        before = list(self._rows[table].items())
        batches = self.add(table, df, partition_by)
        for part, rows in before:
            self._mark(table, part, rows, False)
        return batches

    def restore(self, version: int) -> None:
        """Give every table the rows that it had in an earlier version."""
        if version not in self.versions:
            raise ValueError(f"{self.location} has no version {version}")
        earlier = Tables(self.spark, self.location, version)
        for table in list(self._fields):
            now, then = dict(self._rows[table]), dict(earlier._rows[table])
            for part in now.keys() - then.keys():
                self._mark(table, part, now[part], False)
            for part in then.keys() - now.keys():
                self._mark(table, part, then[part], True)
            if table in earlier and self._fields[table] != earlier._fields[table]:
                self._log[table, "", None] = (0, False, earlier._fields[table])
        self._log[None, None, None] = (None, False, None, version)

    def publish(self) -> int:
        """Show the new version to all readers; returns its number."""
        version = self.version + 1
        log = [(version, *part, *(*entry, None)[:4]) for part, entry in self._log.items()]
        self.spark.createDataFrame(log, _LOG_FIELDS).coalesce(1).write.parquet(f"{self.location}/{LOG}/{version:08d}-{uuid.uuid4().hex[:12]}")
        self.version, self._log = version, {}
        self.versions.append(version)
        return version
