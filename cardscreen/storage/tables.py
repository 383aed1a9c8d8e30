"""Versioned Parquet tables that jobs can overwrite and append to while others read them.

Every write goes to a new numbered folder and is committed once Spark writes the ``_SUCCESS``
marker. A failed job therefore leaves the table unchanged, and readers see a consistent snapshot.
Tables never delete files: ``superseded`` lists the folders that a retention policy may expire.
Each table supports one writer at a time.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from cardscreen.storage import catalog
from cardscreen.storage.files import Folder

# Versions per group ("shelf"). Each group after the first has its own subfolder, so finding the
# latest version only requires listing two folders.
VERSIONS_PER_SHELF = 1024

_VERSION_GROUP_PATTERN = re.compile(r"shelf(\d+)")
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-from(\d+)-?(.*)")


class Version(NamedTuple):
    """A write that supersedes earlier versions from ``first`` on. ``note`` is writer metadata."""

    number: int
    first: int
    note: str
    path: str


class Table:
    """A versioned table where each write is a full overwrite.

    If ``catalog_name`` is set, it is also registered as an external table over the current version.
    """

    partition_columns: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType,
        catalog_name: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.catalog_name = catalog_name
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.read_version(self.current())

    def read_version(self, version: Version | None) -> DataFrame:
        """Read the rows written by the given version."""
        return self._load([version.path] if version else [])

    def replace(self, rows: DataFrame, note: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, self._version_path(self.next_number(), first=1, note=note))
        self.declare()
        return self.read()

    def declare(self) -> None:
        """Register the table in the catalog if needed, and point it at the current version."""
        if self.catalog_name:
            version = self.current()
            folder = Folder(
                self.spark, version.path if version else f"{self.folder.path}/empty"
            )
            catalog.register_table(self.spark, self.catalog_name, self.layout, folder)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._live_versions(), None)

    def version(self, version_no: int) -> Version:
        """Return a committed version by number, provided no retention policy has expired it."""
        for version in self._attempts_on(version_no // VERSIONS_PER_SHELF):
            if version.number == version_no and self._is_complete(version):
                return version
        raise FileNotFoundError(
            f"{self.folder.path} no longer has version {version_no}"
        )

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return next((version.number for version in self._attempts()), 0) + 1

    def superseded(self) -> list[str]:
        """List folders that new readers will not use: replaced versions and aborted writes."""
        live_versions = list(self._live_versions())
        latest_no = live_versions[0].number if live_versions else 0
        live_paths = {version.path for version in live_versions}
        old_versions = sorted(
            version for version in self._attempts() if version.number < latest_no
        )
        return [
            version.path for version in old_versions if version.path not in live_paths
        ]

    def _shelves(self) -> list[int]:
        matches = filter(
            None, map(_VERSION_GROUP_PATTERN.fullmatch, self.folder.names())
        )
        return sorted({0, *(int(match[1]) for match in matches)}, reverse=True)

    def _shelf_path(self, group_no: int) -> str:
        return f"{self.folder.path}/shelf{group_no}" if group_no else self.folder.path

    def _attempts_on(self, group_no: int) -> list[Version]:
        folder = (
            Folder(self.spark, self._shelf_path(group_no)) if group_no else self.folder
        )
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, folder.names()))
        versions = [
            Version(int(m[1]), int(m[2]), m[3], f"{folder.path}/{m[0]}")
            for m in matches
        ]
        return sorted(versions, reverse=True)

    def _attempts(self) -> Iterator[Version]:
        """Iterate over all versions, including uncommitted ones, newest first."""
        return (
            version
            for group_no in self._shelves()
            for version in self._attempts_on(group_no)
        )

    def _is_complete(self, version: Version) -> bool:
        return self.folder.has(
            f"{version.path.removeprefix(self.folder.path)}/_SUCCESS"
        )

    def _live_versions(self) -> Iterator[Version]:
        """Yield the committed versions that have not been superseded, newest first."""
        superseded_from = math.inf
        for group_no in self._shelves():
            is_superseded = max(group_no * VERSIONS_PER_SHELF, 1) >= superseded_from
            for version in [] if is_superseded else self._attempts_on(group_no):
                if version.number < superseded_from and self._is_complete(version):
                    superseded_from = version.first
                    yield version

    def _version_path(self, version_no: int, first: int, note: str) -> str:
        name = f"v{version_no:08d}-from{first}" + (f"-{note}" if note else "")
        return f"{self._shelf_path(version_no // VERSIONS_PER_SHELF)}/{name}"

    def _write(self, rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
        typed_df = rows.selectExpr(
            [
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.layout
            ]
        )
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.file_format == "parquet":
            # IDs are long strings of digits, which the default codec compresses poorly.
            writer = writer.option("compression", "zstd")
        writer.save(path, self.file_format, mode, list(self.partition_columns) or None)

    def _load(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            return self.spark.range(1).select().to(self.layout.toNullable()).limit(0)
        df = self.spark.read.load(list(paths), self.file_format, self.layout, **options)
        return df.selectExpr(self.layout.names)


class MonthlyTable(Table):
    """A table partitioned by ``month``, where partitions are overwritten independently."""

    partition_columns = ("month",)

    def read(self) -> DataFrame:
        """Read each month partition from the latest version that wrote it."""
        paths_by_version: dict[str, list[str]] = {}
        for path in self.month_folders().values():
            paths_by_version.setdefault(path.rpartition("/")[0], []).append(path)
        dfs = [
            self._load(paths, basePath=base) for base, paths in paths_by_version.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self._load([])

    def replace_months(
        self, rows: DataFrame, note: str = "", even_if_empty: Iterable[date] = ()
    ) -> DataFrame:
        """Overwrite the partitions in ``rows`` and ``even_if_empty``, and return the full table."""
        version_no = self.next_number()
        version_folder = Folder(
            self.spark, self._version_path(version_no, version_no, note)
        )
        for month in even_if_empty:
            version_folder.make(f"month={month}")
        self._write(rows, version_folder.path, mode="append")
        self.declare()
        return self.read()

    def month_folders(self) -> dict[date, str]:
        """Return the current partition path for each month."""
        partition_paths: dict[date, str] = {}
        for version in self._live_versions():
            for name in Folder(self.spark, version.path).names():
                column, _, month = name.partition("=")
                if column == "month":
                    partition_paths.setdefault(
                        date.fromisoformat(month), f"{version.path}/{name}"
                    )
        return partition_paths

    def declare(self) -> None:
        """Register the table in the catalog if needed, and sync its partition locations."""
        if self.catalog_name:
            table_args = self.catalog_name, self.layout, self.folder
            with catalog.CATALOG_LOCK:
                catalog.register_partitioned_table(
                    self.spark, *table_args, "month", self.month_folders()
                )

    def superseded(self) -> list[str]:
        """List folders that new readers will not use, including overwritten month partitions."""
        live_paths = set(self.month_folders().values())
        partition_paths = [
            f"{version.path}/{name}"
            for version in self._live_versions()
            for name in Folder(self.spark, version.path).names()
            if name.startswith("month=")
        ]
        return super().superseded() + [
            path for path in partition_paths if path not in live_paths
        ]


def get_distinct_months(rows: DataFrame) -> list[date]:
    """Return the sorted distinct ``month`` values. Low cardinality makes them safe to collect."""
    return sorted(row.month for row in rows.select("month").distinct().collect())


def in_months(months: Iterable[date]) -> Column:
    """Build a predicate that checks whether ``month`` is in ``months``.

    Dates are passed as SQL literals, which also works for implausible years from bad data.
    """
    return col("month").isin([expr(f"DATE '{month}'") for month in months])
