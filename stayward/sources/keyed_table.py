"""A Parquet table with one row per key and atomic updates, so readers never see a partial write."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stayward.functions.bounded import create_local_df
from stayward.functions.ordering import get_latest_per_group
from stayward.session import union_all
from stayward.sources.files import list_directory, write_text
from stayward.sources.tables import write_table

_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of versioned Parquet directories. Supports only one writer at a time.

    A version becomes visible once its commit marker exists. An upsert writes only the changed rows, so its cost
    scales with the batch rather than the table. Once a read has to merge ``most_versions`` directories, the next
    upsert compacts the table. A writer lists the commit markers once and then tracks its own commits in memory.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    most_versions: int = 16

    @cached_property
    def _known_versions(self) -> list[int]:
        return self._current_versions()

    def last_version(self) -> int:
        """Return the latest committed version known to this writer, or -1 if the table was never written."""
        return max(self._known_versions, default=-1)

    def read(self) -> DataFrame:
        return self._newest_rows(
            [self._read_version(version) for version in self._current_versions()]
        )

    def superseded_paths(self) -> list[str]:
        """List obsolete version directories and commit markers. They can be deleted once no reader is using them."""
        min_version = min(self._current_versions(), default=0)
        markers = [
            name
            for name in list_directory(self.spark, f"{self.path}/commits")
            if name < f"{min_version:012d}"
        ]
        return [
            f"{self.path}/{name}"
            for marker in markers
            for name in (marker.partition(".")[0], f"commits/{marker}")
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from ``read()``."""
        self._commit(df, self.last_version() + 1, _WHOLE)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` as ``version``. Keys must be unique, and the version must be newer than all stored ones."""
        versions = self._known_versions
        if versions and version <= versions[-1]:
            raise ValueError(
                f"Version {version} is not newer than version {versions[-1]} of {self.path}."
            )
        if len(versions) < self.most_versions:
            self._commit(df, version, _CHANGES)
        else:
            self._commit(
                self._newest_rows([*map(self._read_version, versions), df]),
                version,
                _WHOLE,
            )

    def _current_versions(self) -> list[int]:
        versions: list[int] = []
        for marker in list_directory(self.spark, f"{self.path}/commits"):
            version, _, commit_type = marker.partition(".")
            if commit_type == _WHOLE:
                versions = [int(version)]
            elif commit_type == _CHANGES:
                versions.append(int(version))
        return versions

    def _read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{version:012d}"
        )

    def _newest_rows(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(version_dfs) <= 1:
            return (
                version_dfs[0]
                if version_dfs
                else create_local_df(self.spark, [], self.schema)
            )
        indexed_dfs = [
            df.withColumn("_version", lit(index))
            for index, df in enumerate(version_dfs)
        ]
        return get_latest_per_group(
            union_all(indexed_dfs), self.key, ["_version"]
        ).drop("_version")

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        known_versions = self._known_versions
        write_table(
            df.to(StructType.fromDDL(self.schema)), f"{self.path}/{version:012d}"
        )
        write_text(self.spark, f"{self.path}/commits/{version:012d}.{commit_type}", "")
        if commit_type == _WHOLE:
            known_versions.clear()
        known_versions.append(version)
