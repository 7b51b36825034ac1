"""Typed access to the landed tables.

``Tables`` is the mapping from table name to DataFrame that every operator
takes.  It reads each table once, with its declared schema, and offers the
cleaned views most reports start from (one row per request id, canonical codes
and statuses).  How tables are joined is left to Spark, which knows their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from certloom.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_location(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists, else the folder ``<root>/<name>``."""
    path = table_path(root, name)
    try:
        spark.read.parquet(path).schema
        return path
    except AnalysisException:
        return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    A table is either ``<root>/<name>.parquet`` (a file or a folder) or a
    folder ``<root>/<name>`` of Parquet files.
    """
    reader = spark.read.schema((schemas.LANDED | schemas.LOGS)[name])
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException:
        return reader.parquet(f"{root.rstrip('/')}/{name}")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet folder and return a DataFrame read back from it.

    Reading the written copy cuts the lineage, so later steps of a workflow do
    not recompute the plan that produced it, and a lost executor only costs the
    tasks of the step that was running.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables(Mapping):
    """Lazily loaded, typed tables of one extract, keyed by table name."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._replaced = set(self._frames)
        #: Tables known to hold no copies of rows.
        self.unique: frozenset[str] = frozenset()

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced (for chained workflows)."""
        merged = {name: self[name] for name in self._frames if name not in frames}
        merged.update(frames)
        out = Tables(self.spark, self.root, merged)
        out._replaced = self._replaced | set(frames)
        out.unique = self.unique - set(frames)
        return out

    def with_unique_frames(self, **frames: DataFrame) -> "Tables":
        """Like ``with_frames``, for tables without copies of rows, which readers then don't look for."""
        out = self.with_frames(**frames)
        out.unique |= set(frames)
        return out

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in schemas.LANDED | schemas.LOGS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.root is not None:
            names |= set(schemas.LANDED)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))
