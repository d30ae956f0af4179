"""Tables that are published together, by one pointer.

Data is written first, in segments: ``<root>/<table>/segment=<token>``. A release is one row of
``<root>/releases`` that names the segments of every table. Adding this row is a single file appearing, so the
tables change together or not at all: a load that dies at any moment leaves the earlier release whole, and
segments that no release names are never read. Nothing written is changed or deleted.

Library code reads the segments of the current release directly. Other readers use one view per table, which
finds its segments through the same row when a query is planned; their definitions stay the same from release
to release. One load may publish at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarstar.session import COMPRESSION, new_run_id, path_join, warehouse_root

RELEASE_DDL = "release bigint, segments map<string, array<string>>"


class ReleasedTables:
    """A set of tables with fixed columns, read and published as a whole.

    ``schemas`` maps each table to its columns. Tables in ``internal`` belong to the releases but get no view.
    Between two releases an object writes at most one segment of each table.
    """

    def __init__(self, spark: SparkSession, schemas: Mapping[str, str], database: str, root: str | None = None,
                 internal: Sequence[str] = ()):
        self.spark = spark
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        self.database = database
        self.root = (root or path_join(warehouse_root(spark), database)).rstrip("/")
        self.internal = set(internal)
        self._next_segment()

    def _next_segment(self) -> None:
        # The letter keeps a token of digits alone from being taken for a number.
        self.token = f"s{new_run_id()}"

    def path(self, name: str, segment: str | None = None) -> str:
        return path_join(self.root, name, f"segment={segment or self.token}")

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write this load's segment of ``name``; readers see it once a release names it."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields]
        df.select(*columns).write.mode("errorifexists").partitionBy(*partition_by).parquet(self.path(name), compression=COMPRESSION)
        return self.token

    def read(self, name: str, segments: Sequence[str]) -> DataFrame:
        """The rows of these segments of ``name``; no rows without segments."""
        schema = self.schemas[name]
        parts = [self.spark.read.schema(schema).parquet(self.path(name, s)).select(*schema.names) for s in segments]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def written(self, name: str) -> DataFrame:
        """This load's own segment of ``name``."""
        return self.read(name, [self.token])

    def current(self) -> tuple[int, dict[str, list[str]]]:
        """Number and segments of the current release; 0 and none if nothing was published."""
        try:
            releases = self.spark.read.schema(RELEASE_DDL).parquet(path_join(self.root, "releases"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        latest = releases.orderBy(F.desc("release")).first()
        return (latest["release"], latest["segments"]) if latest else (0, {})

    def table(self, name: str) -> DataFrame:
        """The published rows of ``name``."""
        return self.read(name, self.current()[1].get(name, []))

    def tables(self) -> dict[str, DataFrame]:
        """All published tables of one and the same release, but for internal ones."""
        segments = self.current()[1]
        return {name: self.read(name, segments.get(name, [])) for name in self.schemas if name not in self.internal}

    def publish(self, replace: Sequence[str] = (), add: Sequence[str] = (), keep: bool = True) -> int:
        """Make a new release current; returns its number.

        This load's segments replace those of the tables in ``replace`` and join those of the tables in ``add``.
        All other tables stay as they are, or are left out if ``keep`` is false.
        """
        number, segments = self.current()
        segments = (segments if keep else {}) | {name: [self.token] for name in replace} | {name: [*segments.get(name, []), self.token] for name in add}
        if number == 0:
            self._point(0, {})  # views need the table of releases
        self._define_views(segments)
        self._point(number + 1, segments)
        self._next_segment()
        return number + 1

    def _point(self, number: int, segments: dict[str, list[str]]) -> None:
        row = self.spark.createDataFrame([(number, segments)], RELEASE_DDL)
        row.coalesce(1).write.mode("append").parquet(path_join(self.root, "releases"))

    def _define_views(self, segments: Mapping[str, Sequence[str]]) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name in segments:
            if name not in self.internal:
                self._define_view(name)

    def _define_view(self, name: str) -> None:
        view = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(view) and self.spark.catalog.getTable(view).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {view}")
        columns = ", ".join(f"`{c}`" for c in self.schemas[name].names)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path_join(self.root, name)}`
            WHERE array_contains((SELECT max_by(segments, release) FROM parquet.`{path_join(self.root, 'releases')}`)['{name}'], segment)""")
