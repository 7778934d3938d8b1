"""Input table locations and their batch and streaming readers."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchloom.functions.dates import timestamp_literal
from touchloom.sources.file_system import get_fs_and_path
from touchloom.sources.schemas import (
    INPUT_COLUMNS,
    InputError,
    conform_to_schema,
    get_schema_ddl,
)

Location = str | DataFrame


class Inputs:
    """A job's input tables, each validated against its declared schema on read.

    A location is a path (any string containing ``/``), a catalog table name, or a DataFrame.
    Only the tables that a job reads need a location.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: dict[str, Location],
        file_format: str = "parquet",
    ):
        if unknown_tables := sorted(set(locations) - set(INPUT_COLUMNS)):
            raise InputError(
                f"Unknown input tables {unknown_tables}; expected some of {list(INPUT_COLUMNS)}"
            )
        self.spark = spark
        self._locations = dict(locations)
        self._file_format = file_format

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Inputs:
        """Create inputs from the files or subdirectories in ``folder``, named like ``ads.parquet``."""
        root = str(folder).rstrip("/")
        return cls(
            spark,
            {table: f"{root}/{table}.{file_format}" for table in INPUT_COLUMNS},
            file_format,
        )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        """Return ``source`` if it is already an ``Inputs``; otherwise treat it as a directory of Parquet tables."""
        return source if isinstance(source, Inputs) else cls.in_folder(spark, source)

    @cached_property
    def identity(self) -> str:
        """A key shared only by inputs that read the same tables. Unique per instance if any location is a DataFrame."""
        source_ids = {
            table: loc if isinstance(loc, str) else uuid.uuid4().hex
            for table, loc in self._locations.items()
        }
        return repr((self._file_format, sorted(source_ids.items())))

    def replace(self, **locations: Location) -> Inputs:
        """Return a copy with the given table locations overridden."""
        return Inputs(self.spark, {**self._locations, **locations}, self._file_format)

    def loaded_between(self, start: datetime | None, end: datetime | None) -> Inputs:
        """Return an incremental batch, with ads and attribution filtered to ``start <= loaded_ts < end``.

        A bound of ``None`` leaves that side unbounded. The other tables have no load timestamp and are not filtered.
        """
        loaded_ts = F.col("loaded_ts")
        start_cond = loaded_ts >= timestamp_literal(start) if start else F.lit(True)
        end_cond = loaded_ts < timestamp_literal(end) if end else F.lit(True)
        return self.replace(
            **{
                table: self.read(table).filter(start_cond & end_cond)
                for table in ("ads", "attribution")
            }
        )

    def read(self, table: str, *, complete: bool = False) -> DataFrame:
        """Read the full table. If ``complete`` is true, its metadata columns are also required."""
        try:
            return conform_to_schema(self._open(table), table, complete=complete)
        except AnalysisException as error:
            raise InputError(f"Input table {table} cannot be read: {error}") from error

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read the table as a stream of the files added to it. ``options`` are passed to Spark's file source."""
        location = self._location(table)
        if isinstance(location, DataFrame):
            return conform_to_schema(location, table, complete=True)
        reader = self.spark.readStream.options(**options)
        if _is_path(location):
            stream_df = reader.load(
                _to_stream_glob(self.spark, location),
                self._file_format,
                self._stream_schema(table),
            )
        else:
            stream_df = reader.table(location)
        return conform_to_schema(stream_df, table, complete=True)

    def _location(self, table: str) -> Location:
        if table not in self._locations:
            raise InputError(f"No location was given for input table {table}")
        return self._locations[table]

    def _stream_schema(self, table: str) -> StructType | str:
        """Infer the schema from existing files, falling back to the declared schema if there are none yet."""
        try:
            return self._open(table).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return get_schema_ddl(table)

    def _open(self, table: str) -> DataFrame:
        # Infer the schema from the source: an explicit schema would silently read missing columns as nulls.
        location = self._location(table)
        if isinstance(location, DataFrame):
            return location
        if _is_path(location):
            return self.spark.read.load(location, self._file_format)
        self.spark.catalog.refreshTable(location)
        return self.spark.table(location)


Source = str | Inputs


def _is_path(location: str) -> bool:
    return "/" in location


def _to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the streaming file source accepts globs but not single files."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}" if file_system.isFile(hadoop_path) else path
