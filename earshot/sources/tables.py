"""Catalog tables backed by plain columnar files, with full overwrites that never mix old and new rows."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from earshot.functions.times import is_in_dates
from earshot.runtime import (
    get_compression_codec,
    parallelize_small_writes,
    generate_unique_token,
)
from earshot.schemas import TableSpec
from earshot.sources.folders import Folder, WorkFolder, escape_glob

_SUCCESS_MARKER = "_SUCCESS"
_UNCOMMITTED_FOLDER = "_temporary"
_STREAM_METADATA_FOLDER = "_spark_metadata"
_REVISION_MARKER = "_revision"
_LOCATION_PROPERTY = "earshot.location"
_SCHEMA_PROPERTY = "earshot.shape"
_EMPTY_REVISION = "empty"
_COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"

# A query running against one version survives _RETAINED_VERSIONS - 1 full overwrites by the same writer.
_RETAINED_VERSIONS = 3


def quote_name(name: str) -> str:
    """Quote and escape a string as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str) -> str:
    """Quote and escape a string as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_ddl(df: DataFrame, columns: Iterable[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{quote_name(column)} {types[column]}" for column in columns)


def infer_table_spec(
    spark: SparkSession, layer: str, folder: Folder, file_format: str
) -> TableSpec | None:
    """Infer a table's spec from the files of its latest version. Return None if there are no files."""
    if not (versions := folder.children_with(_SUCCESS_MARKER)):
        return None
    latest = folder.child(versions[-1])
    if not spark.read.load(
        escape_glob(latest.path), file_format, "unread int"
    ).inputFiles():
        return None
    partition_by = next(
        (name.partition("=")[0] for name in latest.children() if "=" in name), None
    )
    types = dict(spark.read.load(escape_glob(latest.path), file_format).dtypes)
    return TableSpec(layer, folder.path.rpartition("/")[2], "", types, partition_by)


class Table:
    """A versioned warehouse table. Concurrent writers are not supported.

    Each full overwrite goes to a new numbered folder, and the catalog entry is repointed once the write completes.
    A session without the entry restores it from the folders, so no metastore is required. A table or view of the
    same name that is managed by another tool can be read, but is never written to or dropped.

    Repointing is atomic for an unpartitioned table whose schema is unchanged. Spark's catalog has no atomic swap
    for the other cases: the table name is briefly missing between two renames, so a reader may have to retry.

    A writer that overwrites the table repeatedly, such as a stream, deletes its own outdated versions. Versions
    from earlier runs are left to the owner's retention policy; `versions` lists them.

    Every write records a *revision*, a token that identifies the table's contents. A derived table inherits its
    source's revision, which lets later jobs check whether it is up to date.

    Writes shuffle rows by date. Pass ``gathered`` to skip the shuffle if each date is already clustered in a few tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        database: str,
        folder: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{quote_name(database)}.{spec.name}"
        self.folder = Folder(spark, folder)
        self.file_format = file_format
        self._registered: str | None = None
        self._written: list[WorkFolder] = []

    def versions(self) -> list[str]:
        """List the folders of all committed versions, oldest first. Only the last is in use."""
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.children_with(_SUCCESS_MARKER)
        ]

    def unused_folders(self) -> list[str]:
        """List all version folders except the current one, including any left uncommitted by a killed writer."""
        version_paths = (
            f"{self.folder.path}/{name}"
            for name in self.folder.children()
            if name[0].isdigit()
        )
        return sorted(set(version_paths) - {self.location()})

    def location(self) -> str | None:
        """Sync the catalog entry and return the current folder, or None if this library has not created the table."""
        versions = self.versions()
        if not versions:
            return None
        if versions[-1] != self._registered and versions[-1] != self._properties().get(
            _LOCATION_PROPERTY
        ):
            self._register(versions[-1], self._stored_columns(versions[-1]))
        self._registered = versions[-1]
        return versions[-1]

    def own_location(self) -> str:
        """Like `location`, but raise instead of returning None, to protect tables managed by other tools."""
        location = self.location()
        if location is None:
            raise ValueError(f"{self.name} has not been declared in {self.folder.path}")
        return location

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, or only the partitions for ``dates``, with the declared columns first and in spec order."""
        if self.is_fed_by_stream():
            self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        declared_columns = [
            column for column in self.spec.columns if column in df.columns
        ]
        extra_columns = [
            quote_name(column)
            for column in df.columns
            if column not in declared_columns
        ]
        df = df.select(*declared_columns, *extra_columns)
        return (
            df
            if dates is None
            else df.filter(is_in_dates(self.spec.partition_by, dates))
        )

    def partitions(self) -> list[date]:
        """Return the sorted partition dates in the catalog, including partitions that have been emptied."""
        self.location()
        partition_values = (
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return sorted(
            date.fromisoformat(value)
            for value in partition_values
            if value[:1].isdigit()
        )

    def file_sizes(self) -> DataFrame:
        """Return the file count (``files``) and total size (``bytes``) per date, without reading file contents."""
        partition_column = self.spec.partition_by
        files = self.spark.read.load(escape_glob(self.own_location()), "binaryFile")
        partition_date = (
            regexp_extract("path", f"/{partition_column}=([^/]*)/[^/]*$", 1)
            .try_cast("date")
            .alias(partition_column)
        )
        return files.groupBy(partition_date).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def latest_date(self) -> date | None:
        """Return the date of the latest non-empty partition, using the catalog to avoid a full scan."""
        return next(
            (
                day
                for day in reversed(self.partitions())
                if not self.read([day]).isEmpty()
            ),
            None,
        )

    def revision(self) -> str | None:
        """Return the current revision token, or None if this library has not created the table."""
        location = self.location()
        if location is None:
            return None
        version = Folder(self.spark, location)
        if not version.read_text(_REVISION_MARKER):
            # A writer was interrupted while recording the revision. A new token marks all derived tables as stale.
            version.write_text(_REVISION_MARKER, generate_unique_token())
        return version.read_text(_REVISION_MARKER)

    def set_revision(self, revision: str) -> None:
        Folder(self.spark, self.own_location()).write_text(_REVISION_MARKER, revision)

    def declare(self) -> Table:
        """Create an empty table if it does not exist."""
        if self.location() is None and not self.spark.catalog.tableExists(self.name):
            self.clear()
        return self

    def clear(self) -> None:
        """Create or replace the table with no rows and the declared schema."""
        with self._next_version(self.spec.ddl, _EMPTY_REVISION) as version:
            version.write_text(_SUCCESS_MARKER)

    def replace(
        self, df: DataFrame, revision: str | None = None, gathered: bool = False
    ) -> None:
        """Overwrite all data, partitions and the schema. ``df`` may read this table; a failure leaves it unchanged."""
        schema_ddl = _build_ddl(df, df.columns)
        with self._next_version(
            schema_ddl, revision or generate_unique_token()
        ) as version, self._writer(df, gathered) as writer:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.option(
                "compression", get_compression_codec(self.spark, self.file_format)
            )
            writer.save(
                version.path, self.file_format, "append", self.spec.partition_by
            )

    def append(
        self, df: DataFrame, revision: str | None = None, gathered: bool = False
    ) -> None:
        """Append rows with schema evolution: new columns are added, and columns missing from ``df`` are null."""
        self._insert(df, revision, gathered, overwrite=False)

    def overwrite_partitions(
        self, df: DataFrame, revision: str | None = None, gathered: bool = False
    ) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        if self.spec.partition_by is None:
            raise ValueError(f"{self.name} has no partitions")
        self._insert(df, revision, gathered, overwrite=True)

    def empty_partitions(self, dates: Iterable[date]) -> None:
        """Truncate the partitions for the given dates."""
        self.own_location()
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(self.read().columns) - 1))} WHERE false"
        )
        for day in set(dates).intersection(self.partitions()):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({self.spec.partition_by} = '{day}') {empty_query}"
            )

    def remove_own_outdated_versions(self) -> None:
        """Delete this writer's superseded versions immediately, even if a query is still reading one."""
        while len(self._written) > 1:
            self._written.pop(0).remove()

    def recover(self) -> None:
        """Make the table safe to write to again after a writer was killed.

        The new catalog entry picks up partitions that the writer had committed but not yet registered. It also gets a
        new attempt ID, without which Hadoop would publish that writer's finished task output with the next write.
        """
        location = self.own_location()
        existing_df = self.spark.table(self.name)
        self._register(location, _build_ddl(existing_df, existing_df.columns))

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once, using the commit log of Spark's file sink.

        Readers then see only the files in that log, so the stream must be the table's only writer from the start.
        """
        aligned_df = self.declare().align(stream_df)
        if not self.is_fed_by_stream() and not self.read().isEmpty():
            raise ValueError(
                f"{self.name} holds rows of batch jobs, which a stream's commit log would hide"
            )
        return aligned_df.writeStream.format(self.file_format).option(
            "path", self.location()
        )

    def is_fed_by_stream(self) -> bool:
        location = self.location()
        return location is not None and Folder(self.spark, location).has(
            _STREAM_METADATA_FOLDER
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Add any new columns in ``df`` to the table schema, and return ``df`` with exactly the table's columns."""
        self.own_location()
        existing_columns = {
            column.lower() for column in self.spark.table(self.name).columns
        }
        new_columns = [
            column for column in df.columns if column.lower() not in existing_columns
        ]
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{_SCHEMA_PROPERTY}')"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_build_ddl(df, new_columns)})"
            )
        input_columns = {
            column.lower(): col(quote_name(column)) for column in df.columns
        }
        table_dtypes = self.spark.table(self.name).dtypes
        null_columns = {
            name.lower(): lit(None).cast(data_type)
            for name, data_type in table_dtypes
            if name.lower() not in input_columns
        }
        return df.select(
            [
                (input_columns | null_columns)[name.lower()].alias(name)
                for name, _ in table_dtypes
            ]
        )

    def _insert(
        self, df: DataFrame, revision: str | None, gathered: bool, overwrite: bool
    ) -> None:
        """Write in place. Record ``revision`` only on success; if it is None, invalidate the old one before writing."""
        if self.is_fed_by_stream():
            raise ValueError(
                f"{self.name} is fed by a stream, whose commit log would hide rows of batch jobs"
            )
        if Folder(self.spark, self.own_location()).has(_UNCOMMITTED_FOLDER):
            self.recover()
        df = self.align(df)
        if revision is None:
            self.set_revision(generate_unique_token())
        # A micro-batch runs in its own session, which caches table locations and file listings separately.
        df.sparkSession.catalog.refreshTable(self.name)
        try:
            with self._writer(df, gathered) as writer:
                writer.insertInto(self.name, overwrite=overwrite)
        finally:
            self.spark.catalog.refreshTable(self.name)
        if revision is not None:
            self.set_revision(revision)

    @contextmanager
    def _writer(self, df: DataFrame, gathered: bool) -> Iterator[DataFrameWriter]:
        """Yield a writer that rebalances by date if needed, avoiding small files but splitting large dates across tasks."""
        if self.spec.partition_by is None or gathered:
            yield df.write
        else:
            with parallelize_small_writes(df.sparkSession):
                yield df.hint("rebalance", self.spec.partition_by).write

    def _properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _refuse_foreign(self) -> None:
        if (
            not self._registered
            and self.spark.catalog.tableExists(self.name)
            and _LOCATION_PROPERTY not in self._properties()
        ):
            raise ValueError(
                f"{self.name} belongs to another tool and will not be replaced"
            )

    @contextmanager
    def _next_version(self, schema_ddl: str, revision: str) -> Iterator[Folder]:
        """Yield a new folder that sorts after all committed versions, and make it current if the block succeeds."""
        self._refuse_foreign()
        version_names = self.folder.children_with(_SUCCESS_MARKER)
        version_number = (
            int(version_names[-1].partition("-")[0]) + 1 if version_names else 1
        )
        # The token prevents name collisions with folders left by failed attempts.
        version = WorkFolder(
            self.folder, f"{version_number:09d}-{generate_unique_token()}"
        )
        try:
            version.write_text(_REVISION_MARKER, revision)
            yield version
        except Exception:
            version.remove()
            raise
        self._register(version.path, schema_ddl)
        self._written.append(version)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).remove()

    def _stored_columns(self, location: str) -> str:
        """Return the merged schema of the folder's files as DDL, or the declared schema if none are committed."""
        load = partial(self.spark.read.load, escape_glob(location), self.file_format)
        try:
            existing_df = load(mergeSchema=True)
        except AnalysisException:
            if load(self.spec.ddl).inputFiles():
                raise
            return self.spec.ddl
        return _build_ddl(existing_df, existing_df.columns)

    def _register(self, location: str, schema_ddl: str) -> None:
        """Point the catalog entry at ``location``, with a new attempt ID for subsequent writes."""
        self._refuse_foreign()
        attempt_option = f"'{_COMMIT_ATTEMPT_KEY}' = '{secrets.randbits(31)}'"
        location_property = f"'{_LOCATION_PROPERTY}' = {quote_sql_literal(location)}"
        if self._can_move_in_place(schema_ddl):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({attempt_option})"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_literal(location)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({location_property})"
            )
        else:
            # Build the entry under a staging name so readers never see it without its partitions.
            staging_name = f"{self.name}_{generate_unique_token()}"
            partition_clause = (
                f"PARTITIONED BY ({self.spec.partition_by})"
                if self.spec.partition_by
                else ""
            )
            compression = quote_sql_literal(
                get_compression_codec(self.spark, self.file_format)
            )
            self.spark.sql(
                f"CREATE TABLE {staging_name} ({schema_ddl}) USING {self.file_format} "
                f"OPTIONS (partitionOverwriteMode 'dynamic', compression {compression}, {attempt_option}) {partition_clause} "
                f"COMMENT {quote_sql_literal(self.spec.comment)} LOCATION {quote_sql_literal(location)} "
                f"TBLPROPERTIES ({location_property}, '{_SCHEMA_PROPERTY}' = '{self._shape(schema_ddl)}')"
            )
            if self.spec.partition_by:
                self.spark.catalog.recoverPartitions(staging_name)
            self._take_name(staging_name)
        self._registered = location

    def _shape(self, schema_ddl: str) -> str:
        """Return a checksum of the table definition: schema, partition column, comment and file format."""
        return sha256(
            repr(
                [
                    schema_ddl,
                    self.spec.partition_by,
                    self.spec.comment,
                    self.file_format,
                ]
            ).encode()
        ).hexdigest()

    def _can_move_in_place(self, schema_ddl: str) -> bool:
        return self.spec.partition_by is None and self._properties().get(
            _SCHEMA_PROPERTY
        ) == self._shape(schema_ddl)

    def _take_name(self, staging_name: str) -> None:
        """Rename the staging table to this table's name, rolling back to the previous entry on failure."""
        backup_name = (
            f"{staging_name}_retired"
            if self.spark.catalog.tableExists(self.name)
            else None
        )
        if backup_name:
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
        try:
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {self.name}")
        except Exception:
            if backup_name:
                self.spark.sql(f"ALTER TABLE {backup_name} RENAME TO {self.name}")
            self.spark.sql(f"DROP TABLE {staging_name}")
            raise
        if backup_name:
            self.spark.sql(f"DROP TABLE {backup_name}")
