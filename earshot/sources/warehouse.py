"""The bronze, silver and gold layers as catalog databases."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, explode, from_json, lit

from earshot.operators.reshape import union_by_name
from earshot.runtime import (
    run_concurrently,
    is_single_machine,
    scratch_folder,
    generate_unique_token,
)
from earshot.schemas import (
    BRONZE_EPISODES,
    BRONZE_EVENTS,
    BRONZE_USERS,
    CORE_TABLES,
    TableSpec,
)
from earshot.sources.folders import Folder
from earshot.sources.tables import (
    Table,
    quote_name,
    quote_sql_literal,
    infer_table_spec,
)


class Layers(NamedTuple):
    """The database name of each layer."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


class BronzeInputs(NamedTuple):
    """The three raw inputs of the silver layer."""

    events: DataFrame
    users: DataFrame
    episodes: DataFrame


class Warehouse:
    """Provides access to the tables of all three layers under ``root``, by default ``spark.sql.warehouse.dir``.

    ``file_format`` is one of Spark's built-in columnar formats: parquet or orc.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layers: Layers | None = None,
        file_format: str = "parquet",
    ):
        default_root = spark.conf.get("spark.sql.warehouse.dir")
        if (
            root is None
            and default_root.startswith("file:")
            and not is_single_machine(spark)
        ):
            raise ValueError(
                f"{default_root} may be local to one machine; name a folder that every executor can reach"
            )
        self.spark = spark
        self.root = Folder(spark, root or default_root).absolute_path()
        self.layers = layers or Layers()
        self.file_format = file_format
        self._databases: set[str] = set()
        self._tables: dict[tuple[str, str], Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique database names in the session's shared scratch folder."""
        token = generate_unique_token()
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            Layers(*(f"{layer}_{token}" for layer in Layers._fields)),
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the `Table` for ``spec``, creating its database if needed. The table itself is not created."""
        database = getattr(self.layers, spec.layer)
        folder = f"{self.root}/{database}"
        with self._lock:
            if database not in self._databases:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {quote_sql_literal(folder)}"
                )
                self._databases.add(database)
            table = self._tables.get((database, spec.name))
            if table is None or table.spec != spec:
                table = Table(
                    self.spark,
                    spec,
                    database,
                    f"{folder}/{spec.name}",
                    self.file_format,
                )
                self._tables[database, spec.name] = table
            return table

    def stored_tables(self) -> Iterator[Table]:
        """Yield every table found in the layer folders, including those declared only by other jobs."""
        for layer, database in self.layers._asdict().items():
            folder = Folder(self.spark, f"{self.root}/{database}")
            for name in folder.children():
                table = self._tables.get((database, name))
                if table is None and (
                    spec := infer_table_spec(
                        self.spark, layer, folder.child(name), self.file_format
                    )
                ):
                    table = self.table(spec)
                if (
                    table is not None
                    and table.spec.layer == layer
                    and table.location() is not None
                ):
                    yield table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def bronze(self) -> BronzeInputs:
        return BronzeInputs(
            self.read(BRONZE_EVENTS),
            self.read(BRONZE_USERS),
            self.read(BRONZE_EPISODES),
        )

    def declare(
        self, specs: Iterable[TableSpec] = CORE_TABLES, replace: bool = False
    ) -> None:
        """Create any missing databases and tables. With ``replace``, existing tables are recreated empty."""
        tables = map(self.table, specs)
        run_concurrently(
            self.spark, [table.clear if replace else table.declare for table in tables]
        )

    def describe(self, specs: Iterable[TableSpec] = CORE_TABLES) -> DataFrame:
        """Return one row per table column in the catalog, with its data type and whether it is a partition column."""
        metadata_schema = "columns array<struct<name: string, type: struct<name: string>>>, partition_columns array<string>"
        metadata_df = union_by_name(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.table(spec).declare().name} AS JSON"
            ).select(
                lit(spec.layer).alias("layer"),
                lit(spec.name).alias("table_name"),
                from_json("json_metadata", metadata_schema).alias("entry"),
            )
            for spec in specs
        )
        is_partition = coalesce(
            array_contains("entry.partition_columns", col("column.name")), lit(False)
        )
        return metadata_df.withColumn("column", explode("entry.columns")).select(
            "layer",
            "table_name",
            col("column.name").alias("column_name"),
            F.replace(
                col("column.type.name"), lit("timestamp_ltz"), lit("timestamp")
            ).alias("data_type"),
            is_partition.alias("is_partition"),
        )

    def checkpoint_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which is stored alongside the warehouse tables."""
        return f"{self.root}/{self.layers.silver}/checkpoints/{job_name}"
