"""Read source files as unmodified, all-string rows with lineage columns.

``_source_file`` is the path of a row's input file, relative to the source directory. A file too large for a single
writer may arrive as a Hive-style partition directory of part files named ``file_name=<name>``; its rows use that
name as their source file.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    from_csv,
    get,
    input_file_name,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from earshot.functions.casts import cast_to_string
from earshot.functions.json_text import (
    last_index_of,
    extract_member_values,
    parse_json_object,
    extract_raw_members,
)
from earshot.operators.reshape import union_by_name, with_column_no_pushdown
from earshot.schemas import LINEAGE_COLUMNS
from earshot.sources.folders import Folder, escape_glob
from earshot.sources.tables import quote_name

CORRUPT_RECORD = "_corrupt_record"
OTHER_FIELDS = "_other_fields"

_RESERVED_COLUMNS = (*LINEAGE_COLUMNS, CORRUPT_RECORD, OTHER_FIELDS, "_uri", "_tail")
_PARTS_FOLDER_MARKER = "/file_name="
_PARENT_PATH_PATTERN = ".*/(?=file_name=)|.*/"


@dataclass(frozen=True)
class Lineage:
    """Settings for the lineage columns. ``base`` is a regex for the prefix to strip from each source file URI.

    If ``loaded_at`` is not set, the ingestion timestamp is the start time of the query or micro-batch.
    """

    base: str = _PARENT_PATH_PATTERN
    loaded_at: datetime | None = None

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        path: str,
        subdir: str = "",
        loaded_at: datetime | None = None,
    ) -> Lineage:
        """Record paths relative to ``path``, or to ``subdir`` for files inside it. A single file keeps its name.

        For a glob, the base is the directory before the first wildcard.
        """
        base_path = re.sub(r"[^/]*[*?\[{].*", "", Folder(spark, path).path_from_root())
        depth = len([segment for segment in base_path.split("/") if segment])
        return cls(
            f"[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{depth}}}/(?:{re.escape(subdir)}/)?|{_PARENT_PATH_PATTERN}",
            loaded_at,
        )


FILE_NAME_LINEAGE = Lineage()


def is_non_blank(line: Column) -> Column:
    """Return a predicate that is false for empty or whitespace-only lines."""
    return line.rlike(r"\S")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the data file URIs for a path or glob. Raises an error if the path does not exist."""
    return sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())


def read_file_metadata(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return the ``uri``, ``length`` and ``modified`` time of each non-empty file, without reading its contents."""
    files_df = spark.read.format("binaryFile").load(_to_escaped_paths(files))
    return files_df.select(
        input_file_name().alias("uri"),
        "length",
        col("modificationTime").alias("modified"),
    )


def compute_file_digests(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Compute a ``digest`` per ``uri``. Summing line hashes lets a file be split across tasks, but ignores line order."""
    lines_df = _read_lines(spark, files).withColumn("uri", input_file_name())
    return lines_df.groupBy("uri").agg(
        F.sum(xxhash64("value").cast("decimal(28)")).cast("string").alias("digest")
    )


def with_lineage(df: DataFrame, lineage: Lineage = FILE_NAME_LINEAGE) -> DataFrame:
    """Add the source file path ('' if none) and a single ingestion timestamp. Apply directly after the file scan."""

    def percent_decode(text: Column) -> Column:
        return when(
            text.contains("%"), url_decode(F.replace(text, lit("+"), lit("%2B")))
        ).otherwise(text)

    path, path_suffix = col("_uri"), col("_tail")
    is_part_file = octet_length(path_suffix) < octet_length(path)
    # The partition directory name is escaped twice: as a partition value, and again in the URI.
    file_name = percent_decode(
        substring_index(substring_index(path_suffix, "/part=", 1), "/part-", 1)
    )
    path_segments = [substring_index(path, _PARTS_FOLDER_MARKER, 1), file_name]
    source_file = substr(
        when(is_part_file, concat_ws("/", *path_segments)).otherwise(path), lit(2)
    )
    ingest_ts = (
        current_timestamp() if lineage.loaded_at is None else lit(lineage.loaded_at)
    )
    return (
        df.withColumn(
            "_uri", regexp_replace(input_file_name(), f"^(?:{lineage.base})", "/")
        )
        .withColumn("_uri", percent_decode(path))
        .withColumn("_tail", substring_index(path, _PARTS_FOLDER_MARKER, -1))
        .withColumns({"_source_file": source_file, "_ingest_ts": ingest_ts})
        .drop("_uri", "_tail")
    )


def to_bronze_rows(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Cast every column to string, preserving nulls, and add lineage columns."""
    renamed_df = df.toDF(*_deduplicate_column_names(df.columns))
    string_columns = [
        cast_to_string(col(quote_name(field.name)), field.dataType).alias(field.name)
        for field in renamed_df.schema
    ]
    return with_lineage(renamed_df.select(string_columns), Lineage(loaded_at=loaded_at))


def read_csv(
    spark: SparkSession,
    files: Sequence[str],
    expected_columns: Sequence[str] = (),
    lineage: Lineage = FILE_NAME_LINEAGE,
) -> DataFrame:
    """Read CSV files with headers into one row per data line, with ``expected_columns`` plus any other header columns.

    Spark applies a single header to all files in a scan, so files are grouped by header line and each group is
    scanned separately. Blank lines are skipped, empty and missing fields become null, and extra fields are dropped.
    """
    lineage = replace(
        lineage, loaded_at=lineage.loaded_at or datetime.now(timezone.utc)
    )
    empty_df = spark.range(0).select(
        [lit(None).cast("string").alias(column) for column in expected_columns]
    )
    dfs = [with_lineage(empty_df, lineage)]
    for (header, is_first_line), file_group in _group_files_by_header(
        spark, files
    ).items():
        column_names = _deduplicate_column_names(
            next(csv.reader([header.rstrip("\r")], escapechar="\\")),
            reserved=expected_columns,
        )
        df = spark.read.csv(
            _to_escaped_paths(file_group),
            StructType([StructField(name, StringType()) for name in column_names]),
            header=is_first_line,
            lineSep=None if header.endswith("\r") else "\n",
        )
        df = with_lineage(df, lineage)
        dfs.append(
            df
            if is_first_line
            else _drop_header_rows(df, column_names, header.rstrip("\r"))
        )
    return union_by_name(dfs)


def read_json_lines(
    spark: SparkSession,
    files: Sequence[str],
    field_mapping: Mapping[str, str] | None = None,
    lineage: Lineage = FILE_NAME_LINEAGE,
) -> DataFrame:
    """Read JSON Lines files into one row per line using `parse_json_lines`.

    Without ``field_mapping``, an extra pass discovers the top-level keys and creates a column for each.
    """
    lines_df = _read_lines(spark, files)
    return parse_json_lines(
        lines_df,
        _discover_fields(lines_df) if field_mapping is None else field_mapping,
        lineage,
    )


def parse_json_lines(
    lines_df: DataFrame,
    field_mapping: Mapping[str, str],
    lineage: Lineage = FILE_NAME_LINEAGE,
) -> DataFrame:
    """Parse a batch or stream of JSON lines, skipping blank ones. ``field_mapping`` maps top-level keys to column names.

    Values keep their original text, and duplicate keys resolve to the last value. Unmapped fields are collected in
    ``_other_fields``. A line that is not exactly one JSON object yields nulls, with its text in ``_corrupt_record``.
    Spark's JSON file reader would instead explode an array into several rows and silently drop trailing content.
    """
    line = col("value")
    members = col("_members")
    keys = col("_keys")
    with_lineage_df = with_lineage(lines_df.filter(is_non_blank(line)), lineage)
    parsed_df = with_column_no_pushdown(
        with_lineage_df, "_members", parse_json_object(line)
    ).withColumns(
        {"_keys": map_keys(members), "_texts": extract_member_values(line, members)}
    )
    mapped_keys = array(*map(lit, field_mapping)).cast("array<string>")
    unmapped_fields = F.filter(
        extract_raw_members(line),
        lambda _, index: ~array_contains(mapped_keys, get(keys, index)),
    )
    has_unmapped_fields = array_size(array_except(keys, mapped_keys)) > 0
    return parsed_df.select(
        *[
            get("_texts", last_index_of(keys, lit(key))).alias(column)
            for key, column in field_mapping.items()
        ],
        when(members.isNull(), line).alias(CORRUPT_RECORD),
        when(
            has_unmapped_fields,
            concat(lit("{"), array_join(unmapped_fields, ","), lit("}")),
        ).alias(OTHER_FIELDS),
        *LINEAGE_COLUMNS,
    )


def _read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    return spark.read.text(_to_escaped_paths(files), lineSep="\n")


def _to_escaped_paths(uris: Iterable[str]) -> list[str]:
    """Convert URIs to glob-escaped paths, because Spark lists files as URIs but treats input paths as globs."""
    return [escape_glob(unquote(uri)) for uri in uris]


def _deduplicate_column_names(
    column_names: Iterable[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Append the column position to each name that is empty or collides case-insensitively with another column.

    Only an exact, case-sensitive match can use a ``reserved`` name.
    """
    used_names = {"", *_RESERVED_COLUMNS, *(name.lower() for name in reserved)}
    unique_names = []
    for position, name in enumerate(column_names):
        if name not in reserved or name in unique_names:
            while name.lower() in used_names:
                name = f"{name}_{position}"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def _group_files_by_header(
    spark: SparkSession, files: Sequence[str]
) -> dict[tuple[str, bool], list[str]]:
    """Group files by their first non-blank line and whether it is line one. Collects one row per file to the driver."""
    if not files:
        return {}
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines_df = _read_lines(spark, files).select(
        input_file_name().alias("uri"), "value", line_position
    )
    first_non_blank = F.min(when(is_non_blank(col("value")), struct("place", "value")))
    headers_df = (
        lines_df.groupBy("uri")
        .agg(first_non_blank["value"], first_non_blank["place"] == F.min("place"))
        .toDF("uri", "header", "opens")
    )
    files_by_header = defaultdict(list)
    for uri, header, is_first_line in sorted(headers_df.dropna().collect()):
        files_by_header[header, is_first_line].append(uri)
    return files_by_header


def _drop_header_rows(
    df: DataFrame, column_names: Sequence[str], header: str
) -> DataFrame:
    """Drop one row matching the header from each file. Spark only looks for a header in the first split."""
    columns = list(map(quote_name, column_names))
    matches_header = struct(*columns) == from_csv(
        lit(header), ", ".join(f"{column} string" for column in columns)
    )
    header_rows_df = df.withColumn("_uri", input_file_name()).filter(matches_header)
    return df.filter(~matches_header).union(
        header_rows_df.exceptAll(header_rows_df.distinct()).drop("_uri")
    )


def _discover_fields(lines_df: DataFrame) -> dict[str, str]:
    keys_df = lines_df.select(
        explode(map_keys(parse_json_object(col("value"))))
    ).distinct()
    keys = sorted(row[0] for row in keys_df.collect())
    return dict(zip(keys, _deduplicate_column_names(keys)))
