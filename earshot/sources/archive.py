"""Restore text files from an archive table with the columns ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from earshot.operators.joins import lookup
from earshot.runtime import parallelize_small_writes
from earshot.sources.landing import is_non_blank


def unpack_archive(
    archive_df: DataFrame,
    output_dir: str,
    has_header: bool = False,
    lines_per_part: int = 1_000_000,
) -> None:
    """Append the archived files to ``output_dir``.

    Each file becomes a ``file_name=<name>`` directory of part files, so that large files can be written in parallel.
    With ``has_header``, every part starts with the file's header line.
    """
    parts_df = archive_df.select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    if has_header:
        first_lines_df = (
            parts_df.filter(is_non_blank(col("line_text")))
            .groupBy("file_name", "part")
            .agg(F.min(struct("line_no", "line_text")).alias("opening"))
        )
        headers_df = first_lines_df.groupBy("file_name").agg(
            F.min("opening").alias("header")
        )
        headerless_parts_df = lookup(first_lines_df, headers_df, "file_name").filter(
            col("opening") != col("header")
        )
        parts_df = parts_df.unionByName(
            headerless_parts_df.select("file_name", "part", "header.*")
        )
    sorted_df = parts_df.repartition("file_name", "part").sortWithinPartitions(
        "file_name", "part", "line_no"
    )
    with parallelize_small_writes(archive_df.sparkSession):
        sorted_df.drop("line_no").write.mode("append").partitionBy(
            "file_name", "part"
        ).text(output_dir)
