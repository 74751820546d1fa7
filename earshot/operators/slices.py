"""Repartition events once, so that deduplication, joins and date-partitioned writes share the same partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, zeroifnull

SLICE = "_slice"

# Limit for tasks that sort their events only once. Dimension attributes are replicated per slice, so prefer few slices.
MAX_SLICE_ROWS = 1_500_000


def count_rows_by_date(df: DataFrame, date_col: str = "event_date") -> dict[date, int]:
    """Return the row count per date. The number of distinct dates is small enough to collect to the driver."""
    return dict(df.groupBy(date_col).count().collect())


class DateSlices:
    """Repartitions ``events`` into one partition per slice, exposed as ``rows`` with the slice id in `SLICE`.

    Adjacent dates with few rows share a slice. A date with more than ``most_rows`` is split by a hash of user and
    episode, which spreads a hot user or episode while co-locating duplicates. Aggregations and joins whose keys include
    `SLICE` need no further shuffle. Pass the events' `count_rows_by_date` result as ``counts`` if already available.
    """

    def __init__(
        self,
        events: DataFrame,
        counts: Mapping[date, int] | None = None,
        most_rows: int = 500_000,
    ):
        spark = events.sparkSession
        counts = count_rows_by_date(events) if counts is None else counts
        target_rows = min(
            most_rows,
            ceil(sum(counts.values()) / spark.sparkContext.defaultParallelism),
        )
        days = sorted(filter(None, counts))
        first_slice_ids = []
        slice_counts = []
        self._count, current_rows = 1, 0
        for day in days:
            if current_rows >= target_rows or (
                current_rows and current_rows + counts[day] > most_rows
            ):
                self._count, current_rows = self._count + 1, 0
            first_slice_ids.append(self._count - 1)
            slice_counts.append(ceil(counts[day] / most_rows))
            self._count = self._count + slice_counts[-1] - 1
            current_rows = current_rows + counts[day]
        columns = [
            pa.array(days, pa.date32()),
            pa.array(first_slice_ids, pa.int32()),
            pa.array(slice_counts, pa.int32()),
        ]
        self._dates = spark.createDataFrame(
            pa.table(columns, ["event_date", "_first_slice", "_slices"])
        )
        self._numbered = self._number(events)
        self.rows = self._deal(self._numbered)

    def alike(self, events: DataFrame) -> DataFrame:
        """Co-partition other events with ``rows``, so that duplicates land in the same slice."""
        return self._deal(self._number(events))

    def without(self, keys: DataFrame) -> DataFrame:
        """Anti-join the sliced events with ``keys`` on all its columns, which must include date, user and episode."""
        # Use a left join: Catalyst would push an anti-join below the repartition, where it needs an extra shuffle.
        joined = self.rows.join(
            self.alike(keys).withColumn("_listed", lit(True)),
            [*keys.columns, SLICE],
            "left",
        )
        return joined.filter(isnull("_listed")).select(self.rows.columns)

    def lookup(self, facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        """Left-join ``facts``, a subset of the sliced events, to a dimension of any size without shuffling the facts.

        Only each slice's distinct keys are joined to the dimension and shuffled back. They never outnumber the slice's
        events and form the build side of a hash join, so the facts keep their order and are not held in memory.
        """
        distinct_keys = self._numbered.select(key, SLICE).distinct()
        return facts.join(
            self._deal(distinct_keys.join(dimension, key)).hint("shuffle_hash"),
            [key, SLICE],
            "left",
        )

    def _number(self, events: DataFrame) -> DataFrame:
        slice_id = zeroifnull(
            col("_first_slice") + pmod(F.hash("user_id", "episode_id"), "_slices")
        )
        joined = events.join(broadcast(self._dates), "event_date", "left")
        return joined.withColumn(SLICE, slice_id).drop("_first_slice", "_slices")

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, col(SLICE))
