"""Reports on events: failed rules, repeats, lateness, contradictions, and the balance between the layers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    trim,
    try_divide,
    unix_seconds,
    when,
)

from earshot.functions.times import HOUR, utc_date
from earshot.operators.joins import lookup
from earshot.operators.reshape import union_by_name
from earshot.operators.sieve import prefilter_by_keys
from earshot.operators.validation import (
    is_violated,
    violation_counts,
    violated_rule_names,
    passes_all_rules,
)
from earshot.runtime import materialize
from earshot.schemas import EVENT_KEY
from earshot.transforms.events import (
    DEFAULT_CLEANING,
    Cleaning,
    is_listen,
    build_typed_events,
    with_event_time,
    repair_event_formatting,
    drop_duplicate_events,
)


def quality_by_file(raw: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Per landed file, the rows that break each rule and those that break any."""
    return (
        with_event_time(raw, cleaning)
        .groupBy("_source_file")
        .agg(
            count("*").alias("row_count"),
            *violation_counts(cleaning.rules),
            count_if(is_violated(passes_all_rules(cleaning.rules))).alias(
                "rejected_rows"
            ),
        )
        .withColumn("rejected_share", try_divide("rejected_rows", "row_count"))
    )


def quarantine_reasons(
    quarantine: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Quarantined rows by the combination of rules that they break, and how many of them reprocessing would rescue."""
    diagnosed = quarantine.withColumn(
        "faults", violated_rule_names(cleaning.rules)
    ).drop("event_ts")
    return (
        with_event_time(repair_event_formatting(diagnosed), cleaning)
        .groupBy("faults")
        .agg(
            count("*").alias("row_count"),
            count_if(passes_all_rules(cleaning.rules)).alias("repairable_rows"),
            count_distinct("_source_file").alias("file_count"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
        )
    )


def load_volume_anomalies(
    raw: DataFrame, lookback_days: int = 7, factor: int = 2
) -> DataFrame:
    """The rows loaded on each UTC day beside the mean of the ``lookback_days`` before, to catch lost or doubled loads.

    A day is flagged if its volume is off by more than ``factor`` either way. Days without a load have a row too,
    from the first load to the last. The first day has nothing to be compared with.
    """
    loads = raw.groupBy(utc_date("_ingest_ts").alias("loaded_on")).agg(
        count("*").alias("rows")
    )
    # The windows see one row per day.
    next_load = lead("loaded_on").over(Window.orderBy("loaded_on"))
    days = (
        loads.withColumn("until", coalesce(date_sub(next_load, 1), "loaded_on"))
        .withColumn("load_date", explode(sequence("loaded_on", "until")))
        .withColumn(
            "row_count",
            when(col("load_date") == col("loaded_on"), col("rows")).otherwise(0),
        )
    )
    rows = col("row_count")
    usual = col("usual_rows")
    before = Window.orderBy("load_date").rowsBetween(-lookback_days, -1)
    is_anomaly = coalesce((rows > usual * factor) | (rows * factor < usual), lit(False))
    compared = days.select(
        "load_date", rows, avg(rows).over(before).alias("usual_rows")
    )
    return compared.withColumn("is_anomaly", is_anomaly)


def quality_by_load_date(
    raw: DataFrame,
    cleaning: Cleaning = DEFAULT_CLEANING,
    late_after_seconds: int = 48 * HOUR,
    alert_above: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Per UTC day of arrival, the invalid and the late rows, with an alert for too many invalid. Works on streams."""
    is_valid = passes_all_rules(cleaning.rules)
    is_late = col("_ingest_ts") > timestamp_seconds(
        unix_seconds("event_ts") + late_after_seconds
    )
    days = (
        with_event_time(raw, cleaning)
        .groupBy(utc_date("_ingest_ts").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_violated(is_valid)).alias("rejected_rows"),
            count_if(is_valid & is_late).alias("late_rows"),
        )
    )
    is_alert = (
        col("rejected_rows") * alert_above.denominator
        > col("row_count") * alert_above.numerator
    )
    return days.withColumns(
        {
            "rejected_share": try_divide("rejected_rows", "row_count"),
            "is_alert": is_alert,
        }
    )


def layer_reconciliation(
    raw: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    daily: DataFrame,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> DataFrame:
    """Per event date, each layer's count of its own rows. Rows without a well-formed time fall on a null date.

    In a sound warehouse bronze equals rejected plus duplicate plus silver rows, and silver listens equal gold's.
    """
    rows = count("*")
    by_time = utc_date("event_ts").alias("event_date")
    listens = count_if(is_listen())
    # One pass over bronze gives both of its figures: a date's invalid rows form one group without a key.
    event = when(passes_all_rules(cleaning.rules), struct(*EVENT_KEY)).alias("event")
    copies = with_event_time(raw, cleaning).groupBy(by_time, event).count()
    repeats = F.sum(when(isnotnull("event"), col("count") - 1)).alias("duplicate_rows")
    counts = union_by_name(
        [
            copies.groupBy("event_date").agg(
                F.sum("count").alias("bronze_rows"), repeats
            ),
            quarantine.groupBy(by_time).agg(rows.alias("rejected_rows")),
            silver.groupBy("event_date").agg(
                rows.alias("silver_rows"), listens.alias("silver_listens")
            ),
            daily.groupBy("event_date").agg(
                expr("sum(play_count + complete_count) AS gold_listens")
            ),
        ]
    ).fillna(0)
    figures = (
        "bronze_rows",
        "rejected_rows",
        "duplicate_rows",
        "silver_rows",
        "silver_listens",
        "gold_listens",
    )
    return counts.groupBy("event_date").agg(
        *[F.sum(figure).alias(figure) for figure in figures]
    )


def duplicate_event_audit(
    raw: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """The valid events that were delivered more than once, and how far their copies disagree.

    Plain aggregates find the few repeated events first, so that the distinct counts run on their copies only.
    """
    copies = build_typed_events(raw, cleaning)
    events = copies.groupBy(*EVENT_KEY).agg(
        count("*").alias("copies"),
        F.max("duration").alias("kept_duration"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    # Stored, their size is known: if it allows a broadcast, the copies are not shuffled a second time.
    repeated = materialize(events.filter(col("copies") > 1))
    durations = count_distinct("duration") + F.max(isnull("duration").cast("int"))
    variety = (
        lookup(copies, repeated, *EVENT_KEY, how="semi")
        .groupBy(*EVENT_KEY)
        .agg(
            count_distinct("_source_file").alias("file_count"),
            durations.alias("distinct_durations"),
        )
    )
    figures = [
        "copies",
        "file_count",
        "distinct_durations",
        "kept_duration",
        "first_ingest_ts",
        "last_ingest_ts",
    ]
    return repeated.join(variety, [*EVENT_KEY]).select(*EVENT_KEY, *figures)


def arrival_lateness(
    raw: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """How many events first arrived how many days after their date. Clocks that run ahead give negative lags."""
    arrivals = (
        build_typed_events(raw, cleaning)
        .groupBy(*EVENT_KEY, "event_date")
        .agg(F.min("_ingest_ts").alias("arrival"))
    )
    lag_days = datediff(utc_date("arrival"), "event_date").alias("lag_days")
    lags = arrivals.groupBy(lag_days).agg(count("*").alias("event_count"))
    # The windows see one row per number of days.
    up_to_here = Window.orderBy("lag_days")
    overall = up_to_here.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    events = F.sum("event_count")
    return lags.withColumn(
        "cumulative_share", events.over(up_to_here) / events.over(overall)
    )


def implausible_events(events: DataFrame) -> DataFrame:
    """One row per wide event and ``reason`` why it contradicts its user or episode."""
    day = col("event_date")
    duration = col("duration")
    length = col("episode_duration_seconds")
    checks = {
        "before_signup": day < col("signup_date"),
        "before_release": day < col("release_date"),
        "negative_duration": duration < 0,
        "longer_than_episode": (length > 0) & (duration > length),
    }
    reasons = array(*[when(applies, reason) for reason, applies in checks.items()])
    return events.select(*EVENT_KEY, explode(reasons).alias("reason")).filter(
        col("reason").isNotNull()
    )


def orphan_references(
    events: DataFrame, users: DataFrame, episodes: DataFrame
) -> DataFrame:
    """The user and episode ids that events mention but the dimension lacks, with those events' number and span."""
    mention = stack(lit(2), lit("user"), "user_id", lit("episode"), "episode_id").alias(
        "id_kind", "missing_id"
    )
    mentioned = (
        events.select(mention, "event_ts")
        .groupBy("id_kind", "missing_id")
        .agg(
            count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    return mentioned.join(
        _get_dimension_ids(users, episodes).toDF("id_kind", "missing_id"),
        ["id_kind", "missing_id"],
        "anti",
    )


def find_orphan_candidates(
    copies: DataFrame, users: DataFrame, episodes: DataFrame
) -> DataFrame:
    """From typed copies, once each: all events that mention an id which its dimension lacks, and a few others.

    Reports on missing ids need no more than these, and so need not remove the repeats of the whole history.
    """
    listed = {"user_id": users, "episode_id": episodes}
    missing = [
        copies.select(key).distinct().join(rows, key, "anti")
        for key, rows in listed.items()
    ]
    return drop_duplicate_events(prefilter_by_keys(copies, *missing).candidates)


def orphan_id_matches(
    events: DataFrame, users: DataFrame, episodes: DataFrame
) -> DataFrame:
    """The missing ids that differ from a listed one only in case or surrounding spaces, which their source can fix.

    ``spellings`` counts the listed ids that fit. ``suggested_id`` is the plain, lower-case one if it is listed,
    and otherwise the first as text.
    """

    def plain(text: str) -> Column:
        return lower(trim(text))

    plainest_first = struct(col("id") != plain("id"), "id")
    listed = (
        _get_dimension_ids(users, episodes)
        .groupBy("id_kind", plain("id").alias("plain_id"))
        .agg(
            min_by("id", plainest_first).alias("suggested_id"),
            count("*").alias("spellings"),
        )
    )
    orphans = orphan_references(events, users, episodes).withColumn(
        "plain_id", plain("missing_id")
    )
    matches = lookup(orphans, listed, "id_kind", "plain_id", how="inner")
    return matches.select(
        "id_kind", "missing_id", "suggested_id", "spellings", "event_count"
    )


def _get_dimension_ids(users: DataFrame, episodes: DataFrame) -> DataFrame:
    listed = users.select(lit("user"), "user_id").union(
        episodes.select(lit("episode"), "episode_id")
    )
    return listed.toDF("id_kind", "id").distinct()
