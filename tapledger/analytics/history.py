"""Change history of listings across extractions. ``raw`` has the ``raw_listings`` schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.analytics.profiling import collect_batch_numbers
from tapledger.functions.geo import is_valid_coordinate
from tapledger.functions.text import matching_condition_names
from tapledger.functions.times import utc_day
from tapledger.operators.cleaning import clean_records, trim_strings
from tapledger.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_sum,
)
from tapledger.operators.ranking import latest_per_key
from tapledger.operators.reports import GROUP_COLUMNS, compute_count_deltas
from tapledger.operators.skew import find_heavy_keys, max_group_rows
from tapledger.schema import ATTRIBUTES, COORDINATES, FETCH_ORDER, FIELDS
from tapledger.session import checkpoint

_FETCH_ORDER = ", ".join(FETCH_ORDER)
# An id is a hot key if its record count exceeds this fraction of the maximum group size per task.
_HOT_KEY_SHARE = 0.01


def versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing, with versions numbered from 1.

    A version starts whenever a cleaned field differs from the previous fetch; ``valid_to`` is null
    for the current one. Absence from a batch does not close a version.

    For regular ids, all steps share a single shuffle by id. Hot keys would skew that shuffle, so
    their records are scanned separately and deduplicated to one per fetch first.
    """
    records = trim_strings(raw.select(*FETCH_ORDER, *FIELDS), ["id"]).dropna(
        subset="id"
    )
    is_hot_key = find_heavy_keys(
        records, ["id"], int(_HOT_KEY_SHARE * max_group_rows(raw.sparkSession))
    )
    regular_records = records if is_hot_key is None else records.filter(~is_hot_key)
    periods = _build_validity_periods(
        _clean_observations(regular_records.repartition("id")),
        _group_history_by_id(None),
    )
    if is_hot_key is None:
        return periods
    hot_observations = checkpoint(_clean_observations(records.filter(is_hot_key)))
    return periods.union(
        _build_validity_periods(
            hot_observations, _group_history_by_id(hot_observations)
        )
    )


def count_type_transitions(raw: DataFrame) -> DataFrame:
    """Count the transitions between each pair of brewery types and the distinct ids involved."""
    records = trim_strings(raw.select(*FETCH_ORDER, "id", "brewery_type"))
    records = records.filter("id != '' AND brewery_type != ''")
    return (
        _group_history_by_id(records)
        .annotate(_deduplicate_per_fetch(records), from_type=lag_value("brewery_type"))
        .filter("from_type != brewery_type")
        .groupBy("from_type", F.col("brewery_type").alias("to_type"))
        .agg(F.count("*").alias("transitions"), F.count_distinct("id").alias("ids"))
    )


def get_snapshot_as_of(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each id's latest record among those both fetched and landed before ``cutoff``.

    ``revised`` flags ids with a newer, late-arriving record that was fetched before the cutoff but
    had not yet landed.
    """
    fetched = trim_strings(raw.filter(F.col("fetched_at") < cutoff), ["id"])
    landed_record = F.when(
        F.col("landed_at") < cutoff, F.struct(*FETCH_ORDER, *ATTRIBUTES)
    )
    latest = fetched.groupBy("id").agg(
        F.max(landed_record).alias("known"),
        F.max(F.struct(*FETCH_ORDER)).alias("actual"),
    )
    return clean_records(
        latest.filter("known IS NOT NULL").selectExpr(
            "known.record_no",
            "id",
            *(f"known.{field}" for field in ATTRIBUTES),
            "known.record_no != actual.record_no AS revised",
        )
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in ``new``. Ids must be unique in each snapshot."""

    def nest_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.dropna(subset="id").select("id", F.struct(*ATTRIBUTES).alias(alias))

    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    change_conditions = {
        field: F.expr(f"change = 'changed' AND NOT old.{field} <=> new.{field}")
        for field in ATTRIBUTES
    }
    return (
        nest_attributes(old, "old")
        .join(nest_attributes(new, "new"), "id", "full")
        .filter("NOT old <=> new")
        .withColumn("change", F.expr(change_sql))
        .select(
            "id",
            "change",
            matching_condition_names(change_conditions).alias("changed_fields"),
        )
    )


def track_batch_presence(raw: DataFrame) -> DataFrame:
    """Return each id's first and last batch, batch count, longest gap and state.

    The state is ``listed`` if the id is in the latest batch, ``missed`` if it was last seen in the
    previous batch, and ``delisted`` otherwise.
    """
    presence = (
        raw.selectExpr("trim(id) AS id", "batch_no")
        .filter("id != ''")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("batch_no")).alias("seen"))
        .withColumn("batches", collect_batch_numbers(raw))
        # Use positions in the list of all batches, since batch numbers need not be consecutive.
        .withColumn(
            "places", F.expr("transform(seen, b -> int(array_position(batches, b)))")
        )
    )
    gaps_sql = (
        "transform(places, (place, i) -> if(i = 0, 0, place - places[i - 1] - 1))"
    )
    return presence.selectExpr(
        "id",
        "array_min(seen) AS first_batch_no",
        "array_max(seen) AS last_batch_no",
        "size(seen) AS batches_present",
        f"array_max({gaps_sql}) AS longest_gap",
        """CASE size(batches) - array_max(places)
               WHEN 0 THEN 'listed' WHEN 1 THEN 'missed' ELSE 'delisted' END AS state""",
    )


def build_golden_records(raw: DataFrame) -> DataFrame:
    """Build one golden record per id from the latest non-empty value of each text field.

    Coordinates are taken as a pair from the latest record in which both are valid.
    """

    def latest_where(condition: Column, *fields: str) -> Column:
        return F.max(
            F.when(condition, F.expr(f"struct({_FETCH_ORDER}, {', '.join(fields)})"))
        )

    text_fields = [field for field in ATTRIBUTES if field not in COORDINATES]
    latest_values = (
        clean_records(raw)
        .filter("id != ''")
        .groupBy("id")
        .agg(
            latest_where(
                is_valid_coordinate("longitude") & is_valid_coordinate("latitude"),
                *COORDINATES,
            ).alias("point"),
            *(
                latest_where(F.expr(f"{field} != ''"), field).alias(field)
                for field in text_fields
            ),
        )
    )
    return latest_values.selectExpr(
        "id",
        *(
            f"{'point' if field in COORDINATES else field}.{field}"
            for field in ATTRIBUTES
        ),
    )


def daily_counts(raw: DataFrame) -> DataFrame:
    """Compute both gold reports as of the end of each UTC day in the records' date range.

    To avoid cross joining listings with days, group changes are aggregated into daily deltas and
    only their running totals are forward-filled. Each partition of both windows has at most one
    row per day.
    """
    records = trim_strings(raw.select(*FETCH_ORDER, "id", *GROUP_COLUMNS))
    daily_latest = latest_per_key(
        records.withColumn("day", utc_day("fetched_at")), ["id", "day"], FETCH_ORDER
    )
    groups = F.struct(*GROUP_COLUMNS)
    transitions = daily_latest.withColumn(
        "before", F.lag(groups).over(Window.partitionBy("id").orderBy("day"))
    )
    deltas = compute_count_deltas(
        transitions.filter(~groups.eqNullSafe(F.col("before"))), "day"
    )

    by_day = Window.partitionBy("report", "group_key").orderBy("day")
    running_totals = deltas.withColumns(
        {"count": F.sum("change").over(by_day), "next_day": F.lead("day").over(by_day)}
    )
    return (
        running_totals.filter("count > 0")
        .withColumn("last_day", raw.agg(utc_day(F.max("fetched_at"))).scalar())
        .selectExpr(
            "explode(sequence(day, coalesce(next_day - 1, last_day))) AS day",
            "report",
            "group_key",
            "count",
        )
    )


def _clean_observations(records: DataFrame) -> DataFrame:
    """Return the cleaned ``fields`` struct for each trimmed id and fetch time."""
    # Cleaning the id again would make Spark lose track of the partitioning and sort order on it.
    latest = clean_records(
        _deduplicate_per_fetch(records).withColumnRenamed("id", "trimmed_id")
    )
    return latest.select(
        F.col("trimmed_id").alias("id"),
        "fetched_at",
        F.struct(*ATTRIBUTES).alias("fields"),
    )


def _build_validity_periods(
    observations: DataFrame, by_time: OrderedGroups
) -> DataFrame:
    version_starts = (
        by_time.annotate(observations, before=lag_value("fields"))
        .filter("NOT fields <=> before")
        .drop("before")
    )
    periods = by_time.annotate(
        version_starts, version=running_sum(F.lit(1)), valid_to=lead_value("fetched_at")
    )
    return periods.selectExpr(
        "id", "version", "fetched_at AS valid_from", "valid_to", "fields.*"
    )


def _deduplicate_per_fetch(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["id", "fetched_at"], ["record_no"])


def _group_history_by_id(sizing_rows: DataFrame | None) -> OrderedGroups:
    return OrderedGroups(sizing_rows, ["id"], ["fetched_at"])
