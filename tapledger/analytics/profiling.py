"""Data quality reports on raw records. ``raw_df`` has the schema of the ``raw_listings`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.geo import (
    DECIMAL_PATTERN,
    NOT_FINITE_PATTERN,
    is_valid_coordinate,
)
from tapledger.functions.text import matching_condition_names
from tapledger.functions.times import HOUR, SECOND, floor_div
from tapledger.operators.cleaning import clean_records, trim_strings
from tapledger.operators.ordered import OrderedGroups, max_before
from tapledger.operators.skew import lookup_join
from tapledger.schema import ATTRIBUTES, COORDINATES, FIELDS
from tapledger.session import checkpoint


def collect_batch_numbers(df: DataFrame) -> Column:
    """Return the distinct batch numbers as a sorted array, with one element per extraction."""
    return (
        df.select("batch_no")
        .distinct()
        .agg(F.sort_array(F.collect_list("batch_no")))
        .scalar()
    )


def profile_columns(raw_df: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Compute null, empty, padded and distinct counts, max length and mode for each text field.

    All fields are profiled in a single scan by counting each field's trimmed values.
    """
    value_counts_df = (
        raw_df.unpivot([], list(fields), "field", "text")
        .groupBy("field", F.trim("text").alias("value"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(startswith(text, ' ') OR endswith(text, ' ')) AS padded"),
            F.max(F.length("text")).alias("chars"),
        )
    )
    profile_df = value_counts_df.groupBy("field").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        F.expr("sum(if(value = '', rows, 0)) AS empty_count"),
        F.expr("sum(padded) AS padded_count"),
        F.expr("count_if(value != '') AS distinct_count"),
        F.expr("max(chars) AS max_chars"),
        F.expr("min(if(value != '', struct(-rows, value), null)).value AS top_value"),
        F.expr("max(if(value != '', rows, 0)) AS top_count"),
    )
    fields_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field")
    )
    count_columns = [
        column for column in profile_df.columns if column.endswith("_count")
    ]
    return fields_df.join(profile_df, "field", "left").fillna(0, count_columns)


def audit_coordinate_casts(raw_df: DataFrame) -> DataFrame:
    """Count records by the outcome of the numeric cast, per batch and coordinate."""

    def classify_cast(coordinate: str) -> Column:
        raw_value = F.col(coordinate)
        range_outcome = F.when(is_valid_coordinate(coordinate), "ok").otherwise(
            "out_of_range"
        )
        return (
            F.when(raw_value.isNull(), "missing")
            .when(raw_value.rlike(DECIMAL_PATTERN), range_outcome)
            .when(F.trim(raw_value) == "", "empty")
            .when(raw_value.rlike(NOT_FINITE_PATTERN), "not_finite")
            .otherwise("unparsable")
            .alias(coordinate)
        )

    return (
        raw_df.select("record_no", "batch_no", *map(classify_cast, COORDINATES))
        .distinct()
        .unpivot("batch_no", list(COORDINATES), "field", "outcome")
        .groupBy("batch_no", "field", "outcome")
        .agg(F.count("*").alias("records"))
    )


def find_conflicting_keys(raw_df: DataFrame) -> DataFrame:
    """Return the ids whose cleaned records conflict within a batch, with the fields that differ.

    Duplicate ids within a batch are rare, so they are identified from the key columns first and
    only their records are compared.
    """
    key_columns = ["batch_no", "id"]
    records_df = trim_strings(
        raw_df.select("record_no", "batch_no", *FIELDS), ["id"]
    ).dropna(subset="id")
    duplicate_keys_df = (
        records_df.groupBy(*key_columns)
        .agg(F.expr("min(record_no) != max(record_no) AS repeated"))
        .filter("repeated")
        .select(*key_columns)
    )
    duplicates_df = lookup_join(
        records_df, duplicate_keys_df, key_columns, "left_semi"
    ).distinct()
    variants_df = (
        clean_records(duplicates_df).groupBy(*key_columns, *ATTRIBUTES).count()
    )
    conflict_conditions = {
        field: F.expr(
            f"min({field}) != max({field}) OR count({field}) NOT IN (0, count(*))"
        )
        for field in ATTRIBUTES
    }
    return (
        variants_df.groupBy(*key_columns)
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("variants"),
            matching_condition_names(conflict_conditions).alias("differing_fields"),
        )
        .filter("variants > 1")
    )


def summarize_late_arrivals(raw_df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Return the late and stale record counts and the maximum landing delay for each batch.

    A record is stale if one with the same id and a later fetch time landed strictly before it.
    """
    records_df = raw_df.selectExpr(
        "record_no", "batch_no", "trim(id) AS id", "fetched_at", "landed_at"
    )
    # Ties on landing time are ordered by fetch time, so tied records never make each other stale.
    sort_columns = ["landed_at", "fetched_at", "batch_no"]
    arrivals_df = records_df.groupBy("id", *sort_columns).agg(
        F.count_distinct("record_no").alias("count")
    )
    ordered_groups = OrderedGroups(records_df, ["id"], sort_columns)
    delay_micros = "unix_micros(landed_at) - unix_micros(fetched_at)"
    is_stale = "id IS NOT NULL AND newest_fetch > fetched_at"
    return (
        ordered_groups.annotate(arrivals_df, newest_fetch=max_before("fetched_at"))
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("records"),
            F.expr(
                f"sum(if({delay_micros} > {late_after_hours * HOUR}, count, 0)) AS late_records"
            ),
            F.expr(f"sum(if({is_stale}, count, 0)) AS stale_records"),
            floor_div(F.expr(f"max({delay_micros})"), SECOND).alias(
                "max_delay_seconds"
            ),
        )
    )


def detect_volume_anomalies(
    raw_df: DataFrame, min_baseline: int = 20, factor: float = 2.0
) -> DataFrame:
    """Compare each country's distinct id count per batch with its median over earlier batches.

    A country missing from a batch counts as 0 ids. A count is flagged as an anomaly if it deviates
    by more than ``factor`` in either direction from a baseline of at least ``min_baseline``.
    """
    id_counts_df = checkpoint(
        raw_df.groupBy("batch_no", F.trim("country").alias("country")).agg(
            F.count_distinct(F.trim("id")).alias("ids")
        )
    )
    series_df = (
        id_counts_df.groupBy("country")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(batch_no, ids))) AS ids_per_batch"
            )
        )
        .withColumn("batches", collect_batch_numbers(id_counts_df))
        .withColumn("batch_no", F.explode("batches"))
        .selectExpr(
            "batch_no", "country", "coalesce(ids_per_batch[batch_no], 0) AS ids"
        )
    )
    window = Window.partitionBy("country").orderBy("batch_no")
    baseline = F.percentile("ids", 0.5).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outlier = f"ids * {factor} < baseline OR ids > baseline * {factor}"
    return series_df.withColumn("baseline", baseline).withColumn(
        "anomaly",
        F.expr(f"coalesce(baseline >= {min_baseline} AND ({is_outlier}), false)"),
    )
