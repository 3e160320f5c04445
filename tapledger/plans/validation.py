"""Record-level and batch-level data quality checks applied before publishing to silver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.geo import DECIMAL_PATTERN, is_valid_coordinate
from tapledger.functions.text import empty_to_null, is_filled, matching_condition_names
from tapledger.operators.cleaning import clean_records
from tapledger.plans.silver import get_latest_listings, publish_silver
from tapledger.sources.catalog import Table

# Maps each rule name to the field it requires.
REQUIRED_FIELDS = {
    "no_id": "id",
    "no_name": "name",
    "no_type": "brewery_type",
    "no_country": "country",
}

_DECISION_SCHEMA = pa.schema(
    {
        "batch_no": pa.int32(),
        "records": pa.int64(),
        "ids": pa.int64(),
        "baseline_ids": pa.int64(),
        "passed": pa.bool_(),
        "live_batch_no": pa.int32(),
    }
)


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a non-null condition that is true when a raw record violates it.

    Coordinates must either both be missing or both be decimal numbers within the valid range.
    """

    def is_missing(field: str) -> Column:
        return ~is_filled(F.trim(field))

    def is_valid(coordinate: str) -> Column:
        return F.col(coordinate).rlike(DECIMAL_PATTERN) & is_valid_coordinate(
            coordinate
        )

    rules = {rule: is_missing(field) for rule, field in REQUIRED_FIELDS.items()}
    both_missing = is_missing("longitude") & is_missing("latitude")
    rules["bad_coordinates"] = ~(
        both_missing | (is_valid("longitude") & is_valid("latitude"))
    )
    return rules


def validate_records(raw: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Clean and publish valid records; quarantine the rest unchanged with their ``broken_rules``.

    Exact duplicates are dropped. Records are split before deduplication, so no row is shuffled
    twice.
    """
    rules = build_validation_rules()
    is_invalid = F.greatest(*rules.values())
    accepted.publish(clean_records(raw.filter(~is_invalid).distinct()))
    rejected = raw.filter(is_invalid).distinct()
    quarantine.publish(
        rejected.withColumn("broken_rules", matching_condition_names(rules))
    )


def validate_batch_volumes(
    raw: DataFrame, silver: Table, audit: Table, min_percent: int = 90
) -> None:
    """Publish the latest batch that passes the volume check, and an audit log of all decisions.

    A batch passes if its distinct id count is nonzero and at least ``min_percent`` percent of the
    previous passing batch's count. Each passing batch would fully overwrite silver, so only the
    last one is written.
    """
    batch_counts = raw.groupBy("batch_no").agg(
        F.count_distinct("record_no"), F.count_distinct(empty_to_null(F.trim("id")))
    )
    # Collects one row per batch. Each decision depends on the previous one, so evaluate in order.
    decisions = list(_evaluate_batches(sorted(batch_counts.collect()), min_percent))
    live_batch_no = decisions[-1]["live_batch_no"] if decisions else None
    if live_batch_no is not None:
        publish_silver(
            get_latest_listings(raw.filter(F.col("batch_no") == live_batch_no)), silver
        )
    audit_log = pa.Table.from_pylist(decisions, _DECISION_SCHEMA)
    audit.publish(raw.sparkSession.createDataFrame(audit_log).hint("rebalance"))


def _evaluate_batches(
    counts: Iterable[tuple[int, int, int]], min_percent: int
) -> Iterator[dict]:
    baseline = live_batch_no = None
    for batch_no, record_count, id_count in counts:
        passed = id_count > 0 and id_count * 100 >= (baseline or 0) * min_percent
        live_batch_no = batch_no if passed else live_batch_no
        decision = (batch_no, record_count, id_count, baseline, passed, live_batch_no)
        yield dict(zip(_DECISION_SCHEMA.names, decision, strict=True))
        baseline = id_count if passed else baseline
