"""Silver layer: deduplicate and clean raw records, and publish one row per listing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.cleaning import clean_records, trim_strings
from tapledger.operators.pages import extract_page_records
from tapledger.operators.ranking import latest_per_key
from tapledger.plans.extra_fields import with_extra_fields
from tapledger.schema import FETCH_ORDER, FIELDS
from tapledger.settings import Settings
from tapledger.sources import landing
from tapledger.sources.catalog import Table

COUNTRY_PARTITION = "country_partition"


def run_silver(spark: SparkSession, settings: Settings) -> None:
    """Rebuild silver from the entire landing folder, keeping the last landed record per id."""
    records = extract_page_records(landing.read_lines_in_order(spark, settings.landing))
    listings = get_latest_listings(records, (*landing.SCAN_ORDER, "position")).select(
        *FIELDS
    )
    _publish(with_extra_fields(listings, settings), settings.silver())


def get_latest_listings(
    records: DataFrame,
    order: tuple[str, ...] = FETCH_ORDER,
    *,
    keep_without_id: bool = False,
) -> DataFrame:
    """Return the latest record per trimmed id, cleaned and including its ``order`` columns.

    Null ids are treated as a single key unless ``keep_without_id`` is set, which keeps every
    distinct record with a null id. Only the id is trimmed before deduplication; the remaining
    cleaning runs afterwards to avoid processing rows that will be dropped.
    """
    df = trim_strings(records.select(*order, *FIELDS), ["id"])
    if keep_without_id:
        df = df.withColumn("_record", F.when(F.isnull("id"), F.struct(*df.columns)))
        return clean_records(
            latest_per_key(df, ["id", "_record"], order).drop("_record")
        )
    return clean_records(latest_per_key(df, ["id"], order))


def get_latest_batch(raw: DataFrame) -> DataFrame:
    """Return the records of the extraction with the highest ``batch_no``."""
    # Filter on a literal instead of joining, so the scan can skip the files of other batches.
    batch_no = raw.agg(F.max("batch_no")).first()[0]
    return raw.filter(F.col("batch_no") == batch_no)


def publish_silver(listings: DataFrame, table: Table) -> None:
    """Overwrite the table, sorting each file by country. Empty input is a no-op."""
    _publish(listings.select(*FIELDS), table)


def publish_by_country(listings: DataFrame, table: Table) -> None:
    """Overwrite only the country partitions present in ``listings``."""
    df = listings.select(*FIELDS, country_partition("country").alias(COUNTRY_PARTITION))
    _with_country_partitioning(table).publish(df)


def read_by_country(
    spark: SparkSession, table: Table, *countries: str | None
) -> DataFrame:
    """Read :func:`publish_by_country` output, pruning partitions to ``countries`` if given."""
    listings = _with_country_partitioning(table).read(spark)
    if countries:
        partitions = [
            country_partition(F.lit(country).cast("string")) for country in countries
        ]
        listings = listings.filter(F.col(COUNTRY_PARTITION).isin(partitions))
    return listings.drop(COUNTRY_PARTITION)


def country_partition(country: Column | str) -> Column:
    """Build a country's partition value from a readable prefix and a hash of the exact value.

    The raw value is unsafe to partition by: Spark writes nulls and empty strings to the same
    partition, and file systems limit name length and may ignore case or Unicode normalization form.
    """
    prefix = F.regexp_extract(country, "[A-Za-z]{1,24}", 0)
    return F.coalesce(F.concat(prefix, F.lit("-"), F.sha2(country, 224)), F.lit("none"))


def _publish(listings: DataFrame, table: Table) -> None:
    table.publish(listings, sort_by=["country"], ignore_empty=True)


def _with_country_partitioning(table: Table) -> Table:
    return replace(table, partition_by=(COUNTRY_PARTITION,))
