"""Queries that clean, deduplicate and publish listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators import cleaning
from tapledger.plans.silver import (
    get_latest_listings,
    get_latest_batch,
    publish_by_country,
    publish_silver,
    read_by_country,
    run_silver,
)
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import published, sandbox, create_listings_sandbox
from tapledger.schema import COORDINATES, FIELDS
from tapledger.session import checkpoint
from tapledger.sources import landing
from tapledger.sources.datasets import load

_TRIMMED_FIELDS = ", ".join(f"trim({field}, ' ') AS {field}" for field in FIELDS)
TRIMMED_RECORDS_SQL = f"SELECT record_no, {_TRIMMED_FIELDS} FROM raw_listings"


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every field of the raw records."""
    return cleaning.trim_strings(
        load(spark, data_dir, "raw_listings").select("record_no", *FIELDS)
    )


CONVERTED_COORDINATES_SQL = """
SELECT record_no, TRY_CAST(longitude AS DOUBLE) AS longitude,
       TRY_CAST(latitude AS DOUBLE) AS latitude
FROM raw_listings
"""


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw coordinates to double, returning null for non-numeric values."""
    coordinates = load(spark, data_dir, "raw_listings").select(
        "record_no", *COORDINATES
    )
    return cleaning.try_cast_columns(coordinates, COORDINATES)


CLEANED_RECORDS_SQL = f"SELECT record_no, {sql.CLEANED_FIELDS} FROM raw_listings"


def trim_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw records and cast their coordinates to double."""
    records = load(spark, data_dir, "raw_listings").select("record_no", *FIELDS)
    return cleaning.clean_records(records)


LATEST_RECORDS_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT record_no, {sql.FIELD_LIST} FROM cleaned
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) = 1
"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id across all batches, keeping the latest record in full."""
    return get_latest_listings(load(spark, data_dir, "raw_listings")).drop("fetched_at")


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to the landing zone as text files and build the silver table from them."""
    settings = sandbox(spark)
    landing.write_delivery(load(spark, data_dir, "landed_lines"), settings.landing)
    run_silver(spark, settings)
    return settings.silver().read(spark)


ALL_LISTINGS_SQL = f"SELECT {sql.FIELD_LIST} FROM listings"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published listings by their catalog table name."""
    return create_listings_sandbox(spark, data_dir).silver().read(spark)


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings after an initial write, which creates the database and the table."""
    return published(load(spark, data_dir, "listings"), sandbox(spark).silver())


FIRST_LISTINGS_SQL = f"{ALL_LISTINGS_SQL} WHERE id IS NOT NULL ORDER BY id LIMIT 100"


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 published listings, ordered by id."""
    return create_listings_sandbox(spark, data_dir).silver().preview(spark, "id")


LATEST_BATCH_SQL = f"WITH {sql.LATEST_BATCH_CTE} SELECT * FROM newest_load"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after two overwrites with the latest batch, followed by an empty load."""
    table = sandbox(spark).silver()
    latest_batch = checkpoint(_load_latest_batch(spark, data_dir))
    for df in (
        load(spark, data_dir, "listings"),
        latest_batch,
        latest_batch,
        latest_batch.limit(0),
    ):
        publish_silver(df, table)
    return table.read(spark)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver clustered by country and return each listing's data file and row position."""
    table = sandbox(spark).silver()
    publish_silver(load(spark, data_dir, "listings"), table)
    return table.file_layout(spark).select("id", "country", "data_file", "file_row")


REPLACED_COUNTRIES_SQL = f"""
WITH {sql.LATEST_BATCH_CTE}
SELECT * FROM newest_load
UNION ALL
SELECT {sql.FIELD_LIST} FROM listings old
WHERE NOT EXISTS (SELECT 1 FROM newest_load n WHERE n.country IS NOT DISTINCT FROM old.country)
"""


def country_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after overwriting only the country partitions present in the latest batch."""
    table = sandbox(spark).silver("by_country")
    publish_by_country(load(spark, data_dir, "listings"), table)
    publish_by_country(_load_latest_batch(spark, data_dir), table)
    return read_by_country(spark, table)


def _load_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_listings(get_latest_batch(load(spark, data_dir, "raw_listings")))
