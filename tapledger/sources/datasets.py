"""Read the brewery directory's Parquet datasets with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tapledger.schema import RAW_DDL, SILVER_DDL
from tapledger.sources.folders import join_path

SCHEMAS = {
    # Recorded API responses: metadata for each feed, and every attempt for each page.
    "api_feeds": "feed_id bigint, status int, body string",
    "api_pages": "feed_id bigint, page int, attempt int, status int, body string, error string",
    # Past extraction runs and their page requests.
    "fetch_runs": "run_id bigint, started_at timestamp, total bigint",
    "request_log": (
        "request_id bigint, run_id bigint, worker int, page int, requested_at timestamp, "
        "elapsed_ms int, status int, error string"
    ),
    # An archive of the landing folder, one row per line.
    "landed_lines": "file_name string, line_no int, landed_at timestamp, line string",
    # Parsed but uncleaned records from successive extractions.
    "raw_listings": (
        f"record_no bigint, batch_no int, fetched_at timestamp, landed_at timestamp, {RAW_DDL}"
    ),
    # A published silver table.
    "listings": SILVER_DDL,
    # Manually labelled listing pairs, and a lookup table of country name variants.
    "match_labels": "pair_id bigint, left_id string, right_id string, same_business boolean",
    "country_names": "spelling string, country string",
    # User-entered listing addresses, and a lookup table for standardizing address tokens.
    "address_lines": "address_id bigint, id string, address_1 string, address_2 string",
    "address_words": "spelling string, standard string, kind string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for the dataset ``name``."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the datasets in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
