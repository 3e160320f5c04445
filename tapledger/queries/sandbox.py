"""Temporary, isolated storage and databases in which the built-in queries run their jobs."""

from __future__ import annotations

import uuid
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapledger.schema import SILVER_SCHEMA
from tapledger.session import new_scratch_folder
from tapledger.settings import Settings
from tapledger.sources.catalog import Table
from tapledger.sources.datasets import dataset_path


def sandbox(spark: SparkSession, **overrides: Any) -> Settings:
    """Return settings with a new root and database, partial loads allowed and no delays."""
    settings = Settings(
        root=new_scratch_folder(spark, "sandbox"),
        database=f"sandbox_{uuid.uuid4().hex}",
        allow_partial=True,
        pause_seconds=0.0,
    )
    return replace(settings, **overrides)


def create_listings_sandbox(spark: SparkSession, data_dir: str) -> Settings:
    """Create a sandbox whose silver table is a read-only view of ``listings``, to avoid a copy."""
    settings = sandbox(spark)
    source_table = replace(
        settings.silver("source"), location=dataset_path(data_dir, "listings")
    )
    source_table.create(spark, SILVER_SCHEMA)
    spark.sql(
        f"CREATE VIEW {settings.silver().qualified_name} AS TABLE {source_table.qualified_name}"
    )
    return settings


def published(df: DataFrame, table: Table) -> DataFrame:
    """Publish ``df`` to ``table`` and read it back from the catalog."""
    table.publish(df)
    return table.read(df.sparkSession)
