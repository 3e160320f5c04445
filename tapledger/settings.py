"""Configuration for storage paths, table names and API pagination."""

from __future__ import annotations

from dataclasses import dataclass

from tapledger.errors import ConfigurationError
from tapledger.functions.paging import PAGE_SIZE, PAUSE_SECONDS, WORKERS
from tapledger.sources.catalog import Table
from tapledger.sources.folders import join_path


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    Attributes:
        root: Root folder for all layers, on any Hadoop file system.
        database: Database of the published tables, optionally ``catalog.database``.
        bronze_path, silver_path, gold_path: Layer folders, relative to ``root``.
        dataset: Name of the landing folder inside the bronze layer.
        silver_table: Name of the cleaned table.
        gold_prefix: Reports are published as ``<gold_prefix>_<report>``.
        table_format: Data source format for new tables.
        atomic_publish: Whether to publish by switching the table's location in the catalog; see
            ``Table.atomic``.
        extra_fields: DDL for additional silver columns beyond the base schema, such as
            ``opened_year int, tags array<string>``.
        overwrite: Whether an extraction overwrites the landing folder or appends to it.
        allow_partial: Whether to write the successfully fetched pages when other pages fail.
        page_size: Number of records requested per page.
        workers: Maximum number of concurrent requests.
        pause_seconds: How long a worker waits after each request.
    """

    root: str
    database: str = "beer_directory"
    bronze_path: str = "bronze"
    silver_path: str = "silver"
    gold_path: str = "gold"
    dataset: str = "listings"
    silver_table: str = "silver_listings"
    gold_prefix: str = "gold_listings"
    table_format: str = "parquet"
    atomic_publish: bool = False
    extra_fields: str = ""
    overwrite: bool = True
    allow_partial: bool = False
    page_size: int = PAGE_SIZE
    workers: int = WORKERS
    pause_seconds: float = PAUSE_SECONDS

    def __post_init__(self) -> None:
        if not self.root:
            raise ConfigurationError("root must name a folder")
        if self.dataset in ("", ".", "..") or "/" in self.dataset:
            raise ConfigurationError(
                f"dataset must be a plain folder name, not {self.dataset!r}"
            )
        if self.page_size < 1 or self.workers < 1:
            raise ConfigurationError("page_size and workers must be at least 1")
        if self.pause_seconds < 0:
            raise ConfigurationError("pause_seconds must not be negative")

    @property
    def landing(self) -> str:
        """Landing folder for the raw text files."""
        return join_path(self.root, self.bronze_path, self.dataset)

    @property
    def journal(self) -> str:
        """Folder that logs the outcome of every extraction request."""
        return f"{self.landing}_journal"

    @property
    def run_log(self) -> str:
        """Folder that logs the progress of each refresh run."""
        return join_path(self.root, "runs")

    def silver(self, suffix: str | None = None) -> Table:
        """Return the silver table, or the auxiliary table ``<silver_table>_<suffix>``."""
        name = f"{self.silver_table}_{suffix}" if suffix else self.silver_table
        return self._table(self.silver_path, name)

    def gold(self, report: str) -> Table:
        """Return the gold table for ``report``."""
        return self._table(self.gold_path, f"{self.gold_prefix}_{report}")

    def _table(self, layer_path: str, name: str) -> Table:
        return Table(
            database=self.database,
            name=name,
            location=join_path(self.root, layer_path, name),
            database_location=join_path(self.root, f"{self.database}.db"),
            table_format=self.table_format,
            atomic=self.atomic_publish,
        )
