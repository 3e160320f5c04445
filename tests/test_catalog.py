"""Tests for table publishing: definitions, overwrites, file sort order and partitions."""

from dataclasses import replace
from itertools import groupby

import pytest

from tapledger import __version__
from tapledger.errors import ConfigurationError, MissingTableError
from tapledger.plans.silver import publish_by_country, publish_silver, read_by_country
from tapledger.queries.silver import clustered_write
from tapledger.sources import folders
from tapledger.sources.catalog import VERSION_PROPERTY
from tapledger.sources.datasets import load
from tests.comparison import assert_rows_equal, read_data_files
from tests.tables import make_df_from_columns, make_df, read_rows


def definition(spark, table):
    return spark.sql(f"SHOW CREATE TABLE {table.qualified_name}").first()[0]


def assert_files_ordered_by_country(layout_df):
    rows = layout_df.orderBy("data_file", "file_row").collect()
    for _, file_rows in groupby(rows, lambda row: row.data_file):
        file_rows = list(file_rows)
        countries = [(row.country is not None, row.country or "") for row in file_rows]
        assert countries == sorted(countries)
        assert [row.file_row for row in file_rows] == list(range(len(file_rows)))


def test_overwrite_replaces_rows_and_preserves_table_definition(spark, settings):
    table = settings.silver()
    database = spark.catalog.currentDatabase()
    table.publish(make_df_from_columns(spark, id=["a"], name=["old"]))
    original_ddl = definition(spark, table)
    table.publish(make_df_from_columns(spark, name=["new"], id=["b"]))

    assert_rows_equal(table.read(spark), [("b", "new")])
    assert definition(spark, table) == original_ddl
    assert f"{settings.root}/silver/silver_listings'" in original_ddl
    assert f"'{VERSION_PROPERTY}' = '{__version__}'" in original_ddl
    assert spark.catalog.currentDatabase() == database


def test_empty_load_truncates_table_unless_ignore_empty_is_set(spark, settings):
    table = settings.silver()
    df = make_df_from_columns(spark, id=["a"])
    table.publish(df)
    table.publish(df.filter("id = 'none'"), ignore_empty=True)
    assert_rows_equal(table.read(spark), [("a",)])
    table.publish(df.filter("id = 'none'"))
    assert_rows_equal(table.read(spark), [])


def test_publish_rejects_schema_mismatch(spark, settings):
    table = settings.silver()
    table.publish(make_df_from_columns(spark, id=["a"]))
    with pytest.raises(ConfigurationError, match="extra"):
        table.publish(make_df_from_columns(spark, id=["b"], extra=[1]))
    assert_rows_equal(table.read(spark), [("a",)])


def test_missing_table_raises_descriptive_error(spark, settings):
    with pytest.raises(MissingTableError, match="silver_listings does not exist"):
        settings.silver().preview(spark, "id")


@pytest.mark.parametrize("atomic", [False, True])
def test_failed_overwrite_preserves_existing_rows(spark, settings, atomic):
    table = replace(settings, atomic_publish=atomic).silver()
    table.publish(spark.range(3))
    files_before = read_data_files(settings.root)
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id")
        )
    assert_rows_equal(spark.table(table.qualified_name), [(0,), (1,), (2,)])
    assert files_before.items() <= read_data_files(settings.root).items()
    table.publish(table.read(spark).filter("id = 1"))
    assert_rows_equal(table.read(spark), [(1,)])


def test_crash_during_directory_swap_preserves_existing_rows(
    spark, settings, monkeypatch
):
    def fail_on_staged_move(spark, source, target, original_move=folders.move):
        if "_staged" in source:
            raise OSError("lost power")
        original_move(spark, source, target)

    table = settings.silver()
    table.publish(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(folders, "move", fail_on_staged_move)
        table.publish(spark.range(5, 6))
    assert_rows_equal(table.read(spark), [(0,)])
    table.publish(spark.range(7, 8))
    assert_rows_equal(table.read(spark), [(7,)])


def test_atomic_publish_preserves_reader_snapshot(spark, settings):
    table = replace(settings, atomic_publish=True).silver()
    table.publish(spark.range(1))
    snapshot_df = table.read(spark)
    table.publish(spark.range(5, 6))
    assert_rows_equal(snapshot_df, [(0,)])
    assert f"'{VERSION_PROPERTY}' = '{__version__}'" in definition(spark, table)
    spark.sql(f"DROP TABLE {table.qualified_name}")
    assert_rows_equal(settings.silver().read(spark), [(5,)])


def test_publish_can_switch_between_table_and_view(spark, tmp_path, settings):
    table = replace(settings, root=str(tmp_path / "my lake 100%")).silver()
    for _ in range(2):
        table.publish(spark.range(1))
    table.publish_view(spark, "SELECT 5L AS id")
    spark.sql(f"DROP VIEW {table.qualified_name}")
    assert_rows_equal(table.read(spark), [(5,)])
    table.publish(spark.range(7, 8))
    spark.sql(f"DROP TABLE {table.qualified_name}")
    assert_rows_equal(table.read(spark), [(7,)])


def test_read_recovers_table_dropped_from_catalog(spark, settings):
    table = settings.silver()
    table.publish(make_df_from_columns(spark, id=["a"]))
    spark.sql(f"DROP TABLE {table.qualified_name}")
    assert_rows_equal(table.read(spark), [("a",)])


def test_files_are_ordered_by_country_at_creation(spark, awkward_dir):
    layout_df = clustered_write(spark, awkward_dir)
    assert_files_ordered_by_country(layout_df)
    listings = read_rows(awkward_dir, "listings")
    assert_rows_equal(
        layout_df.select("id", "country"),
        [(row["id"], row["country"]) for row in listings],
    )


def test_files_are_ordered_by_country_after_overwrite(spark, awkward_dir, settings):
    listings_df = load(spark, awkward_dir, "listings")
    publish_silver(listings_df, settings.silver())
    publish_silver(listings_df.repartition(3), settings.silver())
    assert_files_ordered_by_country(settings.silver().file_layout(spark))


def test_partition_overwrite_preserves_files_of_other_countries(spark, settings):
    def make_listings_df(*pairs):
        return make_df(
            spark,
            "listings",
            [{"id": key, "country": country} for key, country in pairs],
        )

    table = settings.silver()
    publish_by_country(
        make_listings_df(("1", None), ("2", ""), ("3", "Aland"), ("4", "ALAND")), table
    )
    files_before = read_data_files(table.location)
    spark.sql(f"DROP TABLE {table.qualified_name}")
    for _ in range(2):
        publish_by_country(make_listings_df(("5", ""), ("6", "Aland")), table)

    assert len(files_before.items() & read_data_files(table.location).items()) == 2
    assert_rows_equal(
        read_by_country(spark, table).select("id", "country"),
        [("1", None), ("4", "ALAND"), ("5", ""), ("6", "Aland")],
    )
    spark.sql(f"DROP TABLE {table.qualified_name}")
    assert_rows_equal(read_by_country(spark, table, None).select("id"), [("1",)])
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )
