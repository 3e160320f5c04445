"""Delete listings by id from every layer, so that a rebuild cannot restore them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapledger.functions.json_pages import parse_records
from tapledger.functions.text import unique_column_name
from tapledger.operators.pages import parse_pages, build_string_schema
from tapledger.operators.skew import lookup_join
from tapledger.plans.gold import run_gold
from tapledger.schema import LINE_ORDER
from tapledger.scratch import store
from tapledger.session import checkpoint
from tapledger.settings import Settings
from tapledger.sources import landing

_LINE_KEY = ["file_name", "line_no"]


def purge_listings(
    spark: SparkSession, settings: Settings, ids_df: DataFrame
) -> DataFrame:
    """Delete the listings in ``ids_df`` (one column, ``id``) from the raw files, silver and gold.

    A valid line keeps its other records. A corrupt line cannot be parsed safely, so it is blanked
    if any of its quote-delimited tokens matches a purged id. The raw files are rewritten first and
    every step is idempotent, so an interrupted purge can be completed by rerunning it.

    The superseded files and the extraction journals still contain the listings. No job reads
    records from them again; expire them to physically delete the data. Streaming jobs keep their
    own state, so restart them from scratch in a new folder after a purge.

    Returns:
        Per line: ``file_name``, ``line_no``, ``changed``, ``kept_records`` and ``purged_records``.
    """
    silver = settings.silver()
    listings_df = silver.read(spark)
    lines_df = landing.read_numbered_lines(spark, settings.landing)
    purge_flag_col = unique_column_name(listings_df, "_chosen")
    ids_df = checkpoint(
        ids_df.select("id").distinct().withColumn(purge_flag_col, F.lit(True))
    )

    occurrences_df = store(_find_id_occurrences(lines_df, ids_df))
    affected_df = checkpoint(occurrences_df.filter("places IS NOT NULL"))
    if not affected_df.isEmpty():
        # Range partitioning evaluates its input twice, so do it before the expensive rewrite.
        # The sort in replace_lines reuses this partitioning and needs no additional shuffle.
        marked_df = lookup_join(
            lines_df, affected_df, _LINE_KEY, "left"
        ).repartitionByRange(*LINE_ORDER)
        rewritten_df = marked_df.withColumn("line", _remove_purged_records()).select(
            lines_df.columns
        )
        landing.replace_lines(rewritten_df, settings.landing)
    flagged_df = lookup_join(listings_df, ids_df, ["id"], "left")
    if not flagged_df.filter(purge_flag_col).isEmpty():
        silver.publish(
            flagged_df.filter(F.isnull(purge_flag_col)).drop(purge_flag_col),
            sort_by=["country"],
        )
    run_gold(spark, settings)

    purged_count_sql = "if(n_records IS NULL, 0L, coalesce(array_size(places), 0))"
    return occurrences_df.selectExpr(
        *_LINE_KEY,
        "places IS NOT NULL AS changed",
        f"coalesce(n_records, 0) - {purged_count_sql} AS kept_records",
        f"{purged_count_sql} AS purged_records",
    )


def _find_id_occurrences(lines_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return each line's ``n_records`` (null unless valid) and matching id indices (``places``)."""
    line_ids_df = store(
        parse_pages(lines_df, build_string_schema(["id"])).select(
            *_LINE_KEY,
            F.array_size("records").alias("n_records"),
            F.coalesce("records.id", F.split("line", '"')).alias("names"),
        )
    )
    candidates_df = line_ids_df.select(
        *_LINE_KEY, F.posexplode("names").alias("place", "id")
    )
    matches_df = (
        lookup_join(
            candidates_df.withColumn("id", F.trim("id")), ids_df, ["id"], "left_semi"
        )
        .groupBy(*_LINE_KEY)
        .agg(F.collect_list("place").alias("places"))
    )
    return line_ids_df.drop("names").join(matches_df, _LINE_KEY, "left")


def _remove_purged_records() -> Column:
    records = parse_records("line", StringType())
    retained_records = F.filter(
        records, lambda _, index: ~F.array_contains("places", index)
    )
    return (
        F.when(F.isnull("places"), F.col("line"))
        .when(F.isnull("n_records"), "")
        .otherwise(
            F.concat(F.lit("["), F.array_join(retained_records, ","), F.lit("]"))
        )
    )
