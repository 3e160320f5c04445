"""Read and write the landing folder: text files with one unparsed page body per line.

Each write creates a *delivery*: a timestamped subfolder that is written to a staging location and
then renamed into place. Spark numbers its files in partition order, so a record's path and offset
determine its ingestion order. Files written directly to the folder by other loaders are also read.

An overwriting delivery moves all other data to ``<folder>_retired`` only after it is committed,
so a failure at any point leaves either all the old lines or all the new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.functions.json_pages import STRICT_JSON
from tapledger.operators.skew import lookup_join
from tapledger.schema import LINE_ORDER, RAW_SCHEMA
from tapledger.scratch import ScratchWorkspace
from tapledger.session import checkpoint
from tapledger.sources import folders

SCAN_ORDER = ("delivery", "file_no", "split_start", "scan_no")

_DELIVERY_PREFIX = "delivery-"
_REPLACING = "_REPLACING"
_ORIGINS_FOLDER = "_origins"
# Extracts the delivery and run from a file's path; empty for files outside a delivery.
_DELIVERY_SQL = f"regexp_extract(_metadata.file_path, '/({_DELIVERY_PREFIX}[^/]*(/run=[^/]*)?)/[^/]*$')"
_DELIVERY_TIMESTAMP_PATTERN = (
    rf"\A{_DELIVERY_PREFIX}(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d{{6}}).*"
)


def to_single_line(body: Column | str) -> Column:
    """Replace CR and LF with spaces. This is safe because valid JSON has them only between tokens."""
    space = F.lit(" ")
    return F.replace(F.replace(body, F.lit("\r"), space), F.lit("\n"), space)


def write_delivery(
    lines_df: DataFrame,
    folder: str,
    *,
    overwrite: bool = False,
    delivery: str | None = None,
    run_order: Sequence[str] = (),
    origins: DataFrame | None = None,
) -> None:
    """Write the ``line`` column as a delivery, preserving row order.

    Args:
        overwrite: Replace the contents of ``folder`` instead of appending. Sibling data is unaffected.
        delivery: The delivery name, generated by default. Reusing a name replaces that delivery.
        run_order: Sort the lines by ``run`` and then by these columns instead. Each run must be
            contained in a single partition, so that sorting needs no shuffle.
        origins: Lineage metadata with each line's original position; see :func:`replace_lines`.
    """
    spark = lines_df.sparkSession
    delivery_name = _DELIVERY_PREFIX + (delivery or folders.timestamped_name())
    with ScratchWorkspace(spark, "_incoming", inside=folder) as workspace:
        staging_path = workspace.new_folder()
        if run_order:
            sorted_df = lines_df.sortWithinPartitions("run", *run_order).select(
                "run", "line"
            )
            folders.success_marker_writer(sorted_df).partitionBy("run").text(
                staging_path
            )
        else:
            folders.success_marker_writer(lines_df.select("line")).text(staging_path)
        if origins is not None:
            origins.write.parquet(
                folders.join_path(staging_path, _ORIGINS_FOLDER, "lines")
            )
        if overwrite:
            folders.write_text(spark, folders.join_path(staging_path, _REPLACING), "")

        _finish_pending_overwrite(spark, folder)
        if folders.exists(spark, folders.join_path(folder, delivery_name)):
            _retire(spark, folder, [delivery_name])
        folders.move(spark, staging_path, folders.join_path(folder, delivery_name))
    if overwrite:
        _finish_pending_overwrite(spark, folder)


def replace_lines(lines_df: DataFrame, folder: str) -> None:
    """Overwrite the folder with numbered lines, preserving their order.

    :func:`read_numbered_lines` returns them with their original file name, line number and timestamp.
    """
    delivery = folders.timestamped_name()
    run = F.format_string("%08d", F.spark_partition_id())
    # The lower 33 bits of the generated id hold the row index within the partition.
    row_number = (F.monotonically_increasing_id() % 2**33 + 1).cast("int")
    indexed_df = checkpoint(
        lines_df.orderBy(*LINE_ORDER).withColumns({"run": run, "row": row_number})
    )
    origins_df = indexed_df.select(
        F.concat(F.lit(f"{_DELIVERY_PREFIX}{delivery}/run="), "run").alias("delivery"),
        F.col("row").alias("line_no"),
        F.struct(*LINE_ORDER).alias("origin"),
    )
    write_delivery(
        indexed_df,
        folder,
        overwrite=True,
        delivery=delivery,
        run_order=["row"],
        origins=origins_df,
    )


def retired_folder(folder: str) -> str:
    """Return the archive path for replaced files. Their lines are never read again and may be expired."""
    return f"{folder.rstrip('/')}_retired"


def is_delivered(spark: SparkSession, folder: str, delivery: str) -> bool:
    """Return whether the named delivery was committed, even if it has since been replaced."""
    retired_root = retired_folder(folder)
    retired_paths = (
        folders.join_path(retired_root, name)
        for name in folders.list_names(spark, retired_root)
    )
    paths = (
        folders.join_path(parent, _DELIVERY_PREFIX + delivery)
        for parent in (folder, *retired_paths)
    )
    return any(folders.is_complete(spark, path) for path in paths)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` in the landing folder, including blank and malformed ones."""
    return _read_text(spark, folder).toDF("line")


def read_lines_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but add the :data:`SCAN_ORDER` columns for sorting by ingestion order.

    Files directly in the folder sort first. Files without a Spark part number, such as those from
    other loaders, are ordered by modification time.
    """
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return _read_text(spark, folder).select(
        F.expr(_DELIVERY_SQL).alias("delivery"),
        F.coalesce(part_number(), modified_at).alias("file_no"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` with its ``file_name``, ``line_no`` and ``landed_at`` for auditing."""
    lines_df = add_line_numbers(_with_source_metadata(_read_text(spark, folder)))
    candidates = (
        folders.join_path(path, _ORIGINS_FOLDER, "lines")
        for path in _list_deliveries(spark, folder)
    )
    origin_paths = [path for path in candidates if folders.exists(spark, path)]
    if not origin_paths:
        return lines_df
    with_delivery_df = lines_df.withColumn(
        "delivery", F.regexp_replace("file_name", "/[^/]*$", "")
    )
    origin = F.coalesce("origin", F.struct(*LINE_ORDER))
    return (
        with_delivery_df.join(
            spark.read.parquet(*origin_paths), ["delivery", "line_no"], "left"
        )
        .withColumns({name: origin[name] for name in LINE_ORDER})
        .select(lines_df.columns)
    )


def stream_lines(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream lines from new files, about ``max_bytes`` per micro-batch, without line numbers."""
    reader = spark.readStream
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return _with_source_metadata(reader.text(folder, recursiveFileLookup=True))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a :func:`stream_lines` batch that is still in file order.

    Large files are read in splits. Lines are numbered within each split and then offset by the
    line count of the file's preceding splits, so no file has to be processed by a single task.
    """
    split_keys = ["file_name", "split_start"]
    indexed_df = checkpoint(
        lines_df.withColumn("scan_no", F.monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("scan_no").alias("last")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = splits_df.select(
        *split_keys, (F.sum("size").over(file_window) - F.col("last")).alias("shift")
    )
    return lookup_join(indexed_df, offsets_df, split_keys).selectExpr(
        "file_name", "int(scan_no + shift) AS line_no", "landed_at", "line"
    )


def scan_records(
    spark: SparkSession, folder: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read all records with a fixed schema, without inferring types or rejecting malformed lines.

    Text after a line's leading JSON value is ignored. An object yields one record, an array of
    objects one per element, a blank line none and any other line one all-null record. Missing
    fields are null and unknown fields are dropped.
    """
    reader = spark.read.schema(schema).options(**STRICT_JSON)
    return reader.json(
        _list_current_paths(spark, folder), mode="PERMISSIVE", recursiveFileLookup=True
    )


def part_number() -> Column:
    """Extract the partition number from the input file name; null if it is not a Spark part file."""
    return F.regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)-", 1).try_cast(
        "bigint"
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(_list_current_paths(spark, folder), recursiveFileLookup=True)


def _list_deliveries(spark: SparkSession, folder: str) -> list[str]:
    names = folders.list_names(spark, folder)
    return [
        folders.join_path(folder, name)
        for name in names
        if name.startswith(_DELIVERY_PREFIX)
    ]


def _find_pending_overwrites(spark: SparkSession, deliveries: list[str]) -> list[str]:
    """Return the latest overwriting delivery, if any, that has not finished retiring the old data."""
    return [
        path for path in deliveries if folders.exists(spark, f"{path}/{_REPLACING}")
    ][-1:]


def _list_current_paths(spark: SparkSession, folder: str) -> list[str]:
    deliveries = _list_deliveries(spark, folder)
    if pending_overwrites := _find_pending_overwrites(spark, deliveries):
        return pending_overwrites
    incomplete_paths = {
        path for path in deliveries if not folders.is_complete(spark, path)
    }
    if not incomplete_paths:
        return [folder]
    paths = (
        folders.join_path(folder, name) for name in _list_visible_names(spark, folder)
    )
    return [path for path in paths if path not in incomplete_paths]


def _finish_pending_overwrite(spark: SparkSession, folder: str) -> None:
    for path in _find_pending_overwrites(spark, _list_deliveries(spark, folder)):
        delivery_name = path.rpartition("/")[2]
        _retire(
            spark,
            folder,
            [
                name
                for name in _list_visible_names(spark, folder)
                if name != delivery_name
            ],
        )
        folders.move(spark, f"{path}/{_REPLACING}", f"{path}/_REPLACED")


def _retire(spark: SparkSession, folder: str, names: list[str]) -> None:
    retired_path = folders.join_path(retired_folder(folder), folders.timestamped_name())
    for name in names:
        folders.move(
            spark,
            folders.join_path(folder, name),
            folders.join_path(retired_path, name),
        )


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.list_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def _with_source_metadata(text: DataFrame) -> DataFrame:
    """Add file metadata. A delivery's files share the timestamp in its name, regardless of task timing."""
    delivery_ts = F.regexp_replace(
        F.expr(_DELIVERY_SQL), _DELIVERY_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6.$7Z"
    )
    landed_at = F.coalesce(
        delivery_ts.try_cast("timestamp"), "_metadata.file_modification_time"
    )
    return text.select(
        F.expr(
            f"concat_ws('/', nullif({_DELIVERY_SQL}, ''), _metadata.file_name) AS file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        landed_at.alias("landed_at"),
        F.col("value").alias("line"),
    )
