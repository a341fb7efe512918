"""Inventory CSV files: scanning published snapshots and writing new ones.

Files are read as text and bound by header name, never by position, so a
file with reordered or extra columns loads correctly. Typing happens once,
in ``stockflow.streaming.snapshots.type_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.sizing import broadcast_if_small
from stockflow.schema import COLUMN_TO_HEADER, MISSING_TOKENS, OBSERVATION_COLUMNS, REQUIRED_HEADERS
from stockflow.session import new_work_dir
from stockflow.sources.csv_records import csv_records, lines_as_records


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def missing_headers(columns) -> list[str]:
    """Required headers absent from a file's header, in the published order."""
    have = set(columns)
    return [h for h in REQUIRED_HEADERS if h not in have]


def with_line_numbers(df: DataFrame, order_cols=("_file", "_start", "_pos")) -> DataFrame:
    """Number rows 1..n in file order without moving them to one task.

    Rows are ordered by (file, split start, position in split). Each split's
    row count is aggregated (one row per split), prefix-summed on that small
    table, and added to the position within the split.
    """
    f, start, pos = order_cols
    first = df.groupBy(f, start).agg(F.min(pos).alias("_p0"), F.count(F.lit(1)).alias("_n"))
    # Part files count on past 99999 without more leading zeros, so they are ordered by number.
    number = F.regexp_extract(f, r"part-(\d+)[^/]*$", 1).try_cast("bigint")
    w = Window.orderBy(number, f, start).rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split (metadata): the unpartitioned window is over that table.
    offsets = first.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # Counting the rows parses every file, so the counts are kept for the size check and the join.
    offsets = df.sparkSession.createDataFrame(offsets.collect(), offsets.schema)
    return (
        df.join(broadcast_if_small(offsets), [f, start])
        .withColumn("line_no", F.col("_off") + F.col(pos) - F.col("_p0") + 1)
        .drop(f, start, pos, "_p0", "_off")
    )


def read_inventory_csv(spark: SparkSession, path: str, snapshot_id: int | None = None, multi_line: bool = True) -> DataFrame:
    """Raw text lines of an inventory CSV (a file or a folder of part files).

    Returns ``snapshot_id, line_no`` and the 15 fields as text under their
    column names; a column the file lacks is null. A missing path or a file
    without data lines raises ``FileNotFoundError`` / ``ValueError`` so the
    caller can report it instead of loading nothing.

    Large files are read by many tasks. ``multi_line`` allows quoted line breaks
    inside fields; without it, every line is taken as a record, which saves
    looking for them.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    names = csv_columns(spark, path)
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)

    def stored(found: DataFrame, *more: str) -> DataFrame:
        """The fields under their column names, written once."""
        fields = {c: F.col("fields").getField(COLUMN_TO_HEADER[c]) if COLUMN_TO_HEADER[c] in names else F.lit(None).cast("string") for c in OBSERVATION_COLUMNS}
        placed = found.select("_file", "_start", "_pos", *more, *[field.alias(c) for c, field in fields.items()])
        # A file can be cut into other splits each time it is read. So it is parsed once, and the stored lines are numbered.
        parsed = f"{new_work_dir(spark, 'csv_lines')}/parsed"
        placed.write.parquet(parsed)
        return spark.read.schema(placed.schema).parquet(parsed)

    def without_headers(records: DataFrame, file: str, start: str, pos: str) -> DataFrame:
        # Every file starts with the header line.
        splits = records.groupBy(file, start).agg(F.min(pos).alias(pos))
        headers = splits.groupBy(file).agg(F.min(F.struct(start, pos)).alias("header"))
        return records.join(broadcast_if_small(headers), file).where(F.struct(start, pos) != F.col("header")).drop("header")

    fields = F.from_csv("text", F.lit(schema), {"escape": '"'}).alias("fields")
    if multi_line:
        lines = lines_as_records(spark, path)
        rows = stored(lines.select(F.col("file").alias("_file"), F.col("start").alias("_start"), F.col("pos").alias("_pos"), "open", fields), "open")
        if rows.where("open").isEmpty():
            rows = without_headers(rows, "_file", "_start", "_pos").drop("open")
        else:
            # Some record spans several lines, so the lines have to be put together first.
            records = without_headers(csv_records(spark, path), "file", "start", "pos")
            place = F.row_number().over(Window.partitionBy("file", "start").orderBy("pos")).cast("bigint")
            rows = stored(records.select(F.col("file").alias("_file"), F.col("start").alias("_start"), place.alias("_pos"), fields))
    else:
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
        rows = stored(
            raw.select(
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_pos"),
                F.struct(*[F.col(f"`{name}`") for name in names]).alias("fields"),
            )
        )
    if rows.isEmpty():
        raise ValueError(f"no data lines in {path}")
    return with_line_numbers(rows).select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), "line_no", *OBSERVATION_COLUMNS
    )


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """The header names of a CSV file (or folder of part files)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def scan_inventory_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Typed inventory rows of a CSV file, with ``row_id`` = line number (file order).

    The file must hold all 15 required headers (in any order, extra columns
    ignored); otherwise ``ValueError`` names the missing ones. Missing-value
    tokens and unreadable text become NULL.
    """
    from stockflow.streaming.snapshots import type_lines

    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    missing = missing_headers(csv_columns(spark, path))
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    typed = type_lines(read_inventory_csv(spark, path, multi_line=multi_line))
    return typed.select(F.col("line_no").alias("row_id"), *OBSERVATION_COLUMNS)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """The optional orders-in-transit CSV: a missing file means no orders.

    Only ``Store ID`` is required (read as ``store_id``); every other column is
    passed through as text under its header name.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "store_id string")
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    if "Store ID" not in raw.columns:
        raise ValueError(f"{path} lacks the Store ID column")
    return raw.withColumnRenamed("Store ID", "store_id")


def scan_order_records(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read free-form orders-in-transit CSV records into rows that keep every column.

    Takes file_id, record_no (0 for a file's header) and text. Returns the rows
    (file_id, record_no, store_id and fields, a list of name and value in
    header order), the records with more fields than their header, and the
    files whose header lacks ``Store ID``, which give no rows.
    """
    # Each match starts at a comma, so one is put before the record.
    raw = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(r',(?:"(?:[^"]++|"")*+"|[^,]*)'), F.lit(0))

    def unquoted(field):
        text = F.substring(field, 2, 2**31 - 1)
        inner = F.replace(F.regexp_extract(text, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        return F.when(text.rlike(r'(?s)^".*"$'), inner).otherwise(text)

    def exact(text):
        # These columns are kept as written, so a padded token is text.
        return F.when(~(text.rlike(r"^\s*$") | text.isin(MISSING_TOKENS)), text)

    headers = records.where("record_no = 0").withColumn("text", F.regexp_replace("text", "^\ufeff", ""))
    headers = headers.where(F.trim("text") != "").select("file_id", F.transform(raw, unquoted).alias("names"))
    fit = F.array_contains("names", "Store ID")
    lines = records.where((F.col("record_no") > 0) & ~F.col("text").rlike(r"^\s*$")).select(
        "file_id", "record_no", "text", F.transform(raw, lambda field: exact(unquoted(field))).alias("values")
    )
    # One header per file; the records of a file must not meet in one task.
    lines = lines.join(broadcast_if_small(headers.where(fit)), "file_id")
    overlong = F.size("values") > F.size("names")
    fields = F.transform("names", lambda name, i: F.struct(name.alias("name"), F.get("values", i).alias("value")))
    rows = lines.where(~overlong).select(
        "file_id",
        "record_no",
        F.get("values", F.array_position("names", F.lit("Store ID")).cast("int") - 1).alias("store_id"),
        fields.alias("fields"),
    )
    return rows, lines.where(overlong).select("file_id", "record_no", "text"), headers.where(~fit)


def write_inventory_csv(stock: DataFrame, path: str) -> None:
    """Write observation rows as CSV with the 15 original headers, in row_id order.

    The rows are range-sorted by row_id across tasks; part files come out in
    order, each with the header line. Nulls are empty fields, dates yyyy-MM-dd,
    fields with a comma, quote or line break are quoted, and surrounding
    spaces of text are kept (Spark's writer trims them by default). ``path`` must be
    a new folder: writing over an existing snapshot is refused.
    """
    ordered = stock.orderBy("row_id").select(
        *[F.col(c).cast("string").alias(COLUMN_TO_HEADER[c]) for c in OBSERVATION_COLUMNS]
    )
    (
        ordered.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


__all__ = [
    "csv_columns",
    "missing_headers",
    "read_orders_csv",
    "scan_inventory_csv",
    "scan_order_records",
    "path_exists",
    "read_inventory_csv",
    "with_line_numbers",
    "write_inventory_csv",
]
