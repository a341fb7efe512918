"""CSV records of large files, found by many tasks at once.

A line break inside a quoted field doesn't end its record, so a task that starts in
the middle of a file can't tell where records begin. But it can tell for each line
whether a quoted field is open behind it, both if one was open before the line and
if none was. Such answers compose: first along the lines of a split, then along the
few splits of a file. That settles every line, and only the lines of records that
span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.sizing import broadcast_if_small
from stockflow.session import new_work_dir

#: Fields, each behind a comma, of which the last is quoted and not closed.
_OPEN_FIELD = r'(?s)^(?:,(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+))*+,"(?:[^"]++|"")*+$'


def lines_as_records(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files that aren't blank: file, start (of the split), pos, text and open.

    open tells whether a line leaves a quoted field open, if none was before it. If
    it is false for all lines, each of them is a record. pos has no gaps within a split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.regexp_replace("value", r"\r\z", "").alias("text")
    )
    is_open = F.contains("text", F.lit('"')) & F.concat(F.lit(","), "text").rlike(_OPEN_FIELD)
    return lines.where(F.trim("text") != "").select("file", "start", F.monotonically_increasing_id().alias("pos"), "text", is_open.alias("open"))


def _open_after(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Replace shut and open, the answers for single rows, by those for all rows of the group up to each.

    shut tells whether a field is open after a row if none was before it, and open
    if one was. A row with two equal answers settles the matter; one that turns the
    two round counts as a turn.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = F.sum((F.col("shut") & ~F.col("open")).cast("int")).over(so_far)
    settled = F.last(F.when(F.col("shut") == F.col("open"), F.struct("shut", "turns")), ignorenulls=True).over(so_far)
    turned = df.withColumn("turns", turns).withColumn("settled", settled)
    odd = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    return turned.withColumns({name: F.coalesce("settled.shut", F.lit(name == "open")) != odd for name in ("shut", "open")}).drop("turns", "settled")


def _before(column: Column, group: list[str], order: str) -> Column:
    return F.lag(column, 1, False).over(Window.partitionBy(*group).orderBy(order))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of a folder of them, as text: file, start (of the split), pos and text.

    Within a file, records follow each other by start and pos. Blank lines between
    records are left out. The lines are stored first, so later reads find the same
    splits whatever the settings are by then.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    stored = f"{new_work_dir(spark, 'csv_records')}/lines"
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)

    split = ["file", "start"]
    marked = lines.withColumns({"shut": F.concat(F.lit(","), "value").rlike(_OPEN_FIELD), "open": F.concat(F.lit(',"'), "value").rlike(_OPEN_FIELD)})
    known = _open_after(marked, split, "pos")
    splits = known.groupBy(*split).agg(F.max_by(F.struct("shut", "open"), "pos").alias("last")).select(*split, "last.*")
    # One row per split: what is open before each, as nothing is before a file's first.
    begun = _open_after(splits, ["file"], "start").select(*split, _before(F.col("shut"), ["file"], "start").alias("begun"))
    placed = known.join(broadcast_if_small(begun), split)
    after = F.when(F.col("begun"), F.col("open")).otherwise(F.col("shut"))
    before = F.lag("after").over(Window.partitionBy(*split).orderBy("pos"))
    placed = placed.withColumn("after", after).withColumn("before", F.coalesce(before, "begun")).select(*split, "pos", "value", "before", "after")

    whole = placed.where(~F.col("before") & ~F.col("after")).select(*split, "pos", F.col("value").alias("text"))
    # Lines of longer records, each record under its first line. These are few, so a file's are ordered by one task.
    parts = placed.where(F.col("before") | F.col("after"))
    first = F.last(F.when(~F.col("before"), F.struct("start", "pos")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("start", "pos").rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = parts.withColumn("first", first).groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("start", "pos", "value"))).alias("lines"))
    long = joined.select("file", "first.start", "first.pos", F.array_join(F.col("lines")["value"], "\n").alias("text"))
    return whole.unionByName(long).withColumn("text", F.regexp_replace("text", r"\r\z", "")).where(F.trim("text") != "")
