"""Batch operators over published snapshots: header gate, typing of raw
lines, change events, per-snapshot KPIs, update messages, row-level
differences between consecutive snapshots, and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import (
    is_low,
    is_out,
    parse_date_text,
    parse_decimal_text,
    parse_integer_text,
    revenue,
    revenue_total,
    null_if_missing,
)
from stockflow.operators.positions import latest_position
from stockflow.operators.sizing import broadcast_if_small, semi_join_small
from stockflow.schema import (
    DECIMAL_COLUMNS,
    DEFAULT_CACHE_TTL_SECONDS,
    DEFAULT_CHANGE_LOW_THRESHOLD,
    DEFAULT_REORDER_POINT,
    INTEGER_COLUMNS,
    OBSERVATION_COLUMNS,
    REQUIRED_HEADERS,
    TEXT_COLUMNS,
)
from stockflow.sources.json_records import JSON_OPTIONS, record_struct


def schema_gate(manifest: DataFrame) -> DataFrame:
    """Per distinct snapshot: accepted when its header holds all 15 required names.

    ``missing`` lists the absent names in the published order (empty when
    accepted). Names match exactly; order and extra names do not matter. A
    snapshot announced twice appears once (its manifest lines are copies).
    """
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    missing = F.filter(required, lambda h: ~F.coalesce(F.array_contains(F.col("header"), h), F.lit(False)))
    return (
        manifest.dropDuplicates(["snapshot_id"])
        .select("snapshot_id", "published_at", missing.alias("missing"))
        .select("snapshot_id", "published_at", (F.size("missing") == 0).alias("accepted"), "missing")
    )


def type_lines(lines: DataFrame) -> DataFrame:
    """Raw text lines to typed inventory rows.

    Missing-value tokens, blank fields and unreadable text become NULL. Dates
    are yyyy-MM-dd with an optional time of day; whole numbers may carry a zero
    fraction; decimals are exact; text columns keep their text unchanged.
    """
    typed = {}
    for c in OBSERVATION_COLUMNS:
        if c == "date":
            typed[c] = parse_date_text(c)
        elif c in INTEGER_COLUMNS:
            typed[c] = parse_integer_text(c)
        elif c in DECIMAL_COLUMNS:
            typed[c] = parse_decimal_text(c)
        else:
            assert c in TEXT_COLUMNS
            typed[c] = null_if_missing(c)
    return lines.select("snapshot_id", "line_no", *[typed[c].alias(c) for c in OBSERVATION_COLUMNS])


def accepted_snapshots(manifest: DataFrame) -> DataFrame:
    return schema_gate(manifest).where("accepted").select("snapshot_id", "published_at")


def lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines of the snapshots listed in ``ids`` (a ``snapshot_id`` column).

    Every line of a snapshot shares its id, so a shuffle join on the id alone
    would send a whole snapshot to one task. The id list is metadata (one row
    per published file) and is broadcast after its size is checked.
    """
    return semi_join_small(lines, ids.select("snapshot_id"), "snapshot_id")


def snapshot_ingest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed lines of every accepted snapshot; lines of rejected ones are left out."""
    return type_lines(lines_of(lines, accepted_snapshots(manifest)))


def ingest_report(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per snapshot: whether it was loaded, and why not.

    status is 'loaded' (with its line count), 'empty' for an accepted snapshot
    without lines, or 'rejected' with the header names it lacks.
    """
    counts = lines.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        schema_gate(manifest)
        .join(counts, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "published_at",
            F.when(~F.col("accepted"), F.lit("rejected"))
            .when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
            .otherwise(F.lit("loaded"))
            .alias("status"),
            F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
            "missing",
        )
    )


def write_snapshot_rows(typed: DataFrame, path: str) -> None:
    """Write typed snapshot rows as a table partitioned by snapshot_id.

    Only the partitions of the snapshots present in ``typed`` are replaced, so
    reloading a snapshot leaves one copy of it and the others untouched.
    """
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(path)
    )


def change_events(
    typed: DataFrame,
    accepted: DataFrame,
    first_snapshot_id: Column,
    low_threshold: int = DEFAULT_CHANGE_LOW_THRESHOLD,
) -> DataFrame:
    """One change event per accepted snapshot; one without lines has zero rows.

    The snapshot ``first_snapshot_id`` is the 'initial_load'; others are
    'update' events with low and out-of-stock line counts of that snapshot
    alone (not a difference). ``rows`` counts lines, repeats included.
    """
    counts = typed.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_low("inventory_level", low_threshold)).alias("low"),
        F.count_if(is_out()).alias("out"),
    )
    initial = F.col("snapshot_id") == first_snapshot_id
    return accepted.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "published_at",
        F.when(initial, F.lit("initial_load")).otherwise(F.lit("update")).alias("event_type"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(~initial, F.coalesce("low", F.lit(0))).alias("low_stock"),
        F.when(~initial, F.coalesce("out", F.lit(0))).alias("out_of_stock"),
    )


def change_summary(manifest: DataFrame, lines: DataFrame, low_threshold: int = DEFAULT_CHANGE_LOW_THRESHOLD) -> DataFrame:
    """Change events of all accepted snapshots, computed in one batch."""
    accepted = accepted_snapshots(manifest)
    typed = snapshot_ingest(manifest, lines)
    first = accepted.select(F.min("snapshot_id")).scalar()
    return change_events(typed, accepted, first, low_threshold)


def snapshot_kpis(typed: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT, snapshots: DataFrame | None = None) -> DataFrame:
    """Per snapshot, the stock KPIs over each pair's latest line (ties to the later line).

    Snapshots without a line that names both store and product have no row,
    unless ``snapshots`` lists them; then their KPIs are zero.
    """
    pos = latest_position(typed, keys=("snapshot_id", "store_id", "product_id"), order_col="line_no")
    kpis = pos.groupBy("snapshot_id").agg(
        F.count_distinct("store_id").alias("total_stores"),
        F.count_distinct("product_id").alias("total_products"),
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.count_if(is_low("inventory_level", reorder_point)).alias("low_stock"),
        F.count_if(is_out()).alias("out_of_stock"),
        revenue_total(revenue()).alias("total_revenue"),
    )
    return kpis if snapshots is None else snapshots.select("snapshot_id").join(kpis, "snapshot_id", "left").na.fill(0)


def snapshot_category_stock(typed: DataFrame) -> DataFrame:
    """Per snapshot and category: stock on hand over each pair's latest line."""
    pos = latest_position(typed, keys=("snapshot_id", "store_id", "product_id"), order_col="line_no")
    return (
        pos.where(F.col("category").isNotNull())
        .groupBy("snapshot_id", "category")
        .agg(F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"))
    )


def iso_instant(ts: str | Column) -> Column:
    """A timestamp as ISO-8601 text with its UTC offset, e.g.
    '2024-03-10T09:41:34+00:00'; fractional seconds appear only when non-zero.

    The offset is that of the session time zone, so the text always names the
    same instant.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx")
    fraction = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.unix_micros(c) % 1_000_000 != 0, fraction).otherwise(whole)


def update_messages(typed: DataFrame, events: DataFrame) -> DataFrame:
    """One JSON message per line: {timestamp, data, changes} of its snapshot.

    ``data`` is the line keyed by the CSV headers with nulls kept; ``changes``
    is the snapshot's change event. The events side has one row per snapshot.
    """
    ev = events.select(
        "snapshot_id",
        iso_instant("published_at").alias("_ts"),
        F.struct("event_type", "rows", "low_stock", "out_of_stock").alias("_changes"),
    )
    # One row per snapshot; joining on the snapshot id alone must not shuffle
    # the lines, which all share it.
    return typed.join(broadcast_if_small(ev), "snapshot_id").select(
        "snapshot_id",
        "line_no",
        F.to_json(
            F.struct(F.col("_ts").alias("timestamp"), record_struct().alias("data"), F.col("_changes").alias("changes")),
            JSON_OPTIONS,
        ).alias("message"),
    )


def pair_levels(typed: DataFrame) -> DataFrame:
    """Per snapshot and (store, product): the level on the pair's highest line."""
    return (
        typed.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("snapshot_id", "store_id", "product_id")
        .agg(F.max_by("inventory_level", "line_no").alias("level"))
    )


def snapshot_row_changes(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """For each accepted snapshot after the first: pairs added, removed and with a
    changed level against the previous accepted snapshot.

    The previous snapshot's pairs are relabelled with the next accepted id and
    full-outer-joined to the current ones on (snapshot, store, product), so
    each pair is compared once with no per-snapshot loop.
    """
    accepted = accepted_snapshots(manifest).select("snapshot_id")
    # One row per accepted snapshot (metadata): the window runs over that table.
    nxt = broadcast_if_small(accepted.withColumn("next_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id"))))
    levels = pair_levels(type_lines(lines_of(lines, accepted)))
    prev = levels.join(nxt.where(F.col("next_id").isNotNull()), "snapshot_id").select(
        F.col("next_id").alias("snapshot_id"), "store_id", "product_id", F.col("level").alias("prev_level"),
        F.lit(True).alias("_before"),
    )
    cur = levels.withColumn("_now", F.lit(True))
    both = cur.join(prev, ["snapshot_id", "store_id", "product_id"], "full_outer")
    counts = both.groupBy("snapshot_id").agg(
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("added"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("removed"),
        F.count_if(F.col("_now") & F.col("_before") & ~F.col("level").eqNullSafe(F.col("prev_level"))).alias("changed"),
    )
    pairs = nxt.where(F.col("next_id").isNotNull()).select(
        F.col("next_id").alias("snapshot_id"), F.col("snapshot_id").alias("previous_snapshot_id")
    )
    return pairs.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "previous_snapshot_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")],
    )


def _ts(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    return F.lit(v)


def latest_accepted(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed lines of the accepted snapshot with the highest id; publication time plays no part."""
    latest = accepted_snapshots(manifest).select(F.max("snapshot_id")).scalar()
    return type_lines(lines.where(F.col("snapshot_id") == latest))


def fresh_snapshot(
    manifest: DataFrame, lines: DataFrame, as_of, ttl_seconds: int = DEFAULT_CACHE_TTL_SECONDS
) -> DataFrame:
    """The newest accepted snapshot while it is fresh (published less than
    ``ttl_seconds`` before ``as_of``), else no rows. Older snapshots never appear."""
    fresh_until = F.col("published_at") + F.make_interval(secs=F.lit(ttl_seconds))
    pick = accepted_snapshots(manifest).select(
        F.max_by(F.when(fresh_until > _ts(as_of), F.col("snapshot_id")), F.col("snapshot_id"))
    ).scalar()
    return type_lines(lines.where(F.col("snapshot_id") == pick))
