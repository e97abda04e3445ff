"""Merge inserts, updates and deletes, which may arrive duplicated and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.selection import filter_to_date_range_of

_MERGE_KEYS = ["id", "date"]


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each ``id`` and ``date``.

    ``is_delete`` is renamed to ``deleted``, and deleted rows have null sales.
    """
    payload = F.struct(
        *(name for name in updates.columns if name not in (*_MERGE_KEYS, "received_at"))
    )
    latest = updates.groupBy(*_MERGE_KEYS).agg(
        F.max_by(payload, "update_id").alias("winner")
    )
    return (
        latest.select(*_MERGE_KEYS, "winner.*")
        .withColumnRenamed("is_delete", "deleted")
        .withColumn("sales", F.when(~F.col("deleted"), F.col("sales")))
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``get_latest_changes`` output into ``target``, ignoring stale changes.

    Target columns missing from ``changes`` keep their values and are null in inserted rows.
    """
    update_cols = [
        name
        for name in target.columns
        if name in changes.columns and name not in _MERGE_KEYS
    ]
    joined = target.join(
        changes.select(*_MERGE_KEYS, F.struct(*update_cols).alias("change")),
        _MERGE_KEYS,
        "full",
    )
    is_newer = F.col("update_id").isNull() | (
        F.col("change.update_id") > F.col("update_id")
    )
    should_apply = F.col("change").isNotNull() & is_newer
    merged_values = {
        name: F.when(should_apply, joined.change[name]).otherwise(joined[name])
        for name in update_cols
    }
    return joined.withColumns(merged_values).select(*target.columns)


def apply_sparse_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert like ``apply_changes``, when the changes affect only a few days of a long history.

    The target is only filtered by the changed keys, so a small change set avoids shuffling it.
    """
    matched = (
        filter_to_date_range_of(target, changes)
        .join(changes, _MERGE_KEYS, "left_semi")
        .distinct()
    )
    unmatched = target.join(changes, _MERGE_KEYS, "left_anti")
    return unmatched.unionByName(apply_changes(matched, changes)).select(
        *target.columns
    )


def with_day_labels(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fill null ``d`` and ``wm_yr_wk`` in new rows from the calendar, deduplicated by date."""
    label_cols = [name for name in ("d", "wm_yr_wk") if name in df.columns]
    if not label_cols:
        return df
    labels_by_date = calendar.groupBy("date").agg(
        F.min(F.struct(*label_cols)).alias("listed")
    )
    filled = {name: F.coalesce(name, f"listed.{name}") for name in label_cols}
    return (
        df.join(F.broadcast(labels_by_date), "date", "left")
        .withColumns(filled)
        .select(*df.columns)
    )
