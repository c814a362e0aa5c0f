"""Maintain SCD Type 2 history tables: new versions, soft deletes, repair and compaction.

A version is valid from the date of ``effective_from_dt`` through ``effective_to_dt``. A key removed
from its source gets a tombstone: an open copy of its latest version with ``deleted_flg`` set to 1.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import to_columns, to_named_columns
from tillwatch.functions.dates import (
    CHANGE_TIME,
    DAY,
    OPEN_END,
    day_of,
    literal,
    midnight,
)
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.sequences import TimeSlices, with_neighbours, with_run_numbers
from tillwatch.operators.timelines import START_DAY, get_latest_versions
from tillwatch.schemas import IS_OPEN, Dimension
from tillwatch.session import materialize, union_all

# Close an open version on the day before a later one starts.
_EFFECTIVE_TO_EXPR = f"IF({IS_OPEN} AND effective_from_dt < new_start, {day_of('new_start')} - 1, effective_to_dt)"


def to_open_versions(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert source rows to open versions effective from their change timestamp."""
    return dimension.history.conform(
        changes_df.withColumns(to_named_columns(effective_from_dt=CHANGE_TIME))
    )


def merge_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    source_keys_df: DataFrame,
    dimension: Dimension,
    batch_date: date,
) -> DataFrame:
    """Merge one day of timestamped source changes into the history.

    Each row of ``changes_df`` (one per key) adds a version and closes the key's earlier open versions. An
    active key missing from both the changes and the full key set in ``source_keys_df`` is soft-deleted as of
    ``batch_date``. Closed versions are returned unchanged, so callers only need to pass the open ones.

    Only the key column is compared with the source, and the missing keys are materialized eagerly. As long as
    they and the changes are small enough to broadcast, the history itself is not shuffled.
    """
    key = dimension.key
    new_versions_df = to_open_versions(changes_df, dimension)
    is_active = f"{IS_OPEN} AND deleted_flg = 0"
    join_condition = F.expr(f"{key} <=> unlisted_key")
    active_df = history_df.filter(is_active)
    missing_keys_df = materialize(
        active_df.select(key).distinct().join(source_keys_df, key, "left_anti")
    )
    missing_keys_df = missing_keys_df.selectExpr(
        f"{key} AS unlisted_key", "true AS is_unlisted"
    )
    flagged_df = _with_new_start(
        history_df.join(missing_keys_df, join_condition, "left"), new_versions_df, key
    )
    is_deleted = f"{is_active} AND is_unlisted AND new_start IS NULL"
    updated_df = flagged_df.withColumns(
        to_named_columns(
            effective_to_dt=f"IF({is_deleted}, {literal(batch_date)} - 1, {_EFFECTIVE_TO_EXPR})"
        )
    )
    deleted_df = _with_new_start(
        active_df.join(missing_keys_df, join_condition, "left_semi"),
        new_versions_df,
        key,
    ).filter("new_start IS NULL")
    latest_deleted_df = get_latest_versions(deleted_df.select(*history_df.columns), key)
    tombstones_df = latest_deleted_df.withColumns(
        to_named_columns(
            effective_from_dt=midnight(literal(batch_date)), deleted_flg="1"
        )
    )
    return union_all(
        [updated_df.select(*history_df.columns), new_versions_df, tombstones_df]
    )


def merge_full_snapshot(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    dimension: Dimension,
    batch_date: date,
) -> DataFrame:
    """Merge a daily full snapshot, with one row per key and no change timestamps, into the history.

    Changes are detected by comparing the snapshot with each key's latest open version.
    """
    current_df = get_latest_versions(history_df.filter(IS_OPEN), dimension.key).filter(
        "deleted_flg = 0"
    )
    return apply_snapshot_diff(
        history_df,
        diff_snapshot(current_df, snapshot_df, dimension),
        dimension,
        datetime.combine(batch_date, time.min),
    )


def diff_snapshot(
    current_df: DataFrame, snapshot_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys that differ between the current versions and a full snapshot, with both sets of attributes.

    ``held`` (current values) is null for inserted keys, and ``listed`` (snapshot values) for deleted keys.
    """
    key = dimension.key
    attributes_struct = f"struct({', '.join(dimension.attributes)})"
    existing_df = current_df.selectExpr(key, f"{attributes_struct} AS held")
    snapshot_df = snapshot_df.selectExpr("*", f"{attributes_struct} AS listed").drop(
        *dimension.attributes
    )
    return existing_df.join(snapshot_df, key, "full").filter("NOT held <=> listed")


def apply_snapshot_diff(
    history_df: DataFrame,
    diff_df: DataFrame,
    dimension: Dimension,
    effective_from: datetime,
) -> DataFrame:
    """Upsert or soft-delete each key in a ``diff_snapshot`` result as of ``effective_from``."""
    new_versions_df = diff_df.selectExpr(
        dimension.key,
        *(f"coalesce(listed, held).{name} AS {name}" for name in dimension.attributes),
        f"{literal(effective_from)} AS effective_from_dt",
        "IF(listed IS NULL, 1, 0) AS deleted_flg",
    )
    retained_df = _with_new_start(history_df, new_versions_df, dimension.key).filter(
        "NOT effective_from_dt <=> new_start"
    )
    updated_df = retained_df.withColumns(
        to_named_columns(effective_to_dt=_EFFECTIVE_TO_EXPR)
    ).select(*history_df.columns)
    return updated_df.unionByName(dimension.history.conform(new_versions_df))


def _with_new_start(
    history_df: DataFrame, new_versions_df: DataFrame, key: str
) -> DataFrame:
    """Add ``new_start``, the start time of the key's new version, if any. Expects at most one per key."""
    return join_lookup(
        history_df,
        new_versions_df.selectExpr(key, "effective_from_dt AS new_start"),
        key,
        "left",
    )


def with_adjacent_versions(
    versions_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add lag/lead columns over each key's distinct versions using ``with_neighbours``."""
    return with_neighbours(
        versions_df,
        keys,
        ["effective_from_dt"],
        value_columns,
        TimeSlices(DAY),
        before,
        after,
    )


def rebuild_end_dates(versions_df: DataFrame, key: str) -> DataFrame:
    """Close each distinct version on the day before the next one starts, leaving the last one open."""
    with_next_df = with_adjacent_versions(
        versions_df, [key], ["effective_from_dt"], after=1
    )
    end_date_expr = (
        f"coalesce({day_of('next1_effective_from_dt')} - 1, {literal(OPEN_END)})"
    )
    return with_next_df.withColumns(
        to_named_columns(effective_to_dt=end_date_expr)
    ).select(*versions_df.columns)


def compact(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge contiguous versions with identical values. The ``versions`` column counts how many were merged."""
    key = dimension.key
    tracked_columns = [*dimension.attributes, "deleted_flg"]
    versions_df = history_df.distinct().selectExpr(
        key,
        f"struct({', '.join(tracked_columns)}) AS state",
        "effective_from_dt",
        "effective_to_dt",
    )
    with_previous_df = with_adjacent_versions(
        versions_df, [key], ["state", "effective_to_dt"], before=1
    )
    continues_run = (
        f"state <=> prev1_state AND {START_DAY} <= prev1_effective_to_dt + 1"
    )
    return (
        with_run_numbers(
            with_previous_df,
            key,
            ["effective_from_dt"],
            f"NOT ({continues_run})",
            TimeSlices(DAY),
        )
        .groupBy(key, "run_no", "state")
        .agg(
            *to_columns(
                "min(effective_from_dt) AS effective_from_dt",
                "max_by(effective_to_dt, effective_from_dt) AS effective_to_dt",
                "count(1) AS versions",
            )
        )
        .selectExpr("*", "state.*")
        .select(*dimension.history.columns, "versions")
    )


def build_change_log(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with old and new values as strings."""
    tracked_columns = [*dimension.attributes, "deleted_flg"]
    change_structs = ", ".join(
        f"struct('{name}' AS attribute, CAST(prev1_{name} AS STRING) AS old_value,"
        f" CAST({name} AS STRING) AS new_value)"
        for name in tracked_columns
    )
    return (
        with_adjacent_versions(
            history_df.distinct(), [dimension.key], tracked_columns, before=1
        )
        .filter("prev1_deleted_flg IS NOT NULL")
        .selectExpr(
            dimension.key,
            "effective_from_dt AS changed_at",
            f"inline(array({change_structs}))",
        )
        .filter("NOT old_value <=> new_value")
    )
