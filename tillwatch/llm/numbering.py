"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import materialize, get_shuffle_partitions

# Up to this many rows, sorting in a single task is faster than distributing the sort.
SINGLE_TASK_MAX_ROWS = 10_000


def with_position(
    df: DataFrame, group: str, section: Column, *order_by: str | Column
) -> DataFrame:
    """Add a consecutive, 0-based ``position`` within each ``group``, ordered by ``section`` and then ``order_by``.

    Each section is sorted independently and offset by the sizes of the preceding ones, so only a group's section
    sizes are gathered in one task. A skewed section, with more than one task's share of all rows, is sorted across
    tasks even if its rows are all equal. Null is treated like any other group or section value, and sorts first.
    """
    columns = [*df.columns, "position"]
    df = df.withColumn(
        "section", F.struct(F.col(group).alias("of"), section.alias("number"))
    )
    sizes = materialize(
        df.groupBy("section")
        .count()
        .withColumn("shift", _sum_preceding_counts("section.of", "section.number"))
    )
    total_rows, max_section_size = sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    skew_threshold = max(total_rows / get_shuffle_partitions(df), SINGLE_TASK_MAX_ROWS)
    if max_section_size <= skew_threshold:
        return _number_by_sections(df, sizes, order_by).select(*columns)
    # Safe to broadcast: there are fewer skewed sections than tasks.
    skewed = (
        sizes.filter(F.col("count") > skew_threshold).drop("count").hint("broadcast")
    )
    non_skewed = _number_by_sections(
        df.join(skewed, "section", "left_anti"), sizes, order_by
    )
    return non_skewed.select(*columns).union(
        _number_by_range_partitions(df.join(skewed, "section"), order_by).select(
            *columns
        )
    )


def _sum_preceding_counts(partition_by: str, order_by: str) -> Column:
    """Return the running sum of ``count``, excluding the current row."""
    return F.sum("count").over(
        Window.partitionBy(partition_by).orderBy(order_by)
    ) - F.col("count")


def _number_by_sections(
    df: DataFrame, sizes: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("section").orderBy(*order_by))
    # Repartition explicitly, or the window would evaluate the ``order_by`` expressions first and shuffle them too.
    ranked = df.repartition("section").withColumn("rank", rank)
    return ranked.join(sizes, "section").withColumn(
        "position", F.expr("shift + rank - 1")
    )


def _number_by_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Number rows using one range partition (``piece``) per task. A unique ``row`` id lets ties span partitions.

    The ids are materialized before use so that a task retry cannot change them.
    """
    sort_keys = ["section", *order_by, "row"]
    numbered = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    sorted_df = numbered.repartitionByRange(
        get_shuffle_partitions(df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"row": F.monotonically_increasing_id(), "piece": F.spark_partition_id()}
        )
    )
    segments = sorted_df.groupBy("section", "piece").agg(
        F.count("*").alias("count"), F.min("row").alias("first_row")
    )
    # Safe to broadcast: each segment starts a section or a partition, so there are fewer than two per task.
    segments = segments.withColumn(
        "earlier", _sum_preceding_counts("section", "piece")
    ).hint("broadcast")
    return sorted_df.join(segments, ["section", "piece"]).withColumn(
        "position", F.expr("shift + earlier + row - first_row")
    )
