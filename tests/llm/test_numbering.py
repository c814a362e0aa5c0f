from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwatch.llm.numbering import SINGLE_TASK_MAX_ROWS, with_position

ROWS = 6 * SINGLE_TASK_MAX_ROWS


@pytest.fixture(scope="module")
def skewed(spark):
    """Create skewed data: a third of the rows are all null, and a third share one hot key midway through a group."""
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id % 5 END AS owner",
        "CASE id % 3 WHEN 1 THEN 50 WHEN 2 THEN id % 101 END AS stretch",
        "IF(id % 3 = 0, NULL, pmod(hash(id), 5000)) AS value",
    )


def test_positions_match_window_row_number(skewed):
    expected_position = (
        F.row_number().over(Window.partitionBy("owner").orderBy("stretch", "value")) - 1
    )
    result_df = with_position(skewed, "owner", F.col("stretch"), "value")
    assert Counter(result_df.collect()) == Counter(
        skewed.withColumn("position", expected_position).collect()
    )


def test_hot_keys_are_split_across_partitions(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": 8,
        }
    )
    result_df = with_position(skewed, "owner", F.col("stretch"), "value")
    partition_sizes = Counter(
        row.task
        for row in result_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == ROWS and max(partition_sizes.values()) < ROWS / 5
