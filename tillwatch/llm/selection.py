"""Filter full documents using row keys selected from a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.columns import ColumnOrName, to_utf8_bytes
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.session import materialize


def row_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Build a ``row_key`` struct of id and text hashes to distinguish documents even with null or duplicate ids."""
    return F.struct(
        F.xxhash64(doc_id).alias("id"), F.xxhash64(to_utf8_bytes(text)).alias("text")
    ).alias("row_key")


def filter_by_keys(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join ``docs`` on ``join_key`` against the ``row_key`` column of ``keys_df``.

    The distinct keys are counted first. If there are few enough to broadcast, the texts are not shuffled.
    """
    keys_df = materialize(keys_df.select(F.col("row_key").alias("listed")).distinct())
    keyed_docs = docs.select(F.struct("*").alias("doc"), join_key)
    return keyed_docs.join(
        broadcast_if_small(keys_df, keys_df.count()), F.expr("row_key = listed"), how
    ).select("doc.*")
