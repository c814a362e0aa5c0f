"""Segment cards by behavior, so that limits can be set per segment."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import to_columns
from tillwatch.plans.ledger import Ledger
from tillwatch.session import materialize

# Sum the logarithms as decimals so that the mean does not depend on row order.
_FEATURES = {
    "log_amt": "CAST(avg(CAST(ln(amt) AS DECIMAL(18,15))) AS DOUBLE)",
    "cash_share": "count_if(oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(1)",
    "night_share": "count_if(hour(trans_date) < 6) / count(1)",
}


def segment_cards(
    spark: SparkSession, data_dir: str, n_segments: int = 4, min_ops: int = 5
) -> DataFrame:
    """Cluster cards by mean log amount, cash share and nighttime share, each scaled to unit variance."""
    cards = materialize(
        Ledger(spark, data_dir)
        .once("card_num", "oper_type", "amt")
        .filter("card_num IS NOT NULL AND amt > 0")
        .groupBy("card_num")
        .agg(
            *to_columns(
                "count(1) AS ops",
                *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
            )
        )
        .filter(f"ops >= {min_ops}")
        .drop("ops")
    )
    if cards.isEmpty():
        return cards.selectExpr("*", "0 AS segment")
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct cards than segments.
        KMeans(
            k=n_segments,
            solver="row",
            seed=1,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(cards)
        .transform(cards)
        .select(*cards.columns, "segment")
    )
