"""Shared model utilities: the one-week holdout split, and training, saving and applying a classifier."""

import logging
import math
import uuid
from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.operators.timelines import Period
from tillwatch.session import materialize

log = logging.getLogger(__name__)

WEEK = timedelta(7)


def get_holdout_start(period: Period) -> date:
    """Return the first of the period's last seven days. Models are trained only on earlier data."""
    return period.last - WEEK + timedelta(1)


def bin_feature(feature: str, bin_width: float) -> str:
    """Build SQL that rounds a continuous feature to the nearest multiple of ``bin_width``."""
    return f"floor(({feature}) / {bin_width}D + 0.5D) * {bin_width}D"


def train_classifier(
    df: DataFrame,
    features: Mapping[str, str],
    label: str,
    models_root: str,
    label_spans: float = 1,
) -> str:
    """Fit a logistic regression on the boolean ``label``, save it under ``models_root``, and return its path.

    The saved model contains the full pipeline, including the ``features`` expressions, which prevents
    training-serving skew. The score is the probability that the labeled event occurs at least once
    over a horizon ``label_spans`` times as long as the label window.

    Rows with identical features and label are aggregated into one row weighted by their count. With
    ``bin_feature``, every row still contributes, but the cost of the solver's iterations does not grow
    with table size.
    """
    feature_columns = [f"_{name}" for name in features]
    feature_exprs = ", ".join(
        f"coalesce(CAST({expr} AS DOUBLE), 0D) AS _{name}"
        for name, expr in features.items()
    )
    featurizer = SQLTransformer(statement=f"SELECT *, {feature_exprs} FROM __THIS__")
    grouped = featurizer.transform(df).groupBy(
        *feature_columns, *to_columns(f"CAST({label} AS DOUBLE) AS label")
    )
    intercept, coefficients = _fit_logistic_regression(
        materialize(grouped.agg(*to_columns("count(1) AS weight"))),
        feature_columns,
        label,
    )

    log_odds = " + ".join(
        [
            f"{intercept!r}D",
            *(
                f"{coefficient!r}D * {name}"
                for name, coefficient in zip(feature_columns, coefficients)
            ),
        ]
    )
    score = f"1 - pow(1 + exp({log_odds}), -{label_spans!r}D) AS score"
    model_path = f"{models_root}/{label}-{uuid.uuid4().hex[:12]}"
    PipelineModel(
        [featurizer, SQLTransformer(statement=f"SELECT *, {score} FROM __THIS__")]
    ).save(model_path)
    return model_path


def _fit_logistic_regression(
    weighted_df: DataFrame, feature_columns: list[str], label: str
) -> tuple[float, list[float]]:
    class_counts = Counter(dict(weighted_df.groupBy("label").sum("weight").collect()))
    if not (class_counts[0] and class_counts[1]):
        log.warning(
            "%s has %d true and %d false rows to learn from: using the prior",
            label,
            class_counts[1],
            class_counts[0],
        )
        return math.log((class_counts[1] + 1) / (class_counts[0] + 1)), []
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
            weighted_df
        )
    )
    return model.intercept, model.coefficients.toArray().tolist()


def with_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column using the model saved at ``model_path``."""
    return PipelineModel.load(model_path).transform(df).select(*df.columns, "score")
