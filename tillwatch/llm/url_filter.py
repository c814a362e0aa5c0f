"""Filter URLs with explicit rules, falling back to a character-level classifier when no rule matches.

Two variable-order Markov models are trained on the characters of allowed and blocked URLs. Platt scaling
converts the difference of their per-character log-likelihoods to a probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.char_models import (
    CharModelScorer,
    lookup_by_label,
    fit_char_models,
    load_char_models,
    lower_case,
    save_char_models,
    witten_bell,
)
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.model_files import SavedModel, raise_if_exists
from tillwatch.llm.texts import BlockFunction, map_texts
from tillwatch.session import materialize

ALLOW, BLOCK = "allow", "block"

_MODEL_KIND = "urls"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule matching URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    label: ColumnOrName | None = None,
    url: ColumnOrName = "url",
    keep: KeepColumns = ("page_id",),
    order: int = 6,
    max_training_bytes: int = 2_000_000,
    block_threshold: float = 0.5,
    save_to: str | None = None,
) -> DataFrame:
    """Compute ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` for each URL.

    The longest matching rule sets the verdict, and block rules win ties. An unmatched URL is blocked if
    its probability exceeds ``block_threshold``. ``log_ratio`` is in bits per character, and is positive
    when the URL is more similar to the blocked examples.

    The models are trained on ``label`` (``allow``, ``block`` or null), falling back to the rule verdict
    where it is null. They are fitted on a sample of about ``max_training_bytes`` of distinct URLs and
    calibrated on all other labeled rows with balanced class weights. If either class has no examples, the
    probability is 0.5. A null URL, or one without ``://``, has an empty host and path.
    ``save_to`` is a new directory in which to save the models and calibration for ``classify_by_model``.
    Empty input returns no rows. Other columns are ignored, and an output column replaces a ``keep``
    column of the same name.
    """
    raise_if_exists(pages.sparkSession, save_to)
    urls = _match_rules(
        pages,
        rules,
        url,
        keep,
        label=(F.lit(None) if label is None else to_column(label)).cast("string"),
    )
    urls = urls.withColumn(
        "label",
        F.when(F.col("label").isin(ALLOW, BLOCK), F.col("label")).otherwise(
            _rule_verdict(rules)
        ),
    )
    models = fit_char_models(urls, order, witten_bell, max_training_bytes)
    scored = materialize(
        _score_urls(
            urls.withColumn("was_fitted", models.was_fitted),
            models.labels,
            models.levels,
        )
    )
    slope, intercept = _fit_calibration(
        scored.filter("label IS NOT NULL AND NOT was_fitted")
    )
    if save_to:
        save_char_models(
            pages.sparkSession,
            save_to,
            _MODEL_KIND,
            models,
            slope=slope,
            intercept=intercept,
        )
    return _with_verdicts(scored, rules, slope, intercept, block_threshold)


def classify_by_model(
    pages: DataFrame,
    model_path: str,
    rules: Sequence[UrlRule] = (),
    url: ColumnOrName = "url",
    keep: KeepColumns = ("page_id",),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify URLs like ``classify_urls``, using the given ``rules`` and the model it saved at ``model_path``.

    This is a single stateless scan with no shuffle, so ``pages`` may be a stream, such as a crawler's queue.
    """
    saved_model = SavedModel(pages.sparkSession, model_path, _MODEL_KIND)
    scored = _score_urls(
        _match_rules(pages, rules, url, keep), *load_char_models(saved_model)
    )
    return _with_verdicts(
        scored,
        rules,
        saved_model.settings["slope"],
        saved_model.settings["intercept"],
        block_threshold,
    )


def _match_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: ColumnOrName,
    keep: KeepColumns,
    **extra_columns: Column,
) -> DataFrame:
    """Return each URL as ``text``, with its ``host``, ``path`` and matching ``rule``."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url_string = F.coalesce(to_column(url).cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url_string, _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )
    urls = pack_columns(
        pages,
        keep,
        text=to_utf8_bytes(url),
        host=host,
        path=F.regexp_extract(url_string, _HOST_AND_PATH_PATTERN, 2),
        **extra_columns,
    )
    return urls.withColumn("rule", _longest_matching_rule(rules))


def _score_urls(urls: DataFrame, labels: list[str], levels: Broadcast) -> DataFrame:
    def make_block_function() -> BlockFunction:
        scorer = CharModelScorer(levels.value)

        def process_block(block: pa.Array) -> list[np.ndarray]:
            if labels != [ALLOW, BLOCK]:
                return [np.zeros(len(block))]
            allowed_entropy, blocked_entropy = scorer.cross_entropies(
                lower_case(block)
            ).T
            return [allowed_entropy - blocked_entropy]

        return process_block

    return map_texts(urls, "log_ratio double", make_block_function)


def _with_verdicts(
    scored: DataFrame,
    rules: Sequence[UrlRule],
    slope: float,
    intercept: float,
    block_threshold: float,
) -> DataFrame:
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    verdict = F.coalesce(
        _rule_verdict(rules),
        F.when(probability > block_threshold, BLOCK).otherwise(ALLOW),
    )
    result_columns = [
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    ]
    return unpack_columns(
        scored.select("kept", "host", "path", "rule", *result_columns)
    )


def _rule_verdict(rules: Sequence[UrlRule]) -> Column:
    return lookup_by_label(
        {rule.name: rule.verdict for rule in sorted(rules)}, "rule", "string"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            rule.name,
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _fit_calibration(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds on a histogram of all rows in ``holdout_df``."""
    bins = (
        holdout_df.groupBy(F.round("log_ratio", 2), F.col("label") == BLOCK)
        .count()
        .collect()
    )
    ratios, is_blocked, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    is_blocked = is_blocked.astype(int)
    class_counts = np.bincount(is_blocked, counts, 2)
    if not class_counts.all():
        return 1.0, 0.0
    # Platt's soft targets keep the slope finite when the classes are perfectly separable.
    targets = (
        np.array([1, class_counts[1] + 1])[is_blocked] / (class_counts + 2)[is_blocked]
    )
    weights = counts / class_counts[is_blocked]
    features = np.stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * weights * probabilities * (1 - probabilities)
        ) @ features.T + 1e-9 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (weights * (targets - probabilities))
        )
    return float(coefficients[0]), float(coefficients[1])
