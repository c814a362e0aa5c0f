"""Language identification with interpolated Kneser-Ney character models. Texts that fit no model are rejected."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.char_models import (
    CharModelScorer,
    lookup_by_label,
    fit_char_models,
    kneser_ney,
    load_char_models,
    lower_case,
    save_char_models,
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
from tillwatch.llm.selection import filter_by_keys, row_key
from tillwatch.llm.texts import BlockFunction, map_texts
from tillwatch.session import materialize

UNDETERMINED = "und"

_MODEL_KIND = "languages"
# The rejection threshold is at least this multiple of the median, even if the calibration texts are few or similar.
_MIN_HEADROOM = 1.5
# Total bits by which a text may exceed the threshold, so that one rare word does not get a short text rejected.
_TOLERANCE_BITS = 32


def identify_languages(
    docs: DataFrame,
    label: ColumnOrName = "lang",
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
    order: int = 4,
    max_training_bytes: int = 8_000_000,
    false_rejects: float = 0.001,
    save_to: str | None = None,
) -> DataFrame:
    """Train on the rows with a non-null ``label``, then classify each full text using only its characters.

    - ``lang_pred``: the language with the lowest ``cross_entropy``, in bits per character, with ties broken
      by name. It is ``und`` if the text is null or has no letters, or if no model was trained.
    - ``score``: the confidence in that language relative to the others, from 0 to 1; 0 for ``und``.
    - ``rejected``: the text has no letters, or its cross-entropy is above the ``1 - false_rejects``
      quantile of that language's labelled texts.

    The models are fitted on a deduplicated sample of about ``max_training_bytes``; a text longer than
    that is classified but not used for training. Rejection thresholds are calibrated on the remaining
    labelled rows; a language without any rejects nothing. ``save_to`` is a new directory in which to
    save the models and thresholds for ``identify_by_model``.
    Empty input returns no rows. Other columns are ignored, and a result column replaces a kept one of the same name.
    """
    raise_if_exists(docs.sparkSession, save_to)
    texts = pack_columns(
        docs, keep, text=to_utf8_bytes(text), label=to_column(label).cast("string")
    )
    models = fit_char_models(
        texts.filter("length(text) > 0"), order, kneser_ney, max_training_bytes
    )
    predictions = materialize(
        _predict_languages(
            texts.withColumn("was_fitted", models.was_fitted),
            models.labels,
            models.levels,
        )
    )
    thresholds = _compute_rejection_thresholds(predictions, false_rejects)
    if save_to:
        save_char_models(
            docs.sparkSession, save_to, _MODEL_KIND, models, limits=thresholds
        )
    return _with_rejected_flag(predictions, thresholds)


def identify_by_model(
    docs: DataFrame,
    model: str,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Return the output of ``identify_languages`` using the model it saved in the ``model`` directory.

    This needs no labels and runs as a single scan with no shuffle or materialization, so ``docs`` may be a stream.
    """
    saved_model = SavedModel(docs.sparkSession, model, _MODEL_KIND)
    predictions = _predict_languages(
        pack_columns(docs, keep, text=to_utf8_bytes(text)),
        *load_char_models(saved_model),
    )
    return _with_rejected_flag(predictions, saved_model.settings["limits"])


def drop_rejected(
    docs: DataFrame,
    label: ColumnOrName = "lang",
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    **options: float,
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects with the given ``options``, leaving the rest unchanged."""
    key = row_key(doc_id, text)
    return filter_by_keys(
        docs,
        key,
        identify_languages(docs, label, text, [key], **options).filter("rejected"),
        "left_anti",
    )


def drop_rejected_by_model(
    docs: DataFrame, model: str, text: ColumnOrName = "text"
) -> DataFrame:
    """Drop the rows that ``identify_by_model`` rejects in a single scan, leaving the rest unchanged."""
    return (
        identify_by_model(docs, model, text, [F.struct("*").alias("doc")])
        .filter("NOT rejected")
        .select("doc.*")
    )


def _predict_languages(
    texts: DataFrame, labels: list[str], levels: Broadcast
) -> DataFrame:
    def make_predictor() -> BlockFunction:
        scorer = CharModelScorer(levels.value)
        label_names = pa.array([*labels, UNDETERMINED])

        def predict_block(block: pa.Array) -> tuple:
            strings = lower_case(block)
            lengths = np.array([len(string) + 1 for string in strings])
            has_letter = np.array([any(map(str.isalpha, string)) for string in strings])
            best_index, score, min_entropy = _select_best_language(
                scorer.cross_entropies(strings), lengths
            )
            is_identified = has_letter & bool(labels)
            language = label_names.take(
                np.where(is_identified, best_index, len(labels))
            )
            return (
                language,
                score * is_identified,
                pa.array(min_entropy, mask=~is_identified),
                lengths,
                has_letter,
            )

        return predict_block

    ddl = "lang_pred string, score double, cross_entropy double, length bigint, has_letter boolean"
    return map_texts(texts, ddl, make_predictor)


def _with_rejected_flag(
    predictions: DataFrame, thresholds: dict[str, float]
) -> DataFrame:
    threshold = lookup_by_label(
        thresholds, "lang_pred", "double"
    ) + _TOLERANCE_BITS / F.col("length")
    rejected = F.coalesce(F.col("cross_entropy") > threshold, ~F.col("has_letter"))
    return unpack_columns(
        predictions.select(
            "kept", "lang_pred", "score", "cross_entropy", rejected.alias("rejected")
        )
    )


def _select_best_language(
    entropies: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, softmax weight and cross-entropy of each text's best language.

    Adjacent characters are not independent evidence, so entropy differences are scaled by the square root of the length.
    """
    if not entropies.size:
        entropies = np.zeros((len(lengths), 1))
    min_entropy = entropies.min(axis=1)
    weights = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None])
    return entropies.argmin(axis=1), 1 / weights.sum(axis=1), min_entropy


def _compute_rejection_thresholds(
    predictions: DataFrame, false_rejects: float
) -> dict[str, float]:
    """Compute per-language thresholds. Rounding leaves a few hundred values each, so exact percentiles use bounded memory."""
    calibration_df = predictions.filter(
        "NOT was_fitted AND label = lang_pred AND cross_entropy IS NOT NULL"
    )
    percentiles = calibration_df.groupBy("label").agg(
        F.percentile(F.round("cross_entropy", 2), [0.5, 1.0 - false_rejects])
    )
    return {
        label: max(_MIN_HEADROOM * median, upper)
        for label, (median, upper) in percentiles.collect()
    }
