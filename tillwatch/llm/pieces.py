"""SentencePiece encoding (using a batched Viterbi search) and decoding.

Texts are split into words at boundaries that no piece can span. Within a block, distinct words of equal
length are stacked into a matrix and processed one character at a time: the hashes of all substrings ending
there are looked up in the sorted piece keys, and an argmax sets each word's backpointer. No shuffle is needed.
"""

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch.llm.arrays import (
    SortedHashIndex,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
)
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    to_column,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.piece_model import (
    SPACE_SIGN,
    PieceModel,
    extend_hashes,
    pair_hashes,
    read_piece_model,
)
from tillwatch.llm.texts import (
    SPACE,
    BlockFunction,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
)
from tillwatch.sources.files import FileSystemClient

_ROWS_PER_DECODE = 256
# Longer words rarely share a length and batch poorly, so each is vectorised over its characters instead.
_MAX_BATCHED_LENGTH = 64
_CHARACTERS_PER_LATTICE = 1 << 16


def encode_texts(
    docs: DataFrame,
    model_path: str,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Tokenise each full text into ``piece_ids`` and their count ``n_pieces``, without BOS or EOS tokens.

    ``round_trip`` indicates whether decoding reproduces the text. It is false where encoding is lossy:
    a literal whitespace marker, an unknown character without byte fallback, or extra spaces that are removed.
    Null or empty text produces no pieces, and invalid UTF-8 bytes are read as U+FFFD. Ties between
    paths are broken in favour of the longer last piece. Duplicate rows are each encoded.
    Empty input returns no rows. Only ``keep`` columns pass through; output columns override any of the same name.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def create_encoder() -> BlockFunction:
        codec = PieceCodec(PieceModel(*model.value))

        def encode_block(texts: pa.Array) -> tuple[pa.Array, ...]:
            ids = codec.encode(texts)
            return (
                ids,
                ids.value_lengths(),
                pc.equal(codec.decode(ids).flatten(), texts),
            )

        return encode_block

    packed_df = pack_columns(
        docs,
        keep,
        text=to_utf8_bytes(F.make_valid_utf8(to_column(text).cast("string"))),
    )
    output_ddl = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return unpack_columns(
        map_texts(packed_df, output_ddl, create_encoder, block_bytes=4 << 20)
    )


def decode_pieces(
    df: DataFrame,
    model_path: str,
    piece_ids: ColumnOrName = "piece_ids",
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Decode each list of piece ids into ``text``.

    A null or empty list decodes to an empty string. Control pieces are skipped, null or out-of-vocabulary
    ids decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    packed_df = pack_columns(
        df, keep, ids=F.coalesce(to_column(piece_ids).cast("array<bigint>"), F.array())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceModel(*model.value))
        codecs.register_error(
            "replace_byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
        )
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_DECODE):
                block = batch.slice(offset, _ROWS_PER_DECODE)
                decoded = codec.decode(block["ids"]).to_pylist()
                texts = [
                    "".join(
                        segment.decode(errors="replace_byte") for segment in segments
                    )
                    for segments in decoded
                ]
                yield pa.record_batch(
                    [block["kept"], pa.array(texts, pa.string())], ["kept", "text"]
                )

    return unpack_columns(
        packed_df.mapInArrow(
            decode_batches, packed_df.select("kept").schema.add("text", StringType())
        )
    )


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        tuple(read_piece_model(FileSystemClient(spark).read_bytes(model_path)))
    )


class PieceCodec:
    """Encoder and decoder for blocks of UTF-8 encoded texts within a Spark task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._pieces = SortedHashIndex(model.keys)
        self._pairs = (
            None if model.pair_keys is None else SortedHashIndex(model.pair_keys)
        )
        self._surfaces = pa.array(
            model.surfaces + [surface[1:] for surface in model.surfaces],
            pa.large_binary(),
        )
        self._may_follow = lru_cache(1 << 16)(self._stays_apart)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = self._normalised(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._model.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if self._model.byte_ids is None:
            ids, id_offsets = self._unknown_runs_joined(ids, id_offsets)
        return to_list_array(ids, id_offsets)

    def decode(self, encoded: pa.ListArray) -> pa.ListArray:
        """Decode each text into byte segments split at control pieces, or one segment if it has none."""
        model = self._model
        vocab_size = len(self._model.surfaces)
        offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.unknown_id)
        is_control = (pc.binary_length(self._surfaces).to_numpy() == 0).take(ids)
        control_idx = np.flatnonzero(is_control)
        controls_before = np.searchsorted(control_idx, offsets)
        if model.adds_space or model.squeezes_spaces:
            visible_offsets = offsets - controls_before
            first_idx = np.flatnonzero(~is_control)[
                visible_offsets[:-1][np.diff(visible_offsets) > 0]
            ]
            # Strip the dummy prefix: the second half of the surface table omits the leading space.
            ids[first_idx[model.starts_with_space[ids[first_idx]]]] += vocab_size
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        segments = unflatten_bytes(
            data, piece_offsets[np.sort(np.concatenate([offsets, control_idx]))]
        )
        return to_list_array(segments, np.arange(len(offsets)) + controls_before)

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._model.squeezes_spaces:
            texts = pc.ascii_trim(
                pc.replace_substring_regex(texts.cast(pa.large_string()), " +", " "),
                " ",
            )
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_SIGN, " "))
        if not self._model.adds_space:
            return data, offsets
        is_nonempty = np.diff(offsets) > 0
        return np.insert(
            data, offsets[:-1][is_nonempty], SPACE
        ), offsets + sizes_to_offsets(is_nonempty)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(char_starts, byte_offsets)
        lengths = np.diff(word_offsets)
        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths[lengths <= _MAX_BATCHED_LENGTH]):
            positions = (
                np.arange(length)[:, None] + word_offsets[:-1][lengths == length]
            )
            ids_by_end[positions] = self._best_paths(code_points[positions])
        for word_idx in np.flatnonzero(lengths > _MAX_BATCHED_LENGTH):
            positions = slice(word_offsets[word_idx], word_offsets[word_idx + 1])
            ids_by_end[positions] = self._best_long_path(code_points[positions])

        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_starts[:-1]] = ids_by_end
        if self._model.byte_ids is not None:
            unknown_idx = np.flatnonzero(ids_by_end == self._model.unknown_id)
            fallback_idx = concat_ranges(
                char_starts[unknown_idx],
                char_starts[unknown_idx + 1] - char_starts[unknown_idx],
            )
            ids_by_byte[fallback_idx] = self._model.byte_ids[data[fallback_idx]]
        piece_positions = np.flatnonzero(ids_by_byte >= 0)
        return to_list_array(
            ids_by_byte[piece_positions], np.searchsorted(piece_positions, byte_offsets)
        )

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Run Viterbi with one word per column. Return the id of the piece ending at each character, or -1."""
        model, (length, num_words) = self._model, code_points.shape
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_ids = np.full((length + 1, num_words), model.unknown_id, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        hashes = np.zeros((0, num_words), np.uint64)
        empty_hashes = np.zeros((1, num_words), np.uint64)
        for end in range(1, length + 1):
            # One row per possible start position of a piece ending at ``end``.
            min_start = max(end - model.longest, 0)
            hashes = extend_hashes(
                np.concatenate([hashes, empty_hashes])[min_start - end :],
                code_points[end - 1],
            )
            ids = model.key_ids.take(self._pieces.find(hashes.ravel()))
            ids[-num_words:][ids[-num_words:] < 0] = model.unknown_id
            candidates = np.flatnonzero(ids >= 0)
            if self._pairs:
                candidates = candidates[
                    self._stay_apart(
                        last_ids[min_start:end].take(candidates), ids[candidates]
                    )
                ]
            path_scores = np.full(len(ids), -np.inf)
            path_scores[candidates] = best_scores[min_start:end].take(
                candidates
            ) + model.scores.take(ids[candidates])
            best_rows = path_scores.reshape(-1, num_words).argmax(axis=0)
            best_idx = best_rows * num_words + word_idx
            best_scores[end], last_ids[end], backpointers[end] = (
                path_scores[best_idx],
                ids[best_idx],
                min_start + best_rows,
            )

        ids_by_end = np.full((length, num_words), -1, np.int32)
        ends = np.full(num_words, length)
        while len(word_idx):
            ids_by_end[ends - 1, word_idx] = last_ids[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return ids_by_end

    def _best_long_path(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the equivalent of ``_best_paths`` for a single long word."""
        model, length = self._model, len(code_points)
        best_scores, last_ids, backpointers = (
            memoryview(np.full(length + 1, fill))
            for fill in (-np.inf, model.unknown_id, 0)
        )
        best_scores[0] = 0.0
        for offset in range(0, length, _CHARACTERS_PER_LATTICE):
            for start, end, piece_id, score in zip(
                *map(memoryview, self._lattice(code_points, offset))
            ):
                if (path_score := best_scores[start] + score) > best_scores[
                    end
                ] and self._may_follow(last_ids[start], piece_id):
                    best_scores[end], last_ids[end], backpointers[end] = (
                        path_score,
                        piece_id,
                        start,
                    )
        ids_by_end = np.full(length, -1, np.int32)
        end = length
        while end:
            ids_by_end[end - 1], end = last_ids[end], backpointers[end]
        return ids_by_end

    def _lattice(self, code_points: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of each piece starting in the chunk at ``offset``, sorted by start."""
        model = self._model
        chunk_size = min(len(code_points) - offset, _CHARACTERS_PER_LATTICE)
        ids = np.full((chunk_size, model.longest), -1)
        hashes = np.zeros(chunk_size, np.uint64)
        for lookahead in range(model.longest):
            next_chars = code_points[
                offset + lookahead : offset + lookahead + chunk_size
            ]
            hashes = extend_hashes(hashes[: len(next_chars)], next_chars)
            ids[: len(hashes), lookahead] = model.key_ids.take(
                self._pieces.find(hashes)
            )
        ids[ids[:, 0] < 0, 0] = model.unknown_id
        starts, lookahead = np.nonzero(ids >= 0)
        return (
            offset + starts,
            offset + starts + lookahead + 1,
            ids[starts, lookahead],
            model.scores[ids[starts, lookahead]],
        )

    def _stays_apart(self, left_id: int, right_id: int) -> bool:
        return not self._pairs or bool(
            self._stay_apart(np.array([left_id]), np.array([right_id]))[0]
        )

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check, for each pair of pieces, whether running BPE on their characters reproduces the pair.

        Tracks the two boundary symbols through successive merges. They merge across the boundary if that
        outscores the pending merges on both sides. Ties go to the leftmost merge.
        """
        model = self._model
        (first_symbols, last_symbols), (first_scores, last_scores) = (
            model.edge_symbols,
            model.edge_scores,
        )
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        left_idx, right_idx = (
            ids * first_symbols.shape[1]
            for ids in np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        )
        is_valid = np.ones(len(left_idx), bool)
        pending = np.arange(len(left_idx))
        while len(pending):
            boundary_hashes = pair_hashes(
                last_symbols.take(left_idx), first_symbols.take(right_idx)
            )
            boundary_score = model.pair_scores.take(self._pairs.find(boundary_hashes))
            left_score = last_scores.take(left_idx)
            right_score = first_scores.take(right_idx)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            pending = pending[active]
            left_idx = (left_idx + advance_left)[active]
            right_idx = (right_idx + ~advance_left)[active]
        return is_valid.take(pairs.indices.to_numpy())

    def _unknown_runs_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = ids == self._model.unknown_id
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, duplicate_idx), offsets - np.searchsorted(
            duplicate_idx, offsets
        )
