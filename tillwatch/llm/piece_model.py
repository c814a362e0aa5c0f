"""Parse a SentencePiece model file into the arrays used by the Viterbi search.

A unigram model scores each piece independently. A BPE model uses merge ranks instead, but its encoding
is also a best-path problem: a sequence of pieces is the BPE encoding if and only if BPE would reproduce
every adjacent pair. For BPE models, a transition is therefore invalid if a merge would cross the boundary.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from tillwatch.llm.arrays import HASH_MULTIPLIER

# SentencePiece's whitespace marker. It is replaced with a plain space internally.
SPACE_SIGN = "▁"
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel(NamedTuple):
    """Model arrays, indexed by piece id or aligned with sorted keys plus a trailing "not found" sentinel."""

    keys: np.ndarray  # sorted hashes of the pieces the encoder can produce
    key_ids: np.ndarray
    longest: int
    scores: np.ndarray
    unknown_id: int
    byte_ids: (
        np.ndarray | None
    )  # piece id for each byte of an unknown character, if byte fallback is enabled
    joinable: (
        np.ndarray
    )  # indexed by 256 * byte + next byte: whether a piece or character can span the pair
    surfaces: list[bytes]
    starts_with_space: np.ndarray
    adds_space: bool
    squeezes_spaces: bool
    # BPE only: sorted hashes of the mergeable id pairs, and the score of each merge.
    pair_keys: np.ndarray | None = None
    pair_scores: np.ndarray | None = None
    # Indexed by side (first, last), piece and stage: the symbol at that edge as the piece is built from its
    # characters, and the lowest score among the merges applied until that symbol is itself merged.
    edge_symbols: np.ndarray | None = None
    edge_scores: np.ndarray | None = None


def read_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting models with character mapping or user-defined pieces."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(
            "only unigram and BPE models without character mapping or user-defined pieces are supported"
        )

    vocab, byte_ids, surfaces = {}, np.zeros(256, np.int32), []
    scores = np.array([piece.score for piece in proto.pieces])
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            vocab[piece_text := piece.piece.replace(SPACE_SIGN, " ")] = piece_id
            surfaces.append(piece_text.encode())
        elif piece.type == piece_types.BYTE:
            byte_ids[byte := int(piece.piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    scores[trainer.unk_id] = scores[list(vocab.values())].min() - _UNKNOWN_PENALTY

    merge_tables = ()
    if trainer.model_type == trainer.BPE:
        vocab, *merge_tables = _build_merge_tables(vocab, scores)
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for byte, next_byte in {
        pair for piece_text in vocab for pair in pairwise(piece_text.encode())
    }:
        joinable[byte, next_byte] = True
    return PieceModel(
        *_build_sorted_lookup(
            [_hash_string(piece_text) for piece_text in vocab], list(vocab.values()), -1
        ),
        max(map(len, vocab)),
        scores,
        trainer.unk_id,
        byte_ids if trainer.byte_fallback else None,
        joinable.ravel(),
        surfaces,
        np.array([piece.piece.startswith(SPACE_SIGN) for piece in proto.pieces]),
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
        *merge_tables,
    )


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string hashes to zero."""
    return (hashes + code_points + np.uint64(1)) * HASH_MULTIPLIER


def pair_hashes(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.int64) << 32 | right_ids).view(
        np.uint64
    ) * HASH_MULTIPLIER


def _hash_string(text: str) -> int:
    """Hash a single string, equivalent to applying ``extend_hashes`` to each character in turn."""
    hash_value, multiplier = 0, int(HASH_MULTIPLIER)
    for char in text:
        hash_value = (hash_value + ord(char) + 1) * multiplier % 2**64
    return hash_value


def _build_sorted_lookup(
    keys: np.ndarray | list[int], values: np.ndarray | list[int], default: float
) -> tuple[np.ndarray, ...]:
    keys = np.array(keys, np.uint64)
    order = np.argsort(keys)
    return keys[order], np.append(np.array(values)[order], default)


def _build_merge_tables(vocab: dict[str, int], scores: np.ndarray) -> tuple:
    """Return the vocabulary reachable through merges, followed by the four BPE arrays."""
    piece_scores = {piece: float(scores[piece_id]) for piece, piece_id in vocab.items()}
    merges = [
        (vocab[piece[:split]], vocab[piece[split:]], piece_id)
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T

    shape = (2, len(scores), max(map(len, vocab)))
    edge_symbols = np.full(shape, len(scores), np.int32)
    edge_scores = np.full(shape, -np.inf, np.float32)
    reachable = {}
    for piece, piece_id in vocab.items():
        if edges := _trace_edge_symbols(piece, piece_scores):
            reachable[piece] = piece_id
            for side, stages in enumerate(edges):
                edge_symbols[side, piece_id, : len(stages)] = [
                    vocab[symbol] for symbol in stages
                ]
                edge_scores[side, piece_id, : len(stages)] = list(stages.values())
    return (
        reachable,
        *_build_sorted_lookup(
            pair_hashes(left_ids, right_ids), scores[merged_ids], -np.inf
        ),
        edge_symbols,
        edge_scores,
    )


def _trace_edge_symbols(
    piece: str, piece_scores: dict[str, float]
) -> tuple[dict[str, float], dict[str, float]] | None:
    """Replay a piece's merges and return its successive first and last symbols, or None if it is unreachable."""
    symbols = list(piece)
    first_stages = {}
    last_stages = {}
    while len(symbols) > 1:
        merge_scores = [
            piece_scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            return None
        for stages, symbol in ((first_stages, symbols[0]), (last_stages, symbols[-1])):
            stages[symbol] = min(best_score, stages.get(symbol, best_score))
        merge_idx = merge_scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return first_stages | {piece: -math.inf}, last_stages | {piece: -math.inf}
