import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_records,
)
from tillwatch.llm.jobs import PIECE_MODEL, sentence_pieces, tokenizer_file
from tillwatch.llm.piece_model import read_piece_model
from tillwatch.llm.pieces import PieceCodec, decode_pieces, encode_texts
from tillwatch.session import create_small_df

LONG_WORDS = [
    "ab" * 2000,
    "a" * 1_000_001,
    " " * 70_000,
    "".join(random.Random(3).choices("ACGT", k=70_000)),
]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def generate_random_texts(processor, num_texts):
    """Generate texts from random pieces, repeated characters and out-of-vocabulary characters."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(processor))
    ]
    runs = [character * length for character in " -=a.*\n\r" for length in range(1, 70)]
    pools = [pieces, pieces[:600], runs, ["\U0001f9ff", "\ue000\ue001", "▁", "\t"]]
    return [
        "".join(map(rng.choice, rng.choices(pools, [5, 5, 2, 1], k=rng.randint(1, 8))))
        for _ in range(num_texts)
    ]


def test_ids_match_sentencepiece_and_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(library, 6000),
        *LONG_WORDS,
        generate_text(0, 300_000),
    ]
    encoded_df = encode_texts(documents(spark, texts), tokenizer_file(PIECE_MODEL))
    rows, texts = collect_sorted_by_id(encoded_df), [text or "" for text in texts]
    assert [row.piece_ids for row in rows] == library.encode(texts)
    assert all(row.n_pieces == len(row.piece_ids) for row in rows)
    assert [row.round_trip for row in rows] == ["▁" not in text for text in texts]
    decoded_rows = collect_sorted_by_id(
        decode_pieces(encoded_df, tokenizer_file(PIECE_MODEL))
    )
    assert [row.text for row in decoded_rows] == [
        text.replace("▁", " ") for text in texts
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    valid_ids = [
        [rng.randrange(rng.choice([3, 259, len(library)])) for _ in range(n % 9)]
        for n in range(500)
    ]
    df = create_small_df(
        spark,
        enumerate([*valid_ids, None, [None, -1, 10**6]]),
        "doc_id bigint, piece_ids array<int>",
    )
    expected = [library.decode(ids) for ids in [*valid_ids, [], [0, 0, 0]]]
    assert [
        row.text
        for row in collect_sorted_by_id(decode_pieces(df, tokenizer_file(PIECE_MODEL)))
    ] == expected


def test_replaces_invalid_utf8_bytes(spark, library):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(
        docs, tokenizer_file(PIECE_MODEL)
    ).first().piece_ids == library.encode("a\ufffdb")


@pytest.mark.parametrize("is_lossless", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(
    content, library, is_lossless
):
    """Reuse the vocabulary with synthetic scores that sum without rounding error; no model is trained."""
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    rng = random.Random(2)
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    model_proto.trainer_spec.byte_fallback = is_lossless
    model_proto.normalizer_spec.remove_extra_whitespaces = not is_lossless
    for piece in model_proto.pieces[259:]:
        piece.score = -rng.randrange(2**11, 2**14) / 2**10
    if not is_lossless:
        del model_proto.pieces[3:259]
    texts = [text.replace("▁", "") for text in generate_random_texts(library, 2000)]
    codec = PieceCodec(read_piece_model(model_proto.SerializeToString()))
    expected = SentencePieceProcessor(
        model_proto=model_proto.SerializeToString()
    ).encode(texts)
    assert codec.encode(pa.array(texts, pa.binary())).to_pylist() == expected


def test_rejects_model_with_character_mapping(content):
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    model_proto.normalizer_spec.precompiled_charsmap = b"any"
    with pytest.raises(ValueError, match="character mapping"):
        read_piece_model(model_proto.SerializeToString())


def test_job_matches_sentencepiece(spark, sample_dir, library):
    rows = collect_sorted_by_id(sentence_pieces(spark, sample_dir))
    assert [row.piece_ids for row in rows] == library.encode(
        [doc["text"] for doc in read_sorted_records(sample_dir, "documents")]
    )
    assert all(row.round_trip for row in rows)
