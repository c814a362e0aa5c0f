import os
import random
import re
from pathlib import Path

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_records,
)
from tillwatch.llm.jobs import BYTE_TOKENIZER, token_counts, tokenizer_file
from tillwatch.llm.token_counts import count_tokens, read_tokenizer, word_pattern


def reference_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    )
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_counts_match_reference_tokenizer_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\x1c\u0085\u00a0\u2003\u3000'aes1٣é日.!—🙂",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)
    ]
    codepoint_texts = [
        "".join(f"a{chr(code)}1 {chr(code)} " for code in range(start, start + 64))
        for start in range(0, 0x800, 64)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *codepoint_texts,
        "a" * 100_001,
        " " * 5000,
        "ab" * 30_000,
        generate_text(0, 200_000),
    ]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), tokenizer_file(BYTE_TOKENIZER))
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_word_pattern_matches_byte_level_pre_tokenizer_on_all_unicode():
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    expected = [
        span
        for _, span in pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str(text)
    ]
    assert [word.span() for word in re.finditer(word_pattern(), text)] == expected


def test_counts_match_reference_tokenizer_on_recent_unicode_characters(spark):
    # Letters and digits added in Unicode 15.1, 16 and 17. After an unrecognized character, 's is split in two.
    texts = [
        f"{chr(code)}'s"
        for code in (0x2EBF0, 0x1C89, 0x10D40, 0x088F, 0x11DE0, 0x323B0)
    ]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), tokenizer_file(BYTE_TOKENIZER))
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(texts)


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_counts(
        [doc["text"] for doc in read_sorted_records(sample_dir, "documents")]
    )
    rows = collect_sorted_by_id(token_counts(spark, sample_dir))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count, count > 1024) for count in expected
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
        )
