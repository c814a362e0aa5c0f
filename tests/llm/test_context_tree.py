import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_records,
    tokenize_words,
)
from tillwatch.llm import corpus_tables
from tillwatch.llm.context_tree import score_texts
from tillwatch.llm.jobs import context_tree_scores


class ReferenceContextTree:
    """Reference context-tree weighting (CTW): each bit's probability is a ratio of two weighted probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.log_weighted = cache(self._log_weighted)
        for text in texts:
            for bit_prefix, context, bit in self.decisions(text):
                for length in range(depth + 1):
                    self.counts[bit_prefix, context[:length]][bit] += 1
                    self.children[bit_prefix, context[:length]].add(
                        context[: length + 1]
                    )

    def decisions(self, text):
        stream = (
            b"\xff" * self.depth
            + "".join(f"{word} " for word in tokenize_words(text)).encode()
            + b"\xff"
        )
        for offset in range(self.depth, len(stream)):
            bits = f"{stream[offset]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], stream[offset - self.depth : offset][::-1], int(
                    bits[bit_index]
                )

    def _log_weighted(self, bit_prefix, node, context=None, bit=None):
        counts = list(self.counts[bit_prefix, node])
        children = self.children[bit_prefix, node]
        if context:
            counts[bit] += 1
        log_kt = (
            sum(math.lgamma(count + 0.5) for count in counts)
            - math.lgamma(sum(counts) + 1)
            - math.log(math.pi)
        )
        if len(node) == self.depth:
            return log_kt
        next_node = context and context[: len(node) + 1]
        log_children = sum(
            self.log_weighted(bit_prefix, child)
            for child in children
            if child != next_node
        )
        log_children += (
            self.log_weighted(bit_prefix, next_node, context, bit) if context else 0
        )
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )

    def score(self, text):
        steps = self.decisions(text)
        return sum(
            self.log_weighted(p, b"", c, bit) - self.log_weighted(p, b"")
            for p, c, bit in steps
        ) / math.log(10)


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    for row, text in zip(rows, texts, strict=True):
        freqs = [counts[token] for token in [*tokenize_words(text), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in freqs)
        )


@pytest.mark.parametrize("depth, broadcast_keys", [(1, 0), (3, 40), (5, 10_000)])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, configure, monkeypatch, depth, broadcast_keys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    monkeypatch.setattr(corpus_tables, "_KEYS_PER_MERGE", 150)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(6))]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        score_texts(
            docs,
            F.col("doc_id") % 3 > 0,
            depth=depth,
            max_broadcast_keys=broadcast_keys,
        )
    )
    tree = ReferenceContextTree(train_texts, depth)
    assert [row.score for row in rows] == pytest.approx(
        [tree.score(text) for text in texts], rel=1e-8
    )
    assert_base_scores(rows, texts, train_texts)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    rows = score_texts(
        documents(spark, EDGE_CASE_TEXTS), F.lit(None).cast("boolean")
    ).collect()
    assert {
        (round(row.bits_per_byte, 9), row.n_known, row.train_tokens) for row in rows
    } == {(8, 0, 0)}


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    held_out_text = generate_text(99, 300)
    texts = [
        held_out_text,
        "".join(random.Random(0).sample(held_out_text, len(held_out_text))),
        generate_text(1, 400_000),
    ]
    held_out_row, shuffled_row, train_row = collect_sorted_by_id(
        score_texts(documents(spark, texts), F.col("doc_id") == 2)
    )
    assert held_out_row.bits_per_byte == pytest.approx(
        train_row.bits_per_byte, rel=0.05
    )
    assert 3 * held_out_row.bits_per_byte < shuffled_row.bits_per_byte
    assert train_row.n_bytes == len(texts[2]) + 2


def test_job_trains_on_six_folds_and_scores_all_rows(spark, sample_dir):
    docs = read_sorted_records(sample_dir, "documents")
    rows = collect_sorted_by_id(context_tree_scores(spark, sample_dir))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    assert [row.held_out for row in rows] == held_out
    texts = [doc["text"] for doc in docs]
    assert_base_scores(
        rows,
        texts,
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out],
    )
    assert statistics.median(row.bits_per_byte for row in rows if row.held_out) < 2.5
