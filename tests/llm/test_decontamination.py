import random
import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower,
    generate_text,
)
from tests.support.tables import assert_matches_sql
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.llm.jobs import benchmark_contamination
from tillwatch.llm.jobs_sql import BENCHMARK_CONTAMINATION
from tillwatch.session import create_small_df


def tokenize_without_punctuation(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(text, items, window):
    words = tokenize_without_punctuation(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_without_punctuation(item)
        ngram_size = min(len(item), window)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("window, portion_bytes", [(10, 10**6), (5, 300)])
def test_hits_match_brute_force_with_single_or_multiple_chunks(
    spark, window, portion_bytes
):
    rng = random.Random(window)

    def generate_random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(6, 30))) for item_id in range(20)
    ]
    items += [
        items[0],
        (3, "two THREE"),
        (100, "straße"),
        (101, ""),
        (102, None),
        (103, "?!"),
        (None, "1234 5678"),
    ]
    fragments = [items[1][1][:12], items[1][1][12:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        *(generate_random_text(rng.randint(1, 400)) for _ in range(40)),
        *(text for _, text in items),
    ]
    docs = documents(spark, texts, partitions=2)
    rows = collect_sorted_by_id(
        find_contamination(
            docs, benchmark(spark, items), window=window, portion_bytes=portion_bytes
        )
    )
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, window
        )
        assert row.n_hit == len(hit_positions) and all(
            left.stop < right.start for left, right in pairwise(row.spans)
        )


def test_detects_passage_at_end_of_long_text(spark):
    passage = generate_text(1, 12, "xy zw qu")
    docs = documents(spark, [f"{generate_text(0, 900_000)} {passage}"])
    (row,) = find_contamination(docs, benchmark(spark, [(7, passage)])).collect()
    assert (row.spans, row.item_ids) == ([(900_000, 900_012)], ["7"])


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    rows = [
        (1, "a secret answer"),
        (1, "clean"),
        (None, "Secret, answer"),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    clean_rows = drop_contaminated(
        docs, benchmark(spark, [(0, "secret answer")])
    ).collect()
    assert sorted(map(tuple, clean_rows), key=str) == [
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)


@pytest.mark.parametrize("portion_bytes", [10**6, 10])
def test_preserves_columns_of_any_type(spark, portion_bytes):
    # The last expression is a string with deliberately invalid UTF-8.
    exprs = [
        "NULL",
        "map('a', array(1.5))",
        "TIMESTAMP '2024-03-10 12:00:00'",
        "TIMESTAMP_NTZ '5999-12-31 00:00:00'",
    ]
    exprs += ["INTERVAL 3 DAYS", "X'00FF'", "CAST(X'61FF' AS STRING)"]
    docs = documents(spark, ["clean", "a secret answer"]).selectExpr("*", *exprs)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(0, "secret answer")]), portion_bytes=portion_bytes
    )
    assert clean_df.dtypes == docs.dtypes
    as_bytes = "CAST(CAST(struct(*) AS STRING) AS BINARY)"
    assert (
        clean_df.selectExpr(as_bytes).collect()
        == docs.filter("doc_id = 0").selectExpr(as_bytes).collect()
    )


def test_job_matches_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    result_df = benchmark_contamination(spark, sf_dir)
    assert_matches_sql(result_df, sf_dir, BENCHMARK_CONTAMINATION)
    assert not result_df.filter("contaminated").isEmpty()
