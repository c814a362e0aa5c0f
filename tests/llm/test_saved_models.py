"""Test that saved models score new rows the same way as the training run. All texts and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillwatch.llm.context_tree import score_by_model, score_texts
from tillwatch.llm.language_id import (
    drop_rejected_by_model,
    identify_by_model,
    identify_languages,
)
from tillwatch.llm.model_files import save_model
from tillwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_by_model,
    classify_urls,
)
from tillwatch.session import create_small_df

SYLLABLES = ["ka to mi ra su ne lo", "ka sch ung ein ber to ä"]
NEW_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(100, 40, SYLLABLES[0]),
    generate_text(101, 40, SYLLABLES[1]),
]
IS_NEW = f"doc_id < {len(NEW_TEXTS)}"


@pytest.fixture(scope="module")
def docs(spark):
    """Return the unlabelled new texts followed by labelled texts that alternate between the two languages."""
    texts = [
        *NEW_TEXTS,
        *(generate_text(seed, 80, SYLLABLES[seed % 2]) for seed in range(80)),
    ]
    return documents(spark, texts).withColumn(
        "lang", F.expr(f"IF({IS_NEW}, NULL, concat('l', doc_id % 2))")
    )


@pytest.fixture(scope="module")
def languages(docs, tmp_path_factory):
    """Return the saved model's directory and the training run's predictions for the new texts."""
    model_dir = str(tmp_path_factory.mktemp("languages"))
    return model_dir, collect_sorted_by_id(
        identify_languages(docs, save_to=model_dir).filter(IS_NEW)
    )


def test_saved_model_predicts_languages_and_rejections_without_labels(docs, languages):
    model_dir, expected = languages
    assert (
        collect_sorted_by_id(
            identify_by_model(docs.filter(IS_NEW).drop("lang"), model_dir)
        )
        == expected
    )
    assert {row.rejected for row in expected if row.lang_pred != "und"} == {False, True}
    assert identify_by_model(docs.filter("false"), model_dir).collect() == []


def test_streaming_language_filter_leaves_accepted_rows_unchanged(
    spark, docs, languages, tmp_path
):
    model_dir, expected = languages
    input_dir = str(tmp_path / "arrivals")
    output_dir = str(tmp_path / "out")
    new_docs = docs.filter(IS_NEW).withColumns(
        {column: F.lit("mine") for column in ("rejected", "doc", "length")}
    )
    new_docs.write.parquet(input_dir)
    filtered_df = drop_rejected_by_model(
        spark.readStream.load(input_dir, schema=new_docs.schema, maxFilesPerTrigger=2),
        model_dir,
    )
    filtered_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert collect_sorted_by_id(spark.read.parquet(output_dir)) == [
        doc
        for doc, row in zip(collect_sorted_by_id(new_docs), expected)
        if not row.rejected
    ]


def test_saved_context_tree_reproduces_scores_including_unseen_ngrams(docs, tmp_path):
    expected = collect_sorted_by_id(
        score_texts(docs, ~F.expr(IS_NEW), depth=4, save_to=str(tmp_path)).filter(
            IS_NEW
        )
    )
    actual = collect_sorted_by_id(
        score_by_model(docs.filter(IS_NEW), str(tmp_path), max_broadcast_keys=30)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row), rel=1e-9) for row in expected
    ]


def test_saved_url_model_reproduces_results_and_accepts_new_rules(spark, tmp_path):
    urls = [
        f"https://{'abcc'[n % 4]}.example/{generate_text(n, 1, SYLLABLES[n % 2])}"
        for n in range(400)
    ]
    pages = create_small_df(
        spark, enumerate([None, "", *urls]), "page_id bigint, url string"
    )
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "b.example")]
    expected = collect_sorted_by_id(classify_urls(pages, rules, save_to=str(tmp_path)))
    assert (
        collect_sorted_by_id(classify_by_model(pages, str(tmp_path), rules)) == expected
    )
    strict_rows = collect_sorted_by_id(
        classify_by_model(pages, str(tmp_path), [UrlRule(BLOCK, "example")])
    )
    assert [(row.verdict, row.log_ratio) for row in strict_rows[2:]] == [
        (BLOCK, row.log_ratio) for row in expected[2:]
    ]


def test_model_trained_on_empty_input_predicts_undetermined_language(docs, tmp_path):
    identify_languages(docs.filter("false"), save_to=str(tmp_path))
    assert {
        row.lang_pred for row in identify_by_model(docs, str(tmp_path)).collect()
    } == {"und"}


def test_raises_on_missing_model_wrong_model_type_or_overwrite(spark, docs, tmp_path):
    with pytest.raises(FileNotFoundError):
        identify_by_model(docs, str(tmp_path))
    save_model(spark, str(tmp_path), "urls", {})
    with pytest.raises(ValueError, match="for urls, not for languages"):
        identify_by_model(docs, str(tmp_path))
    with pytest.raises(FileExistsError):
        score_texts(docs, save_to=str(tmp_path))
