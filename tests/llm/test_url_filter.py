"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest

from tests.llm.support import collect_sorted_by_id, generate_text, read_sorted_records
from tillwatch.llm.jobs import URL_RULES, url_verdicts
from tillwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillwatch.session import create_small_df

LONG_PATH = "/en/" + "x" * 300_000
CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://": ("", "", None),
    "http://example.net": ("example.net", "", None),
    "http://net/": ("net", "/", "net/"),
    "HTTP://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/"),
    "http://example.net/EN/a": ("example.net", "/EN/a", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://example.com?next=/de/": ("example.com", "", None),
    "http://É.example.com/de/#x": ("É.example.com", "/de/", "example.com/de/"),
    "http://example.org:80/fr/": ("example.org:80", "/fr/", None),
    "a://example.org/fr/\nb://net/": ("example.org", "/fr/\nb://net/", "org/fr/"),
    f"http://example.net{LONG_PATH}": ("example.net", LONG_PATH, "example.net/en/"),
}
VERDICTS = {rule.name: rule.verdict for rule in URL_RULES}


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    rows = collect_sorted_by_id(classify_urls(pages(spark, CASES), URL_RULES))
    assert [(row.host, row.path, row.rule) for row in rows] == list(CASES.values())
    for row in rows:
        assert row.verdict == VERDICTS.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_block_rule_wins_ties_and_single_class_gives_neutral_probability(spark):
    rules = [UrlRule(BLOCK, "example.com"), UrlRule(ALLOW, "example.com")]
    rows = collect_sorted_by_id(
        classify_urls(pages(spark, ["http://example.com", "http://example.org"]), rules)
    )
    assert [(row.verdict, row.block_probability) for row in rows] == [
        (BLOCK, 0.5),
        (ALLOW, 0.5),
    ]
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), [UrlRule("maybe", "example.com")])


def test_classifier_accuracy_and_brier_score_on_held_out_urls(spark):
    vocab_by_label = {
        ALLOW: "wiki news docs blog page info",
        BLOCK: "win casino pills 777 page info",
    }
    labels = [ALLOW, BLOCK] * 1500
    rows = [
        (
            n,
            f"https://example.com/{generate_text(n, 1, vocab_by_label[label])}/{n // 2}",
            label if n >= 1000 else None,
        )
        for n, label in enumerate(labels)
    ]
    labelled_df = create_small_df(
        spark, rows, "page_id bigint, url string, known string"
    )
    held_out = list(
        zip(collect_sorted_by_id(classify_urls(labelled_df, label="known")), labels)
    )[:1000]
    assert sum(row.verdict == label for row, label in held_out) > 900
    assert (
        sum((row.block_probability - (label == BLOCK)) ** 2 for row, label in held_out)
        < 0.05 * 1000
    )


def test_job_parses_every_url_and_applies_rules(spark, sample_dir):
    for page, row in zip(
        read_sorted_records(sample_dir, "pages"),
        collect_sorted_by_id(url_verdicts(spark, sample_dir)),
        strict=True,
    ):
        host, rest = re.split(
            "(?=[/?#])|$", page["url"].partition("://")[2], maxsplit=1
        )
        host, path = host.lower(), re.split("[?#]", rest)[0]
        matching_rules = [
            r.name
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == VERDICTS.get(row.rule, row.verdict)
