"""DuckDB reference queries for testing the corpus jobs whose results can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT DISTINCT CAST(item_id AS VARCHAR) AS item, width, array_to_string(words[i : i + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS i FROM items WHERE width > 0)),
widths AS (SELECT list(DISTINCT width) AS all_widths FROM item_windows),
text_windows AS (
    SELECT row_no, unnest(list_transform(range(1, len(words) - width + 2), lambda i:
        {{'i': i, 'passage': array_to_string(words[i : i + width - 1], ' ')}}), recursive := true)
    FROM (SELECT *, unnest((SELECT all_widths FROM widths)) AS width FROM texts)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT row_no, item, unnest(range(i, i + width)) AS place FROM text_windows JOIN item_windows USING (passage))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
