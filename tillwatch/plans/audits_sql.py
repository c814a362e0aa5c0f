"""DuckDB reference queries for ``audits``."""

from tillwatch.plans.increments_sql import VERSIONS_CTE
from tillwatch.plans.ledger_sql import ENRICHED_CTE, OPEN_END, total
from tillwatch.schemas import CORE_TABLES

WAREHOUSE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table.name}""" for table in CORE_TABLES for column in table.columns)

HISTORY_INTEGRITY_AUDIT = f"""
WITH {VERSIONS_CTE},
chained AS (
    SELECT *, effective_from_dt::DATE AS start_day,
           lag(effective_to_dt) OVER (PARTITION BY entity, entity_key ORDER BY effective_from_dt) AS end_before
    FROM (SELECT *, count(*) AS copies FROM versions GROUP BY ALL)),
counted AS (
    SELECT entity, entity_key, CAST(sum(copies - 1) AS BIGINT) AS repeats,
           count(*) FILTER (WHERE effective_to_dt < start_day) AS inversions,
           count(*) FILTER (WHERE start_day <= end_before) AS overlapping,
           count(*) FILTER (WHERE start_day - end_before > 1) AS gaps,
           count(*) FILTER (WHERE effective_to_dt = {OPEN_END}) AS open_ends
    FROM chained GROUP BY ALL)
SELECT * FROM (
    SELECT entity, entity_key, unnest(['REPEATED', 'INVERTED', 'OVERLAP', 'GAP', 'MANY_OPEN', 'NONE_OPEN']) AS fault,
           unnest([repeats, inversions, overlapping, gaps, nullif(open_ends, 1), 1 - open_ends]) AS occurrences
    FROM counted)
WHERE occurrences > 0"""

ORPHAN_REFERENCE_AUDIT = f"""
WITH {ENRICHED_CTE},
broken AS (
    SELECT trans_day, 'CARD' AS link, card_num AS referring,
           card_num IN (SELECT trim(h.card_num, ' ') FROM card_hist h) AS known
    FROM enriched WHERE NOT has_card
    UNION ALL SELECT trans_day, 'ACCOUNT', account, account IN (SELECT h.account_num FROM account_hist h)
    FROM enriched WHERE has_card AND account_num IS NULL
    UNION ALL SELECT trans_day, 'CLIENT', client, client IN (SELECT h.client_id FROM client_hist h)
    FROM enriched WHERE account_num IS NOT NULL AND client_id IS NULL
    UNION ALL SELECT trans_day, 'TERMINAL', terminal, terminal IN (SELECT h.terminal_id FROM terminal_hist h)
    FROM enriched WHERE terminal_id IS NULL)
SELECT trans_day, link,
       CASE WHEN referring IS NULL THEN 'NULL_KEY' WHEN known THEN 'NOT_IN_FORCE' ELSE 'UNKNOWN' END AS cause,
       count(*) AS transactions, count(DISTINCT referring) AS missing_keys
FROM broken GROUP BY ALL"""

FACT_DEDUP_REWRITE = f"""
SELECT trans_date::DATE AS trans_day, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
       {total()} AS total_amt
FROM (SELECT *, count(*) AS copies FROM dwh_transactions GROUP BY ALL) GROUP BY ALL"""
