"""DuckDB reference queries for ``increments``."""

from tillwatch.plans.intake_sql import (
    FILES_CTE,
    LINES_CTE,
    LISTED_TERMINALS_CTE,
    BLACKLIST_ENTRIES_CTE,
)
from tillwatch.plans.ledger_sql import INITIAL_WATERMARK, OPEN_END

BANK_CTE = """bank AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_dt
    FROM (SELECT 'clients' AS entity, client_id AS entity_key, create_dt, update_dt, snapshot_dt FROM bank_clients
          UNION ALL SELECT 'accounts', account, create_dt, update_dt, snapshot_dt FROM bank_accounts
          UNION ALL SELECT 'cards', card_num, create_dt, update_dt, snapshot_dt FROM bank_cards))"""

VERSIONS_CTE = """versions AS (
    SELECT 'clients' AS entity, client_id AS entity_key, effective_from_dt, effective_to_dt, deleted_flg
    FROM client_hist
    UNION ALL SELECT 'accounts', account_num, effective_from_dt, effective_to_dt, deleted_flg FROM account_hist
    UNION ALL SELECT 'cards', card_num, effective_from_dt, effective_to_dt, deleted_flg FROM card_hist
    UNION ALL SELECT 'terminals', terminal_id, effective_from_dt, effective_to_dt, deleted_flg FROM terminal_hist)"""

SOURCE_INCREMENTS = f"""
WITH {BANK_CTE}, {VERSIONS_CTE}
SELECT entity, snapshot_dt, entity_key, change_dt, coalesce(create_dt <= mark, false) AS missed_by_create_dt
FROM (SELECT *, greatest(
          (SELECT coalesce(max(effective_from_dt), {INITIAL_WATERMARK}) FROM versions v
           WHERE v.entity = b.entity AND deleted_flg = 0),
          (SELECT max(change_dt) FROM bank e WHERE e.entity = b.entity AND e.snapshot_dt < b.snapshot_dt)) AS mark
      FROM bank b)
WHERE change_dt > mark"""

SOURCE_DELETED_KEYS = f"""
WITH {FILES_CTE}, {LISTED_TERMINALS_CTE}, {BANK_CTE}, {VERSIONS_CTE},
lists AS (
    SELECT entity, snapshot_dt AS business_date, entity_key FROM bank
    UNION SELECT 'terminals', business_date, terminal_id FROM listed_terminals),
days AS (
    SELECT *, lag(business_date) OVER (PARTITION BY entity ORDER BY business_date) AS day_before
    FROM (SELECT entity, business_date FROM lists
          UNION SELECT kind, business_date FROM pending WHERE kind = 'terminals')),
live AS (
    SELECT entity, business_date, entity_key FROM days JOIN versions USING (entity)
    WHERE day_before IS NULL AND effective_to_dt = {OPEN_END} AND deleted_flg = 0
    UNION SELECT d.entity, d.business_date, entity_key
    FROM days d JOIN lists l ON l.entity = d.entity AND l.business_date = d.day_before)
SELECT * FROM live EXCEPT SELECT * FROM lists"""

WATERMARKS_ADVANCE = f"""
WITH {FILES_CTE}, {LINES_CTE}, {BLACKLIST_ENTRIES_CTE}, {BANK_CTE}, {VERSIONS_CTE},
loaded AS (
    SELECT entity AS source, effective_from_dt AS moment FROM versions WHERE deleted_flg = 0
    UNION ALL SELECT 'blacklist', entry_dt FROM dwh_blacklist
    UNION ALL SELECT 'transactions', trans_date FROM dwh_transactions),
sent AS (
    SELECT entity AS source, snapshot_dt AS business_date, change_dt AS moment FROM bank
    UNION ALL SELECT 'blacklist', business_date, entry_dt FROM listings
    UNION ALL SELECT 'transactions', business_date, trans_date FROM lines WHERE reason IS NULL),
steps AS (
    SELECT unnest(['clients', 'accounts', 'cards', 'blacklist', 'transactions']) AS source, business_date
    FROM (SELECT business_date FROM pending UNION SELECT snapshot_dt FROM bank)),
marks AS (
    SELECT *, greatest(
        (SELECT coalesce(max(moment), {INITIAL_WATERMARK}) FROM loaded l WHERE l.source = s.source),
        (SELECT max(moment) FROM sent e WHERE e.source = s.source AND e.business_date < s.business_date)
    ) AS mark_before FROM steps s)
SELECT source, business_date, mark_before, greatest(mark_before, max(moment)) AS mark_after,
       count(*) FILTER (WHERE moment > mark_before) AS rows_above
FROM marks LEFT JOIN sent USING (source, business_date) GROUP BY source, business_date, mark_before"""
