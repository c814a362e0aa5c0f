"""DuckDB reference queries used in tests: the expected output of each stream after processing all input."""

from tillwatch.plans.fraud_rules_sql import FRAUD_RULE_TWO_CITIES
from tillwatch.plans.intake_sql import TRANSACTIONS_FACT_LOAD
from tillwatch.plans.ledger_sql import (
    ENRICHED_CTE,
    VERDICTS_CTE,
    DEDUPLICATED_CTE,
    SEQUENCED_CTE,
    total,
)

STREAM_TRANSACTIONS_INGEST = TRANSACTIONS_FACT_LOAD

STREAM_TWO_CITIES = FRAUD_RULE_TWO_CITIES

STREAM_VALIDITY_ALERTS = f"""
WITH {VERDICTS_CTE}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport, phone, event_type
FROM judged WHERE event_type IN ('PASSPORT', 'CONTRACT')"""

STREAM_AMOUNT_PROBE = f"""
WITH {SEQUENCED_CTE}
SELECT trans_id, client_id, trans_date AS event_dt, amt, id3 AS first_trans_id, amt3 AS first_amt
FROM sequenced WHERE ends_probe"""

STREAM_BLACKLIST_MATCHES = f"""
WITH {ENRICHED_CTE}
SELECT DISTINCT trans_id, entry_dt, trans_date AS event_dt, client_id, passport_num AS passport, amt,
       CAST(trans_day - entry_dt AS INT) AS days_after
FROM enriched JOIN dwh_blacklist USING (passport_num) WHERE trans_day BETWEEN entry_dt - 7 AND entry_dt + 7"""

STREAM_TERMINAL_REJECT_BURSTS = f"""
WITH {DEDUPLICATED_CTE}
SELECT terminal, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(earlier) AS period_start, count(*) AS ops,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       {total(where="oper_result = 'REJECT'")} AS rejected_amt
FROM (SELECT *, unnest([0, 10]) AS earlier FROM once WHERE terminal IS NOT NULL)
GROUP BY terminal, period_start HAVING rejects >= 3 AND 2 * rejects >= ops"""

STREAM_CARD_SESSIONS = f"""
WITH {DEDUPLICATED_CTE},
paused AS (
    SELECT *, date_diff('second', lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date), trans_date) AS pause
    FROM once WHERE card_num IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 1200) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM paused)
SELECT card_num, min(trans_date) AS first_event, max(trans_date) AS last_event, count(*) AS ops,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       {total(where="oper_result = 'SUCCESS'")} AS success_amt
FROM numbered GROUP BY card_num, session_no"""

STREAM_ACCOUNT_UPSERT = """
SELECT account AS account_num, valid_to, client, coalesce(update_dt, create_dt) AS change_dt,
       min(snapshot_dt) OVER (PARTITION BY account) AS first_seen, snapshot_dt AS last_seen,
       CAST(snapshot_dt < (SELECT max(snapshot_dt) FROM bank_accounts) AS INT) AS deleted_flg
FROM bank_accounts QUALIFY snapshot_dt = max(snapshot_dt) OVER (PARTITION BY account)"""
