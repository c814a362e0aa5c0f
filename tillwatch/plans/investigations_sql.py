"""DuckDB reference queries for ``investigations``."""

from tillwatch.plans.histories_sql import CLIENT_CHANGE_LOG
from tillwatch.plans.ledger_sql import (
    ENRICHED_CTE,
    VERDICTS_CTE,
    DEDUPLICATED_CTE,
    in_force,
    total,
)

FRAUD_RATE_ROLLUP = f"""
WITH {VERDICTS_CTE}
SELECT CASE WHEN grouping(city) = 1 THEN 'TOTAL' WHEN grouping(trans_day) = 1 THEN 'CITY' ELSE 'CITY_DAY' END AS grain,
       city, trans_day, count(*) AS transactions,
       count(*) FILTER (WHERE event_type = 'PASSPORT') AS passport_hits,
       count(*) FILTER (WHERE event_type = 'CONTRACT') AS contract_hits,
       count(*) FILTER (WHERE event_type = 'TWO_CITIES') AS two_cities_hits,
       count(*) FILTER (WHERE event_type = 'AMOUNT_PROBE') AS amount_probe_hits,
       {total(where="event_type IS NOT NULL")} AS hit_amt, count(event_type) / count(*) AS hit_rate
FROM judged GROUP BY ROLLUP (city, trans_day) HAVING count(*) > 0"""

FRAUD_TOP_TERMINALS = f"""
WITH {VERDICTS_CTE},
alerted AS (SELECT city, terminal_id, count(*) AS hits, {total()} AS hit_amt FROM sequence_alerts GROUP BY ALL),
used AS (SELECT city, terminal_id, count(*) AS transactions FROM judged GROUP BY ALL)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY hits DESC, hit_amt DESC, terminal_id) AS INT) AS place,
       terminal_id, hits, hit_amt, transactions
FROM alerted JOIN used USING (city, terminal_id) QUALIFY place <= 10"""

FRAUD_CLIENT_CASES = f"""
WITH {VERDICTS_CTE},
alerts AS (
    SELECT *, row_number() OVER w AS place,
           coalesce(date_diff('second', lag(trans_date) OVER w, trans_date) > 86400, true) AS opens_case
    FROM judged WHERE event_type IS NOT NULL AND client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id))
SELECT client_id, case_no, min(trans_date) AS first_event, max(trans_date) AS last_event, count(*) AS hits,
       count(DISTINCT card_num) AS cards, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types,
       {total(where="oper_result = 'SUCCESS'")} AS success_amt, last(phone ORDER BY place) AS phone
FROM (SELECT *, count(*) FILTER (WHERE opens_case) OVER (PARTITION BY client_id ORDER BY place) AS case_no FROM alerts)
GROUP BY ALL"""

COMPROMISED_TERMINALS = f"""
WITH {VERDICTS_CTE},
victims AS (SELECT card_num, min(trans_date) AS alerted_at FROM sequence_alerts GROUP BY ALL)
SELECT terminal, count(DISTINCT card_num) AS cards,
       count(DISTINCT card_num) FILTER (
           WHERE trans_date BETWEEN alerted_at - INTERVAL 168 HOUR AND alerted_at - INTERVAL 1 HOUR) AS victim_cards,
       victim_cards / cards AS victim_share
FROM once LEFT JOIN victims USING (card_num) WHERE terminal IS NOT NULL
GROUP BY terminal HAVING victim_cards >= 2"""

BLACKLIST_EXPOSURE = f"""
WITH {ENRICHED_CTE}
SELECT passport_num, client_id, listed_since,
       count(*) FILTER (WHERE trans_day < listed_since) AS ops_before,
       {total(where="trans_day < listed_since")} AS amt_before,
       count(*) FILTER (WHERE trans_day >= listed_since) AS ops_since,
       {total(where="trans_day >= listed_since")} AS amt_since,
       count(DISTINCT card_num) AS cards, max(trans_date) AS last_used
FROM enriched WHERE oper_result = 'SUCCESS' AND listed_since IS NOT NULL GROUP BY ALL"""

SPENDING_AFTER_IDENTITY_CHANGE = f"""
WITH {ENRICHED_CTE}, changes AS ({CLIENT_CHANGE_LOG})
SELECT c.*,
       count(*) FILTER (WHERE trans_day < changed_at::DATE) AS ops_before,
       {total(where="trans_day < changed_at::DATE")} AS amt_before,
       count(*) FILTER (WHERE trans_day >= changed_at::DATE) AS ops_after,
       {total(where="trans_day >= changed_at::DATE")} AS amt_after,
       least(greatest(changed_at::DATE - (SELECT min(trans_day) FROM once), 0), 3) AS days_before,
       least((SELECT max(trans_day) FROM once), changed_at::DATE + 2)
           - greatest((SELECT min(trans_day) FROM once), changed_at::DATE) + 1 AS days_after
FROM changes c JOIN enriched e ON e.client_id = c.client_id
WHERE attribute IN ('phone', 'passport_num') AND trans_day - changed_at::DATE BETWEEN -3 AND 2
  AND oper_result = 'SUCCESS' AND oper_type IN ('PAYMENT', 'WITHDRAW')
GROUP BY ALL HAVING ops_after > 0"""

EXPIRY_WATCHLIST = f"""
WITH {DEDUPLICATED_CTE}, {in_force("SELECT max(trans_day) FROM once")},
deadlines AS (
    SELECT trim(card_num, ' ') AS card_num, unnest(['PASSPORT', 'CONTRACT']) AS reason, client_id, phone,
           unnest([passport_valid_to, valid_to]) AS last_valid_day, card_on.on_day AS run_day
    FROM card_on JOIN account_on USING (account_num) JOIN client_on ON client_id = client)
SELECT * EXCLUDE (run_day), CAST(last_valid_day - run_day AS INT) AS days_left,
       (SELECT count(*) FROM once t WHERE t.card_num = d.card_num AND trans_day >= run_day - 6) AS recent_ops
FROM deadlines d WHERE last_valid_day BETWEEN run_day AND run_day + 30"""
