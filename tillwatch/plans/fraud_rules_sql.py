"""DuckDB reference queries for ``fraud_rules``."""

from tillwatch.plans.ledger_sql import ENRICHED_CTE, SEQUENCED_CTE, total

ENRICH_TRANSACTIONS = f"""
WITH {ENRICHED_CTE}
SELECT trans_id, trans_date, amt, oper_result, card_num, account_num, valid_to, client_id, passport_num,
       passport_valid_to, phone, terminal_type, city AS terminal_city,
       coalesce(listed_since <= trans_day, false) AS blacklisted
FROM enriched"""

CLIENT_SEQUENCE_FEATURES = f"""
WITH {SEQUENCED_CTE}
SELECT trans_id, client_id, trans_date, lead(city) OVER w AS next_city, lead(trans_date) OVER w AS next_date,
       result1 AS prev_result, amt1 AS prev_amt, result2 AS prev2_result, amt2 AS prev2_amt,
       lag(trans_date, 2) OVER w AS prev2_date
FROM sequenced WINDOW w AS (PARTITION BY client_id ORDER BY place)"""

FRAUD_RULE_PASSPORT = f"""
WITH {ENRICHED_CTE}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport,
       coalesce(passport_valid_to < trans_day, false) AS expired,
       CASE WHEN e.listed_since <= trans_day THEN e.listed_since END AS listed_since
FROM enriched e WHERE passport_valid_to < trans_day OR e.listed_since <= trans_day"""

FRAUD_RULE_CONTRACT = f"""
WITH {ENRICHED_CTE}
SELECT trans_id, trans_date AS event_dt, card_num, account_num,
       CASE WHEN NOT has_card THEN 'NO_CARD' WHEN account_num IS NULL THEN 'NO_ACCOUNT'
            WHEN valid_to IS NULL THEN 'NO_END_DATE' ELSE 'EXPIRED' END AS reason,
       CAST(trans_day - valid_to AS INT) AS days_over
FROM enriched WHERE valid_to IS NULL OR valid_to < trans_day"""

FRAUD_RULE_TWO_CITIES = f"""
WITH {SEQUENCED_CTE}
SELECT trans_id, client_id, trans_date AS event_dt, city, id1 AS prev_trans_id, city1 AS prev_city,
       gap1 AS gap_seconds
FROM sequenced WHERE in_two_cities"""

FRAUD_RULE_AMOUNT_PROBE = f"""
WITH RECURSIVE {SEQUENCED_CTE},
chains AS (
    SELECT trans_id, client_id, trans_date AS event_dt, amt, 1::BIGINT AS chain_length,
           trans_id AS first_trans_id, amt AS first_amt, 0::BIGINT AS span_seconds, place
    FROM sequenced WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT c.trans_id, c.client_id, c.event_dt, c.amt, c.chain_length + 1,
           s.trans_id, s.amt, date_diff('second', s.trans_date, c.event_dt), s.place
    FROM chains c JOIN sequenced s ON s.client_id = c.client_id AND s.place = c.place - 1
    WHERE s.oper_result = 'REJECT' AND s.amt > c.first_amt AND date_diff('second', s.trans_date, c.event_dt) < 1200)
SELECT * EXCLUDE (place) FROM chains WHERE chain_length >= 4
QUALIFY chain_length = max(chain_length) OVER (PARTITION BY trans_id)"""

CITIES_WITHIN_HOUR = f"""
WITH {ENRICHED_CTE},
hours AS (SELECT *, epoch(trans_date)::BIGINT // 3600 AS hour_no FROM enriched),
reaching AS (SELECT *, unnest([hour_no, hour_no + 1]) AS reached FROM hours)
SELECT a.trans_id, a.client_id, a.trans_date AS event_dt, a.city,
       count(*) AS other_city_ops, count(DISTINCT b.city) AS other_cities
FROM hours a JOIN reaching b ON b.client_id = a.client_id AND b.reached = a.hour_no
WHERE a.city <> b.city AND date_diff('second', b.trans_date, a.trans_date) BETWEEN 0 AND 3599
GROUP BY ALL"""

FRAUD_RULE_OVERLAP = f"""
WITH {SEQUENCED_CTE}
SELECT coalesce(passport_valid_to < trans_day OR listed_since <= trans_day, false) AS passport,
       valid_to IS NULL OR valid_to < trans_day AS contract,
       trans_id IN (SELECT trans_id FROM sequenced WHERE in_two_cities) AS two_cities,
       trans_id IN (SELECT trans_id FROM sequenced WHERE ends_probe) AS amount_probe,
       count(*) AS transactions, count(DISTINCT client_id) AS clients, {total()} AS total_amt
FROM enriched GROUP BY 1, 2, 3, 4"""

MISSPELT_CITY_ALERTS = f"""
WITH {SEQUENCED_CTE}
SELECT least(city, city1) AS spelling_a, greatest(city, city1) AS spelling_b, count(*) AS hits,
       count(DISTINCT client_id) AS clients, max(trans_date) AS last_event
FROM sequenced
WHERE in_two_cities AND lower(nfc_normalize(trim(city, ' '))) = lower(nfc_normalize(trim(city1, ' ')))
GROUP BY ALL"""

_FALLING_AMOUNTS_CONDITION = " AND ".join(
    f"""(min_chain <= {n} OR result{n} = 'REJECT' AND gap{n} < 60 * span_minutes
         AND ({next_amt} < amt{n} OR NOT is_strict AND {next_amt} = amt{n}))"""
    for n, next_amt in enumerate(("amt", "amt1", "amt2", "amt3"), 1)
)

FRAUD_THRESHOLD_BACKTEST = f"""
WITH {SEQUENCED_CTE},
settings AS (
    SELECT 'TWO_CITIES' AS "rule", unnest([15, 30, 60, 120]) AS span_minutes, 2 AS min_chain, true AS is_strict
    UNION ALL
    SELECT *, unnest([true, false])
    FROM (SELECT *, unnest([3, 4, 5]) FROM (SELECT 'AMOUNT_PROBE', unnest([10, 20, 40])))),
tried AS (SELECT *, unnest(['TWO_CITIES', 'AMOUNT_PROBE']) AS "rule" FROM sequenced)
SELECT "rule", span_minutes, min_chain, is_strict,
       count(*) FILTER (WHERE hit) AS hits, count(DISTINCT client_id) FILTER (WHERE hit) AS hit_clients
FROM (SELECT *, CASE "rule" WHEN 'TWO_CITIES' THEN city <> city1 AND gap1 < 60 * span_minutes
                            ELSE oper_result = 'SUCCESS' AND {_FALLING_AMOUNTS_CONDITION} END AS hit
      FROM settings LEFT JOIN tried USING ("rule"))
GROUP BY ALL"""
