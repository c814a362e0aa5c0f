"""DuckDB reference queries for ``fraud_reports``."""

from tillwatch.plans.intake_sql import FILES_CTE, LINES_CTE
from tillwatch.plans.ledger_sql import VERDICTS_CTE

_LITERAL_CTE = """combined AS (
    SELECT t.*, valid_to, client_id, p.passport_num, passport_valid_to, phone, terminal_city,
           concat(last_name, ' ', first_name, ' ', patronymic) AS fio, b.entry_dt,
           row_number() OVER (ORDER BY client_id, trans_date, trans_id, c.effective_from_dt, a.effective_from_dt,
                                       p.effective_from_dt, m.effective_from_dt) AS place
    FROM dwh_transactions t
    LEFT JOIN card_hist c ON trim(c.card_num, ' ') = trim(t.card_num, ' ')
    LEFT JOIN account_hist a USING (account_num)
    LEFT JOIN client_hist p ON client_id = client
    LEFT JOIN dwh_blacklist b USING (passport_num)
    LEFT JOIN terminal_hist m ON terminal_id = terminal),
run AS (SELECT max(trans_date)::DATE AS run_day FROM dwh_transactions),
rules_met AS (
    SELECT place, 1 AS priority, 'PASSPORT' AS label FROM combined
    WHERE entry_dt IS NOT NULL OR passport_valid_to < (SELECT run_day FROM run)
    UNION ALL
    SELECT place, 2, 'CONTRACT' FROM combined WHERE NOT coalesce(valid_to >= (SELECT run_day FROM run), false)
    UNION ALL
    SELECT x.place, 3, 'TWO_CITIES' FROM combined x JOIN combined y ON y.place = x.place + 1
    WHERE (x.client_id IS NOT DISTINCT FROM y.client_id) AND x.terminal_city <> y.terminal_city
      AND date_diff('second', x.trans_date, y.trans_date) < 3600
    UNION ALL
    SELECT z.place, 4, 'AMOUNT_PROBE'
    FROM combined x JOIN combined y ON y.place = x.place + 1 JOIN combined z ON z.place = x.place + 2
    WHERE (x.client_id IS NOT DISTINCT FROM z.client_id) AND x.amt >= y.amt AND y.amt >= z.amt
      AND x.oper_result = 'REJECT' AND y.oper_result = 'REJECT' AND z.oper_result = 'SUCCESS'
      AND date_diff('second', x.trans_date, z.trans_date) < 1200),
literal_report AS (
    SELECT * FROM combined
    JOIN (SELECT place, min(priority) AS priority, arg_min(label, priority) AS event_type
          FROM rules_met GROUP BY place) USING (place))"""

FRAUD_REPORT_AS_OF = f"WITH {VERDICTS_CTE} SELECT * FROM report"

FRAUD_REPORT_LITERAL = f"""
WITH {_LITERAL_CTE}
SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       trans_date + INTERVAL 1 DAY AS report_dt
FROM literal_report"""

FRAUD_REPORT_MODE_DIFF = f"""
WITH {VERDICTS_CTE}, {_LITERAL_CTE}
SELECT coalesce(label, 'NONE') AS literal_type, coalesce(event_type, 'NONE') AS as_of_type,
       count(*) AS transactions, CAST(coalesce(sum(copies), 0) AS BIGINT) AS literal_rows
FROM judged LEFT JOIN (SELECT trans_id, arg_min(event_type, priority) AS label, count(*) AS copies
                       FROM literal_report GROUP BY trans_id) USING (trans_id)
GROUP BY ALL"""

FRAUD_LATE_RESTATEMENT = f"""
WITH {FILES_CTE}, {LINES_CTE},
all_transactions AS (
    SELECT * FROM dwh_transactions UNION ALL SELECT * EXCLUDE (business_date) FROM new_transactions),
earlier AS (WITH {VERDICTS_CTE} SELECT * FROM judged),
later AS (WITH {VERDICTS_CTE.replace("dwh_transactions", "all_transactions")} SELECT * FROM judged)
SELECT trans_id, e.trans_date AS event_dt, e.client_id,
       coalesce(e.event_type, 'NONE') AS old_type, coalesce(l.event_type, 'NONE') AS new_type
FROM earlier e JOIN later l USING (trans_id) WHERE e.event_type IS DISTINCT FROM l.event_type"""

FRAUD_MART_BACKFILL = f"""
WITH {VERDICTS_CTE}
SELECT report_dt, event_type, count(*) AS hits, count(DISTINCT passport) AS passports,
       min(event_dt) AS first_event, max(event_dt) AS last_event
FROM report GROUP BY ALL"""

FRAUD_MART_EXPORT = f"""
WITH {VERDICTS_CTE}
SELECT strftime(event_dt, '%Y-%m-%d %H:%M:%S') AS event_dt, nullif(passport, '') AS passport, fio,
       nullif(phone, '') AS phone, event_type, strftime(report_dt, '%Y-%m-%d') AS report_dt
FROM report"""
