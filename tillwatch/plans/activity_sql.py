"""DuckDB reference queries for the exact (non-approximate) plans in ``activity``."""

from tillwatch.plans.ledger_sql import ENRICHED_CTE, DEDUPLICATED_CTE, total


def _trailing_window(seconds: int) -> str:
    return f"OVER (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL {seconds - 1} SECOND PRECEDING)"


CARD_VELOCITY = f"""
WITH {DEDUPLICATED_CTE}
SELECT trans_id, card_num, count(*) FILTER (WHERE oper_result = 'REJECT') {_trailing_window(1200)} AS rejects_20m,
       count(*) {_trailing_window(3600)} AS ops_1h, count(*) {_trailing_window(86400)} AS ops_24h,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS') {_trailing_window(86400)}, 0) AS DECIMAL(19,2))
           AS success_amt_24h
FROM once WHERE card_num IS NOT NULL"""

DOUBLE_CHARGES = f"""
WITH {DEDUPLICATED_CTE}
SELECT trans_id, lag(trans_id) OVER w AS prev_trans_id, card_num, terminal, amt,
       date_diff('second', lag(trans_date) OVER w, trans_date) AS gap_seconds
FROM once
WHERE oper_result = 'SUCCESS' AND amt > 0 AND card_num IS NOT NULL AND terminal IS NOT NULL AND oper_type IS NOT NULL
WINDOW w AS (PARTITION BY card_num, terminal, oper_type, amt ORDER BY trans_date, trans_id)
QUALIFY gap_seconds <= 60"""

ACCOUNT_DAILY_TURNOVER = f"""
WITH {ENRICHED_CTE}
SELECT *, CAST(sum(deposited - paid - withdrawn) OVER (PARTITION BY account_num ORDER BY trans_day)
               AS DECIMAL(19,2)) AS running_net
FROM (SELECT account_num, trans_day, count(*) AS ops, {total(where="oper_type = 'PAYMENT'")} AS paid,
             {total(where="oper_type = 'WITHDRAW'")} AS withdrawn, {total(where="oper_type = 'DEPOSIT'")} AS deposited
      FROM enriched
      WHERE oper_result = 'SUCCESS' AND amt IS NOT NULL AND account_num IS NOT NULL
        AND oper_type IN ('PAYMENT', 'WITHDRAW', 'DEPOSIT')
      GROUP BY ALL)"""
