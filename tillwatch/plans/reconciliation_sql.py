"""DuckDB SQL equivalents of the ``reconciliation`` queries."""

from tillwatch.plans.intake_sql import FILES_CTE, LINES_CTE, BLACKLIST_ENTRIES_CTE
from tillwatch.plans.ledger_sql import ENRICHED_CTE, total
from tillwatch.schemas import TRANSACTIONS

BLACKLIST_MISSED_ENTRIES = f"""
WITH {FILES_CTE}, {BLACKLIST_ENTRIES_CTE},
loaded AS (SELECT passport_num, entry_dt FROM dwh_blacklist UNION SELECT passport_num, entry_dt FROM new_listings)
SELECT *, EXISTS (SELECT 1 FROM loaded l WHERE l.passport_num = m.passport_num) AS listed_otherwise,
       (SELECT count(DISTINCT client_id) FROM client_hist c WHERE c.passport_num = m.passport_num) AS holders
FROM (SELECT passport_num, entry_dt, min(business_date) AS first_sent
      FROM listings ANTI JOIN loaded USING (passport_num, entry_dt) GROUP BY ALL) m"""

BLACKLIST_BACKDATED_ALERTS = f"""
WITH {FILES_CTE}, {BLACKLIST_ENTRIES_CTE}, {ENRICHED_CTE}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport, amt, oper_result, entry_dt,
       business_date AS first_sent
FROM enriched JOIN listings USING (passport_num)
WHERE entry_dt <= trans_day AND (passport_valid_to < trans_day OR listed_since <= trans_day) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY entry_dt, business_date) = 1"""

_CONFLICTS_QUERY = " UNION ".join(
    f"""
    SELECT trans_id, s.business_date, k.business_date AS kept_from, '{name}' AS field,
           k.{name}::VARCHAR AS kept_value, s.{name}::VARCHAR AS sent_value
    FROM lines s JOIN kept k USING (trans_id) WHERE reason IS NULL AND s.{name} IS DISTINCT FROM k.{name}"""
    for name in TRANSACTIONS.columns
)

RESENT_TRANSACTION_CONFLICTS = f"""
WITH {FILES_CTE}, {LINES_CTE}, kept AS (SELECT * FROM new_transactions UNION SELECT *, NULL FROM dwh_transactions)
{_CONFLICTS_QUERY}"""

LATE_DELIVERY_PROFILE = f"""
WITH {FILES_CTE}, {LINES_CTE},
delays AS (
    SELECT *, business_date - trans_date::DATE AS days_late,
           cume_dist() OVER (PARTITION BY business_date ORDER BY trans_date::DATE DESC) AS share_within
    FROM new_transactions)
SELECT business_date, days_late::INT AS days_late, count(*) AS transactions, {total()} AS total_amt, share_within
FROM delays GROUP BY ALL"""
