"""DuckDB reference queries for ``histories``. The daily loads are tested against a row-by-row replay."""

from tillwatch.plans.ledger_sql import INITIAL_WATERMARK, OPEN_END, in_force

_CLIENT_ATTRIBUTES = (
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
)


def _effective_to_expr(key: str) -> str:
    next_start = f"lead(effective_from_dt::DATE) OVER (PARTITION BY {key} ORDER BY effective_from_dt)"
    return f"coalesce({next_start} - 1, {OPEN_END})"


ACCOUNT_LATE_CHANGE_MERGE = f"""
WITH late AS (
    SELECT account AS account_num, valid_to, client, coalesce(update_dt, create_dt) AS effective_from_dt,
           0 AS deleted_flg, true AS added
    FROM bank_accounts b
    WHERE coalesce(update_dt, create_dt) <= (
              SELECT coalesce(max(h.effective_from_dt), {INITIAL_WATERMARK}) FROM account_hist h WHERE h.deleted_flg = 0)
      AND NOT EXISTS (SELECT 1 FROM account_hist h
                      WHERE h.account_num = b.account AND h.effective_from_dt = coalesce(update_dt, create_dt))
    QUALIFY snapshot_dt = max(snapshot_dt) OVER (PARTITION BY account, coalesce(update_dt, create_dt)))
SELECT account_num, valid_to, client, effective_from_dt, {_effective_to_expr("account_num")} AS effective_to_dt,
       deleted_flg, added
FROM (SELECT * FROM late
      UNION SELECT account_num, valid_to, client, effective_from_dt, deleted_flg, false
      FROM account_hist WHERE account_num IN (SELECT account_num FROM late))"""

CARD_HISTORY_REPAIR = f"""
SELECT card_num, account_num, effective_from_dt, new_end AS effective_to_dt, deleted_flg,
       v.effective_to_dt AS old_effective_to_dt, new_end <> v.effective_to_dt AS repaired
FROM (SELECT *, {_effective_to_expr("card_num")} AS new_end FROM (SELECT DISTINCT * FROM card_hist)) v"""

_IS_UNCHANGED = " AND ".join(
    f"({name} IS NOT DISTINCT FROM lag({name}) OVER w)"
    for name in (*_CLIENT_ATTRIBUTES, "deleted_flg")
)

CLIENT_HISTORY_COMPACTION = f"""
WITH flagged AS (
    SELECT *, {_IS_UNCHANGED} AND effective_from_dt::DATE <= lag(effective_to_dt) OVER w + 1 AS continues
    FROM (SELECT DISTINCT * FROM client_hist) WINDOW w AS (PARTITION BY client_id ORDER BY effective_from_dt)),
runs AS (
    SELECT *, count(*) FILTER (WHERE NOT continues) OVER (PARTITION BY client_id ORDER BY effective_from_dt) AS run
    FROM flagged)
SELECT client_id, {", ".join(_CLIENT_ATTRIBUTES)}, min(effective_from_dt) AS effective_from_dt,
       arg_max(effective_to_dt, effective_from_dt) AS effective_to_dt, deleted_flg, count(*) AS versions
FROM runs GROUP BY client_id, run, {", ".join(_CLIENT_ATTRIBUTES)}, deleted_flg"""

CLIENT_CHANGE_LOG = " UNION ALL ".join(
    f"""
    (SELECT client_id, effective_from_dt AS changed_at, '{name}' AS attribute,
            lag({name}::VARCHAR) OVER w AS old_value, {name}::VARCHAR AS new_value
     FROM (SELECT DISTINCT * FROM client_hist) WINDOW w AS (PARTITION BY client_id ORDER BY effective_from_dt)
     QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value)"""
    for name in (*_CLIENT_ATTRIBUTES, "deleted_flg")
)

CARD_PORTFOLIO_AS_OF = f"""
WITH {in_force("SELECT DATE '2024-02-15'")}
SELECT trim(card_num, ' ') AS card_num, c.effective_from_dt AS card_since, a.account_num, valid_to, client_id,
       passport_num, phone
FROM card_on c LEFT JOIN account_on a ON a.account_num = c.account_num LEFT JOIN client_on ON client_id = client"""


def _value_as_of_expr(column: str, history_table: str, join_condition: str) -> str:
    return f"""(SELECT CASE WHEN deleted_flg = 0 THEN h.{column} END FROM {history_table} h
                WHERE {join_condition} AND from_day BETWEEN effective_from_dt::DATE AND effective_to_dt
                ORDER BY effective_from_dt DESC LIMIT 1)"""


CARD_OWNER_TIMELINE = f"""
WITH turns AS (
    SELECT DISTINCT card_num, unnest([
        c.effective_from_dt::DATE, c.effective_to_dt + 1, a.effective_from_dt::DATE, a.effective_to_dt + 1,
        p.effective_from_dt::DATE, p.effective_to_dt + 1]) AS from_day
    FROM card_hist c LEFT JOIN account_hist a USING (account_num) LEFT JOIN client_hist p ON client_id = client),
carded AS (
    SELECT *, {_value_as_of_expr("account_num", "card_hist", "h.card_num = t.card_num")} AS account
    FROM turns t WHERE from_day IS NOT NULL),
owned AS (SELECT *, {_value_as_of_expr("client", "account_hist", "h.account_num = t.account")} AS holder FROM carded t),
held AS (SELECT *, {_value_as_of_expr("client_id", "client_hist", "h.client_id = t.holder")} AS client_id FROM owned t),
changes AS (
    SELECT * FROM held WINDOW w AS (PARTITION BY card_num ORDER BY from_day)
    QUALIFY (account IS DISTINCT FROM lag(account) OVER w) OR (client_id IS DISTINCT FROM lag(client_id) OVER w))
SELECT trim(card_num, ' ') AS card_num, from_day, to_day, account AS account_num, client_id
FROM (SELECT *, lead(from_day) OVER (PARTITION BY card_num ORDER BY from_day) - 1 AS to_day FROM changes)
WHERE client_id IS NOT NULL"""
