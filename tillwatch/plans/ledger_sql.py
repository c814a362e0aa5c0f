"""Common table expressions shared by the DuckDB queries. They favour readability over performance."""

OPEN_END = "DATE '5999-12-31'"
INITIAL_WATERMARK = "TIMESTAMP '1899-01-01'"


def total(amount: str = "amt", where: str = "true") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS DECIMAL(19,2))"


def in_force(days_query: str) -> str:
    """Build the point-in-time CTEs ``card_on``, ``account_on``, ``client_on`` and ``terminal_on``.

    Each holds the active version of every key for each day returned by ``days_query``.
    """
    entity_keys = {
        "card": "card_num",
        "account": "account_num",
        "client": "client_id",
        "terminal": "terminal_id",
    }
    return ", ".join(f"""{entity}_on AS (
            SELECT * FROM (
                SELECT * FROM ({days_query}) d(on_day)
                JOIN {entity}_hist ON on_day BETWEEN effective_from_dt::DATE AND effective_to_dt
                QUALIFY row_number() OVER (PARTITION BY on_day, {key} ORDER BY effective_from_dt DESC) = 1
            ) WHERE deleted_flg = 0)""" for entity, key in entity_keys.items())


DEDUPLICATED_CTE = """once AS (
    SELECT DISTINCT * REPLACE (trim(card_num, ' ') AS card_num), trans_date::DATE AS trans_day
    FROM dwh_transactions)"""

# Concatenate day and key into one join key. Otherwise DuckDB may first join two dimensions on the day alone.
ENRICHED_CTE = f"""{DEDUPLICATED_CTE}, {in_force("SELECT DISTINCT trans_day FROM once")},
enriched AS (
    SELECT t.*, c.card_num IS NOT NULL AS has_card, c.account_num AS account, a.account_num, a.valid_to, a.client,
           p.client_id, p.passport_num, p.passport_valid_to, p.phone,
           concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio,
           m.terminal_id, m.terminal_type, m.terminal_city AS city,
           (SELECT min(entry_dt) FROM dwh_blacklist b WHERE b.passport_num = p.passport_num) AS listed_since
    FROM once t
    LEFT JOIN card_on c ON c.on_day || trim(c.card_num, ' ') = t.trans_day || t.card_num
    LEFT JOIN account_on a ON a.on_day || a.account_num = t.trans_day || c.account_num
    LEFT JOIN client_on p ON p.on_day || p.client_id = t.trans_day || a.client
    LEFT JOIN terminal_on m ON m.on_day || m.terminal_id = t.trans_day || t.terminal)"""

_LAG_COLUMNS = ", ".join(
    f"""lag(trans_id, {n}) OVER w AS id{n}, lag(city, {n}) OVER w AS city{n},
        lag(oper_result, {n}) OVER w AS result{n}, lag(amt, {n}) OVER w AS amt{n},
        date_diff('second', lag(trans_date, {n}) OVER w, trans_date) AS gap{n}"""
    for n in range(1, 5)
)

SEQUENCED_CTE = f"""{ENRICHED_CTE},
sequenced AS (
    SELECT *, gap1 < 3600 AND city <> city1 AS in_two_cities,
           oper_result = 'SUCCESS' AND result1 = 'REJECT' AND result2 = 'REJECT' AND result3 = 'REJECT'
               AND amt < amt1 AND amt1 < amt2 AND amt2 < amt3 AND gap3 < 1200 AS ends_probe
    FROM (SELECT *, row_number() OVER w AS place, {_LAG_COLUMNS}
          FROM enriched WHERE client_id IS NOT NULL
          WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id)))"""

VERDICTS_CTE = f"""{SEQUENCED_CTE},
judged AS (
    SELECT e.*, CASE WHEN e.passport_valid_to < e.trans_day OR e.listed_since <= e.trans_day THEN 'PASSPORT'
                     WHEN e.valid_to IS NULL OR e.valid_to < e.trans_day THEN 'CONTRACT'
                     WHEN s.in_two_cities THEN 'TWO_CITIES'
                     WHEN s.ends_probe THEN 'AMOUNT_PROBE' END AS event_type
    FROM enriched e LEFT JOIN sequenced s USING (trans_id)),
sequence_alerts AS (SELECT * FROM judged WHERE event_type IN ('TWO_CITIES', 'AMOUNT_PROBE')),
report AS (
    SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
           trans_day + 1 AS report_dt
    FROM judged WHERE event_type IS NOT NULL)"""
