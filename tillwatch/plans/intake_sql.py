"""DuckDB reference queries for ``intake``."""

from tillwatch.plans.ledger_sql import INITIAL_WATERMARK, total

FILES_CTE = r"""files AS (
    SELECT kind, file_name,
           CASE WHEN regexp_full_match(file_name, pattern)
                THEN try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%d%m%Y')::DATE END AS business_date
    FROM (SELECT 'transactions' AS kind, file_name, 'transactions_[0-9]{8}\.(txt|csv)' AS pattern
          FROM transaction_files
          UNION SELECT 'terminals', file_name, 'terminals_[0-9]{8}\.xlsx' FROM terminal_sheets
          UNION SELECT 'blacklist', file_name, 'passport_blacklist_[0-9]{8}\.xlsx' FROM blacklist_sheets)),
pending AS (SELECT * FROM files WHERE business_date IS NOT NULL)"""

LINES_CTE = """lines AS (
    SELECT file_name, business_date, line, nullif(f[1], '') AS trans_id,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS trans_date,
           try_cast(replace(f[3], ',', '.') AS DECIMAL(9,2)) AS amt, nullif(f[4], '') AS card_num,
           nullif(f[5], '') AS oper_type, nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal,
           CASE WHEN len(f) <> 7 THEN 'FIELD_COUNT'
                WHEN f[1] = '' THEN 'NO_ID'
                WHEN strftime(trans_date, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2] OR f[2] LIKE '0000%'
                    THEN 'BAD_TIME'
                WHEN NOT regexp_full_match(f[3], '(-?[0-9]{1,7}(,[0-9]{1,2})?)?') THEN 'BAD_AMOUNT' END AS reason
    FROM (SELECT *, string_split(line, ';') AS f FROM transaction_files JOIN pending USING (file_name)
          WHERE kind = 'transactions' AND line_no <> 1 AND line <> '')),
new_transactions AS (
    SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, business_date
    FROM lines WHERE reason IS NULL AND trans_id NOT IN (SELECT trans_id FROM dwh_transactions)
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY business_date, line) = 1)"""

LISTED_TERMINALS_CTE = """listed_terminals AS (
    SELECT business_date, terminal_id, nullif(terminal_type, '') AS terminal_type,
           nullif(terminal_city, '') AS terminal_city, nullif(terminal_address, '') AS terminal_address
    FROM terminal_sheets JOIN pending USING (file_name) WHERE kind = 'terminals' AND terminal_id <> ''
    QUALIFY row_number() OVER (PARTITION BY business_date, terminal_id ORDER BY row_no DESC) = 1)"""

BLACKLIST_ENTRIES_CTE = f"""listings AS (
    SELECT passport_num, try_strptime(s.entry_dt, '%Y-%m-%d')::DATE AS entry_dt, business_date
    FROM blacklist_sheets s JOIN pending USING (file_name)
    WHERE kind = 'blacklist' AND passport_num <> ''
      AND strftime(try_strptime(s.entry_dt, '%Y-%m-%d'), '%Y-%m-%d') = s.entry_dt),
new_listings AS (
    SELECT DISTINCT * FROM listings l
    WHERE entry_dt > greatest((SELECT coalesce(max(entry_dt), {INITIAL_WATERMARK}) FROM dwh_blacklist),
                              (SELECT max(entry_dt) FROM listings e WHERE e.business_date < l.business_date)))"""

LANDING_DISCOVERY = f"""
WITH {FILES_CTE},
days AS (
    SELECT business_date, CAST(rank() OVER (ORDER BY business_date) AS INT) AS run_no,
           count(DISTINCT kind) = 3 AS day_complete
    FROM pending GROUP BY business_date)
SELECT kind, file_name, business_date IS NOT NULL AS pending, business_date, run_no, day_complete
FROM files LEFT JOIN days USING (business_date)"""

LANDING_ARCHIVE = f"""
WITH {FILES_CTE},
raw AS (
    SELECT 'transactions' AS kind, file_name FROM transaction_files WHERE line_no <> 1 AND line <> ''
    UNION ALL SELECT 'terminals', file_name FROM terminal_sheets
    UNION ALL SELECT 'blacklist', file_name FROM blacklist_sheets)
SELECT kind, file_name, 'archive' AS folder, file_name || '.backup' AS final_name,
       (SELECT count(*) FROM raw r WHERE r.kind = p.kind AND r.file_name = p.file_name) AS rows_stored
FROM pending p
UNION ALL SELECT kind, file_name, 'landing', file_name, 0 FROM files WHERE business_date IS NULL"""

FILE_CONTROL_TOTALS = f"""
WITH {FILES_CTE}, {LINES_CTE}
SELECT file_name, business_date,
       count(line) - count(reason) AS valid_lines, count(reason) AS invalid_lines,
       count(DISTINCT trans_id) FILTER (WHERE reason IS NULL) AS distinct_ids,
       count(*) FILTER (WHERE reason IS NULL AND trans_date < business_date) AS late_lines,
       {total(where="reason IS NULL")} AS total_amt,
       max(trans_date::DATE) FILTER (WHERE reason IS NULL) AS run_date, run_date - 1 AS prev_date
FROM pending LEFT JOIN lines USING (file_name, business_date) WHERE kind = 'transactions'
GROUP BY file_name, business_date"""

TRANSACTIONS_STAGE = f"""
WITH {FILES_CTE}, {LINES_CTE}
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, business_date
FROM lines WHERE reason IS NULL"""

TRANSACTIONS_QUARANTINE = f"""
WITH {FILES_CTE}, {LINES_CTE}
SELECT file_name, line, reason, count(*) AS copies FROM lines WHERE reason IS NOT NULL GROUP BY ALL"""

TRANSACTIONS_FACT_LOAD = f"WITH {FILES_CTE}, {LINES_CTE} SELECT * FROM new_transactions"

TERMINALS_STAGE = (
    f"WITH {FILES_CTE}, {LISTED_TERMINALS_CTE} SELECT * FROM listed_terminals"
)

BLACKLIST_FACT_LOAD = (
    f"WITH {FILES_CTE}, {BLACKLIST_ENTRIES_CTE} SELECT * FROM new_listings"
)
