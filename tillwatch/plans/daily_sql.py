"""DuckDB reference query for the warehouse bootstrap. The daily run is tested against a row-by-row replay."""

from tillwatch.plans.increments_sql import BANK_CTE
from tillwatch.plans.ledger_sql import INITIAL_WATERMARK

WAREHOUSE_BOOTSTRAP = f"""
WITH {BANK_CTE},
staged AS (
    SELECT * FROM (SELECT * FROM bank QUALIFY snapshot_dt = min(snapshot_dt) OVER (PARTITION BY entity))
    WHERE coalesce(create_dt, update_dt) > {INITIAL_WATERMARK})
SELECT source, {INITIAL_WATERMARK} AS watermark, count(entity) AS staged_rows, max(change_dt) AS latest_change
FROM (SELECT unnest(['clients', 'accounts', 'cards', 'blacklist', 'transactions']) AS source)
LEFT JOIN staged ON entity = source GROUP BY source"""
