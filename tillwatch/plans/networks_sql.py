"""Risk score propagation in DuckDB SQL. Rings, distances and duplicates are tested by brute force."""

from tillwatch.plans.ledger_sql import VERDICTS_CTE

_ITERATION_CTES = ", ".join(
    f"""terminals{n} AS (
            SELECT terminal, count(*) AS neighbours, avg(score) AS score
            FROM edges JOIN cards{n - 1} USING (card_num) GROUP BY terminal),
        cards{n} AS (
            SELECT card_num, count(*) AS neighbours, 0.15 * max(flag) + 0.85 * avg(score) AS score
            FROM edges JOIN terminals{n} USING (terminal) GROUP BY card_num)"""
    for n in range(1, 11)
)

TERMINAL_RISK_PROPAGATION = f"""
WITH {VERDICTS_CTE},
edges AS MATERIALIZED (
    SELECT DISTINCT card_num, terminal, (card_num IN (SELECT a.card_num FROM sequence_alerts a))::DOUBLE AS flag
    FROM once WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
cards0 AS (SELECT DISTINCT card_num, flag AS score FROM edges), {_ITERATION_CTES}
SELECT 'CARD' AS node_kind, card_num AS node_id, neighbours, score FROM cards10
UNION ALL SELECT 'TERMINAL', terminal, neighbours, score FROM terminals10"""
