"""DuckDB SQL for exact percentiles and median-based outlier detection."""

from spendwatch.plans.shared_sql import DEDUPED_CTE

AMOUNT_PERCENTILES = f"""
WITH {DEDUPED_CTE},
sorted AS (
    SELECT tipo_comercio, count(*) AS n, count(*) FILTER (monto_usd > 1500) AS above_limit,
        list(monto_usd ORDER BY monto_usd) AS amounts
    FROM kept WHERE estado_transaccion = 'aprobada' AND monto_usd IS NOT NULL
    GROUP BY tipo_comercio)
SELECT tipo_comercio, n AS transactions, above_limit,
    amounts[(n + 1) // 2] AS p50, amounts[(9 * n + 9) // 10] AS p90,
    amounts[(99 * n + 99) // 100] AS p99, amounts[(999 * n + 999) // 1000] AS p999
FROM sorted"""

ROBUST_AMOUNT_OUTLIERS = f"""
WITH {DEDUPED_CTE},
used AS (SELECT * FROM kept WHERE estado_transaccion = 'aprobada' AND monto_usd IS NOT NULL),
medians AS (
    SELECT id_cliente, list_sort(list(monto_usd))[(count(*) + 1) // 2] AS median_amount
    FROM used GROUP BY id_cliente),
centred AS (
    SELECT *, CAST(monto_usd AS DECIMAL(27,2)) - median_amount AS excess
    FROM used JOIN medians USING (id_cliente)),
spreads AS (
    SELECT id_cliente, list_sort(list(abs(excess)))[(count(*) + 1) // 2] AS median_deviation
    FROM centred GROUP BY id_cliente)
SELECT id_transaccion, id_cliente, monto_usd, median_amount, median_deviation
FROM centred JOIN spreads USING (id_cliente)
WHERE median_deviation > 0 AND excess > 5 * median_deviation"""
