"""DuckDB SQL for incremental fact table maintenance and the status history."""

from spendwatch.plans.shared_sql import APPROVED_AMOUNT, IMPUTED_AMOUNT, DEDUPED_CTE

_UNSEEN_CTE = f"""{DEDUPED_CTE},
unseen AS (
    SELECT * FROM kept ANTI JOIN hist_transacciones USING (id_transaccion)
    WHERE id_transaccion IS NOT NULL)"""

FACT_INCREMENTAL_APPEND = f"""
WITH {_UNSEEN_CTE}
SELECT *, false AS inserted FROM hist_transacciones
UNION ALL
SELECT id_transaccion, id_cliente,
    (SELECT min(id_comercio) FROM hist_comercios m
     WHERE m.tipo_comercio IS NOT DISTINCT FROM unseen.tipo_comercio),
    fecha_hora, {IMPUTED_AMOUNT}, estado_transaccion, true
FROM unseen"""

FACT_STATUS_UPSERT = f"""
WITH latest AS (
    SELECT id_transaccion, id_cliente, fecha_hora, {IMPUTED_AMOUNT} AS monto_usd, estado_transaccion
    FROM transacciones WHERE id_transaccion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia DESC) = 1)
SELECT id_transaccion, f.id_cliente, f.fecha_hora, l.monto_usd, l.estado_transaccion,
    CASE WHEN f.monto_usd IS DISTINCT FROM l.monto_usd
        OR f.estado_transaccion IS DISTINCT FROM l.estado_transaccion
        THEN 'updated' ELSE 'unchanged' END AS action
FROM hist_transacciones f JOIN latest l USING (id_transaccion)
UNION ALL
SELECT * EXCLUDE (id_comercio), 'unchanged'
FROM hist_transacciones ANTI JOIN latest USING (id_transaccion)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN hist_transacciones USING (id_transaccion)"""

_DAY_TOTALS = f"CAST(fecha_hora AS DATE) AS event_day, count(*) AS n, {APPROVED_AMOUNT} AS approved"

RESTATED_DAYS = f"""
WITH was AS (SELECT {_DAY_TOTALS} FROM hist_transacciones GROUP BY event_day),
now AS (SELECT {_DAY_TOTALS} FROM ({FACT_STATUS_UPSERT}) GROUP BY event_day)
SELECT was.event_day, was.n AS rows_before, now.n AS rows_after,
    was.approved AS approved_before, now.approved AS approved_after
FROM was JOIN now ON was.event_day IS NOT DISTINCT FROM now.event_day
WHERE was.n <> now.n OR was.approved <> now.approved"""

LATE_DAY_BACKFILL = f"""
WITH {_UNSEEN_CTE}
SELECT CAST(fecha_hora AS DATE) AS event_day,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, CAST(coalesce(sum(monto_usd), 0) AS DECIMAL(28,2)) AS amount_after
FROM (
    SELECT fecha_hora, monto_usd, false AS added FROM hist_transacciones
    UNION ALL SELECT fecha_hora, monto_usd, true FROM unseen WHERE fecha_hora IS NOT NULL)
GROUP BY event_day HAVING rows_before > 0"""

UNUSUAL_FLAG_BACKFILL = """
SELECT *, coalesce(monto_usd > 1500 AND id_comercio IN (
    SELECT id_comercio FROM hist_comercios WHERE tipo_comercio = 'internacional'), false)
    AS es_monto_inusual
FROM hist_transacciones"""

STATUS_HISTORY = """
WITH changes AS (
    SELECT * FROM transacciones WHERE id_transaccion IS NOT NULL
    WINDOW copies AS (PARTITION BY id_transaccion ORDER BY secuencia)
    QUALIFY row_number() OVER copies = 1
        OR estado_transaccion IS DISTINCT FROM lag(estado_transaccion) OVER copies
        OR monto_usd IS DISTINCT FROM lag(monto_usd) OVER copies)
SELECT id_transaccion, row_number() OVER versions AS version_no, estado_transaccion, monto_usd,
    fecha_archivo AS valid_from, lead(fecha_archivo) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY id_transaccion ORDER BY secuencia)"""
