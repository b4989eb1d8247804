"""DuckDB reference queries for the spending summaries."""

from spendwatch.plans.shared_sql import (
    APPROVED_AMOUNT,
    APPROVAL_HISTORY_CTE,
    IS_UNUSUAL,
)

STAR_SPEND_ROLLUP = f"""
WITH typed AS (
    SELECT *, CAST(fecha_hora AS DATE) AS event_day,
        (SELECT min(tipo_comercio) FROM hist_comercios m WHERE m.id_comercio = f.id_comercio)
            AS tipo_comercio
    FROM hist_transacciones f)
SELECT ['day_type', 'day', 'type', 'total'][grouping(event_day, tipo_comercio) + 1] AS level,
    event_day, tipo_comercio, count(*) AS transactions,
    count(*) FILTER (estado_transaccion = 'aprobada') AS approved,
    count(*) FILTER (estado_transaccion = 'rechazada') AS rejected,
    {APPROVED_AMOUNT} AS approved_amount, count(DISTINCT id_cliente) AS customers
FROM typed GROUP BY CUBE (event_day, tipo_comercio) HAVING count(*) > 0"""

CUSTOMER_PROFILE = f"""
WITH {APPROVAL_HISTORY_CTE}
SELECT id_cliente, count(*) AS transactions,
    count(*) FILTER (estado_transaccion = 'rechazada') AS rejected,
    count(*) FILTER (tipo_comercio = 'internacional') AS international,
    count(*) FILTER ({IS_UNUSUAL}) AS unusual,
    count(*) FILTER (secuencia IN (SELECT secuencia FROM spikes)) AS spikes,
    {APPROVED_AMOUNT} AS approved_amount,
    min(fecha_hora) AS first_time, max(fecha_hora) AS last_time,
    count(DISTINCT CAST(fecha_hora AS DATE)) AS active_days
FROM kept GROUP BY id_cliente"""

TOP_SPIKE_CUSTOMERS = f"""
WITH {APPROVAL_HISTORY_CTE},
daily AS (
    SELECT CAST(fecha_hora AS DATE) AS event_day, id_cliente, count(*) AS spikes,
        CAST(sum(monto_usd) - sum(monto_anterior) AS DECIMAL(28,2)) AS excess_amount
    FROM spikes WHERE id_cliente IS NOT NULL AND fecha_hora IS NOT NULL GROUP BY ALL)
SELECT event_day,
    CAST(row_number() OVER (PARTITION BY event_day ORDER BY excess_amount DESC, id_cliente) AS INT)
        AS day_rank,
    id_cliente, spikes, excess_amount
FROM daily QUALIFY day_rank <= 10"""
