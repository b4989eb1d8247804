"""DuckDB reference queries for the fraud patterns that can be expressed in SQL."""

from spendwatch.plans.shared_sql import (
    IS_SPIKE,
    DEDUPED_CTE,
    TIMELINE_ROWS_CTE,
    TIMELINE_WINDOW,
    APPROVAL_HISTORY_CTE,
)

REJECTED_SPIKE_ATTEMPTS = f"""
WITH {TIMELINE_ROWS_CTE},
approvals AS (
    SELECT * FROM placed WHERE estado_transaccion = 'aprobada'
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente, fecha_hora ORDER BY id_transaccion DESC NULLS FIRST) = 1)
SELECT t.id_transaccion, t.id_cliente, t.fecha_hora, t.estado_transaccion, t.monto_usd,
    b.id_transaccion AS baseline_id, b.monto_usd AS monto_anterior
FROM placed t ASOF JOIN approvals b ON t.id_cliente = b.id_cliente AND t.fecha_hora > b.fecha_hora
WHERE t.estado_transaccion IN ('rechazada', 'pendiente')
    AND t.monto_usd >= 5::HUGEINT * b.monto_usd"""

TRAILING_MEAN_SPIKES = f"""
WITH {TIMELINE_ROWS_CTE}
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, count(*) OVER earlier AS baseline_count,
    CAST(sum(monto_usd) OVER earlier AS DECIMAL(28,2)) AS baseline_total
FROM placed WHERE estado_transaccion = 'aprobada' AND monto_usd > 0
WINDOW earlier AS (
    PARTITION BY id_cliente ORDER BY fecha_hora
    RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY CAST(monto_usd AS DECIMAL(28,2)) * baseline_count >= 5 * baseline_total"""

VELOCITY_ALERTS = f"""
WITH {TIMELINE_ROWS_CTE}
SELECT id_transaccion, id_cliente, fecha_hora, count(*) OVER recent AS window_count,
    CAST(coalesce(sum(monto_usd) OVER recent, 0) AS DECIMAL(28,2)) AS window_amount
FROM placed
WINDOW recent AS (
    PARTITION BY id_cliente ORDER BY fecha_hora
    RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW)
QUALIFY window_count >= 5"""

REJECTIONS_BEFORE_APPROVAL = f"""
WITH {TIMELINE_ROWS_CTE},
numbered AS (SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS place FROM placed),
streaks AS (
    SELECT id_cliente, max(place) + 1 AS place, count(*) AS rejections,
        min(fecha_hora) AS streak_start
    FROM (SELECT *, place - row_number() OVER ({TIMELINE_WINDOW}) AS streak
          FROM numbered WHERE estado_transaccion = 'rechazada')
    GROUP BY id_cliente, streak)
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, rejections, streak_start
FROM numbered JOIN streaks USING (id_cliente, place)
WHERE estado_transaccion = 'aprobada' AND rejections >= 3"""

DOUBLE_CHARGES = f"""
WITH {TIMELINE_ROWS_CTE}
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd,
    lag(id_transaccion) OVER alike AS previous_id, lag(fecha_hora) OVER alike AS previous_time
FROM placed WHERE estado_transaccion = 'aprobada' AND monto_usd > 0
WINDOW alike AS (
    PARTITION BY id_cliente, monto_usd, tipo_comercio
    ORDER BY fecha_hora, id_transaccion NULLS LAST)
QUALIFY fecha_hora <= previous_time + INTERVAL 5 MINUTES"""

THRESHOLD_SPLITTING = f"""
WITH {TIMELINE_ROWS_CTE}
SELECT id_cliente, CAST(fecha_hora AS DATE) AS event_day, count(*) AS charges,
    CAST(sum(monto_usd) AS DECIMAL(28,2)) AS total_amount, max(monto_usd) AS largest_amount
FROM placed
WHERE estado_transaccion = 'aprobada' AND tipo_comercio = 'internacional'
    AND monto_usd > 0 AND monto_usd <= 1500
GROUP BY id_cliente, event_day HAVING total_amount > 1500"""

ESCALATION_CHAINS = f"""
WITH {APPROVAL_HISTORY_CTE},
runs AS (
    SELECT *, row_number() OVER ({TIMELINE_WINDOW}) AS place,
        count(*) FILTER (({IS_SPIKE}) IS NOT TRUE) OVER ({TIMELINE_WINDOW}) AS run
    FROM trail)
SELECT first(id_transaccion ORDER BY place) AS first_id, id_cliente,
    first(fecha_hora ORDER BY place) AS start_time, last(fecha_hora ORDER BY place) AS end_time,
    count(*) AS spikes, first(monto_anterior ORDER BY place) AS base_amount,
    last(monto_usd ORDER BY place) AS end_amount
FROM runs WHERE {IS_SPIKE}
GROUP BY id_cliente, run HAVING count(*) >= 2"""

DORMANT_CARD_WAKEUPS = f"""
WITH {DEDUPED_CTE},
activity AS (
    FROM (SELECT *, true AS is_new FROM kept
          UNION ALL BY NAME SELECT *, false AS is_new FROM hist_transacciones)
    WHERE id_cliente IS NOT NULL AND fecha_hora::DATE != '2000-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_transaccion ORDER BY is_new, fecha_hora, id_cliente, monto_usd))
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd,
    lag(fecha_hora) OVER ({TIMELINE_WINDOW}) AS last_active
FROM activity
QUALIFY is_new AND estado_transaccion = 'aprobada' AND monto_usd >= 500
    AND fecha_hora >= last_active + INTERVAL 14 DAYS"""
