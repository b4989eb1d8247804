"""DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from spendwatch.plans.shared_sql import (
    APPROVED_AMOUNT,
    IS_SPIKE,
    DEDUPED_CTE,
    KEYED_FACTS_CTE,
    PARSED_LINES_CTE,
    TIMELINE_ROWS_CTE,
    REPORT_COLUMNS,
    APPROVAL_HISTORY_CTE,
    IS_UNUSUAL,
)

DAILY_FILE_INGEST = f"""
WITH {PARSED_LINES_CTE},
judged AS (
    SELECT fecha_archivo, count(reason) = 0 AS published, count(*) FILTER (is_record) AS records
    FROM (SELECT DISTINCT fecha_archivo FROM lineas_csv) LEFT JOIN lines USING (fecha_archivo)
    GROUP BY fecha_archivo),
kept AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY fecha_archivo, id_transaccion ORDER BY secuencia) = 1),
trail AS (
    SELECT *, lag(monto_usd) OVER (
        PARTITION BY fecha_archivo, id_cliente, estado_transaccion
        ORDER BY fecha_hora NULLS LAST, id_transaccion) AS monto_anterior
    FROM kept)
SELECT fecha_archivo, published, records,
    CASE WHEN published THEN count(secuencia) END AS facts,
    CASE WHEN published THEN count(DISTINCT id_cliente) END AS customers,
    CASE WHEN published THEN count(DISTINCT [tipo_comercio]) FILTER (is_record) END
        AS merchant_types,
    CASE WHEN published THEN count(*) FILTER ({IS_UNUSUAL}) END AS unusual,
    CASE WHEN published THEN count(*) FILTER (
        estado_transaccion = 'aprobada' AND {IS_SPIKE}) END AS spikes
FROM judged LEFT JOIN trail USING (fecha_archivo) GROUP BY fecha_archivo, published, records"""

STREAM_STAR_LOAD = f"WITH {KEYED_FACTS_CTE} SELECT * FROM facts"

STREAM_SPIKE_ALERTS = f"WITH {APPROVAL_HISTORY_CTE} SELECT {REPORT_COLUMNS} FROM spikes"

STREAM_HOURLY_TOTALS = f"""
WITH {DEDUPED_CTE}
SELECT date_trunc('hour', fecha_hora) AS hour_start, tipo_comercio, count(*) AS transactions,
    count(*) FILTER (estado_transaccion = 'rechazada') AS rejected,
    count(*) FILTER ({IS_UNUSUAL}) AS unusual, {APPROVED_AMOUNT} AS approved_amount
FROM kept WHERE fecha_hora IS NOT NULL GROUP BY hour_start, tipo_comercio"""

STREAM_REJECTION_BURSTS = """
WITH windowed AS (
    SELECT id_cliente, id_transaccion,
        time_bucket(INTERVAL 15 MINUTES, fecha_hora) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM transacciones
    WHERE estado_transaccion = 'rechazada' AND id_cliente IS NOT NULL AND fecha_hora IS NOT NULL)
SELECT id_cliente, window_start, count(DISTINCT id_transaccion) AS rejections
FROM windowed GROUP BY id_cliente, window_start HAVING rejections >= 3"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {TIMELINE_ROWS_CTE},
gaps AS (
    SELECT *, fecha_hora > lag(fecha_hora) OVER (PARTITION BY id_cliente ORDER BY fecha_hora)
        + INTERVAL 30 MINUTES AS opens
    FROM placed),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_cliente ORDER BY fecha_hora) AS visit
    FROM gaps)
SELECT id_cliente, min(fecha_hora) AS session_start, max(fecha_hora) AS session_end,
    count(*) AS transactions, {APPROVED_AMOUNT} AS approved_amount
FROM numbered GROUP BY id_cliente, visit"""

STREAM_CUSTOMER_EXPOSURE = f"""
WITH latest AS (
    SELECT * FROM transacciones WHERE id_transaccion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia DESC) = 1)
SELECT id_cliente, count(*) FILTER (estado_transaccion = 'aprobada') AS approved_count,
    {APPROVED_AMOUNT} AS approved_amount,
    count(*) FILTER (estado_transaccion = 'pendiente') AS pending_count,
    CAST(coalesce(sum(monto_usd) FILTER (estado_transaccion = 'pendiente'), 0) AS DECIMAL(28,2))
        AS pending_amount
FROM latest WHERE id_cliente IS NOT NULL AND estado_transaccion IN ('aprobada', 'pendiente')
GROUP BY id_cliente"""

STREAM_LATE_ROWS = """
SELECT secuencia, fecha_archivo, id_transaccion, fecha_hora,
    max(fecha_hora) OVER (
        ORDER BY fecha_archivo RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
        - INTERVAL 24 HOURS AS cutoff
FROM transacciones QUALIFY fecha_hora < cutoff"""

STREAM_ALERT_REVIEWS = f"""
WITH {DEDUPED_CTE}
SELECT kept.id_transaccion, id_revision, id_cliente, fecha_hora, monto_usd, fecha_revision,
    es_fraude
FROM kept LEFT JOIN revisiones r ON r.id_transaccion = kept.id_transaccion
    AND fecha_revision BETWEEN fecha_hora AND fecha_hora + INTERVAL 168 HOURS
WHERE kept.id_transaccion IS NOT NULL AND fecha_hora IS NOT NULL AND {IS_UNUSUAL}"""
