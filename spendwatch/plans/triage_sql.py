"""The alert queue, exposure, cooldown, linked groups and backtest in DuckDB SQL."""

from spendwatch.plans.shared_sql import (
    IS_SPIKE,
    TIMELINE_ROWS_CTE,
    APPROVAL_HISTORY_CTE,
    IS_UNUSUAL,
)

ALERT_QUEUE = f"""
WITH {APPROVAL_HISTORY_CTE},
marked AS (
    SELECT *, {IS_UNUSUAL} AS es_monto_inusual, secuencia IN (SELECT secuencia FROM spikes) AS is_spike
    FROM kept)
SELECT row_number() OVER (ORDER BY (es_monto_inusual AND is_spike) DESC, monto_usd DESC, secuencia)
        AS queue_position,
    id_transaccion, id_cliente, fecha_hora, monto_usd, es_monto_inusual, is_spike
FROM marked WHERE es_monto_inusual OR is_spike"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE {APPROVAL_HISTORY_CTE},
timed AS MATERIALIZED (
    SELECT * FROM spikes WHERE id_cliente IS NOT NULL AND fecha_hora IS NOT NULL),
sent AS (
    SELECT id_cliente, min(fecha_hora) AS sent_at FROM timed GROUP BY id_cliente
    UNION ALL
    SELECT id_cliente, min(fecha_hora) FROM sent JOIN timed USING (id_cliente)
    WHERE fecha_hora >= sent_at + INTERVAL 24 HOURS GROUP BY id_cliente)
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd,
    count(*) OVER (PARTITION BY id_cliente, sent_at) - 1 AS held_back
FROM timed JOIN sent USING (id_cliente)
WHERE fecha_hora >= sent_at AND fecha_hora < sent_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY id_cliente, sent_at ORDER BY fecha_hora, id_transaccion NULLS LAST) = 1"""

SPIKE_EXPOSURE = f"""
WITH {APPROVAL_HISTORY_CTE}
SELECT id_transaccion, id_cliente, fecha_hora, monto_usd, count(*) OVER later AS later_count,
    CAST(coalesce(sum(monto_usd) OVER later, 0) AS DECIMAL(28,2)) AS later_amount
FROM trail WHERE id_cliente IS NOT NULL AND fecha_hora IS NOT NULL
WINDOW later AS (
    PARTITION BY id_cliente ORDER BY fecha_hora
    RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 24 HOURS FOLLOWING)
QUALIFY {IS_SPIKE}"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE {TIMELINE_ROWS_CTE},
stars AS (
    SELECT id_cliente AS a,
        min(id_cliente) OVER (PARTITION BY monto_usd, date_trunc('hour', fecha_hora)) AS b
    FROM placed WHERE {IS_UNUSUAL} QUALIFY a <> b),
links AS MATERIALIZED (SELECT * FROM (SELECT a, b FROM stars UNION SELECT b, a FROM stars)),
reach AS (
    SELECT a AS id_cliente, a AS other FROM links
    UNION
    SELECT b, other FROM reach JOIN links ON a = id_cliente WHERE other < b),
members AS (SELECT id_cliente, min(other) AS group_id FROM reach GROUP BY id_cliente)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members"""

RULE_BACKTEST = f"""
WITH {APPROVAL_HISTORY_CTE},
verdicts AS (
    SELECT id_transaccion, arg_max(es_fraude, id_revision) AS fraud
    FROM revisiones WHERE es_fraude IS NOT NULL GROUP BY id_transaccion),
judged AS (
    SELECT kept.*, monto_anterior, fraud
    FROM kept LEFT JOIN verdicts USING (id_transaccion) LEFT JOIN trail USING (secuencia)),
settings AS (
    SELECT 'spike' AS rule_name, unnest([2, 3, 5, 10, 20]) AS threshold
    UNION ALL SELECT 'unusual', unnest([500, 1000, 1500, 2000, 5000]))
SELECT rule_name, threshold, count(secuencia) AS alerts, count(fraud) AS labelled,
    count(*) FILTER (fraud) AS frauds, frauds / nullif(labelled, 0) AS hit_rate,
    frauds / nullif((SELECT count(*) FROM judged WHERE fraud), 0) AS recall
FROM settings LEFT JOIN judged
    ON CASE rule_name WHEN 'spike' THEN monto_usd >= threshold * monto_anterior::DECIMAL(28,2)
        ELSE tipo_comercio = 'internacional' AND monto_usd > threshold END
GROUP BY rule_name, threshold"""
