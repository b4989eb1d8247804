"""The analyst verdict reports in DuckDB SQL."""

from spendwatch.plans.shared_sql import DEDUPED_CTE


def _to_epoch_seconds(time_col: str) -> str:
    return f"(epoch_us({time_col}) - (epoch_us({time_col}) % 1000000 + 1000000) % 1000000) // 1000000"


VERDICT_REVERSALS = f"""
WITH {DEDUPED_CTE},
decided AS (
    SELECT *, lag(es_fraude) OVER (PARTITION BY id_transaccion ORDER BY id_revision) AS before
    FROM revisiones WHERE id_transaccion IS NOT NULL AND es_fraude IS NOT NULL),
disputed AS (
    SELECT id_transaccion, count(*) AS verdicts, count(*) FILTER (es_fraude != before) AS reversals,
        first(es_fraude ORDER BY id_revision) AS first_label,
        last(es_fraude ORDER BY id_revision) AS final_label,
        first(fecha_revision ORDER BY id_revision) AS first_time,
        last(fecha_revision ORDER BY id_revision) AS final_time
    FROM decided GROUP BY id_transaccion HAVING min(es_fraude) != max(es_fraude))
SELECT disputed.* EXCLUDE (first_time),
    {_to_epoch_seconds("final_time")} - {_to_epoch_seconds("first_time")} AS seconds_after_first,
    {_to_epoch_seconds("final_time")} - {_to_epoch_seconds("fecha_hora")} AS seconds_after_charge
FROM disputed LEFT JOIN kept USING (id_transaccion)"""

FRAUD_LOSS_REPORT = f"""
WITH {DEDUPED_CTE},
purchases AS (
    SELECT id_transaccion, fecha_hora::DATE AS event_day, monto_usd
    FROM kept WHERE estado_transaccion = 'aprobada' AND monto_usd > 0),
judged AS (
    SELECT *, fecha_revision::DATE AS review_day
    FROM purchases JOIN revisiones USING (id_transaccion)
    WHERE fecha_revision IS NOT NULL AND es_fraude IS NOT NULL),
labels AS (
    SELECT days.*, monto_usd, arg_max(es_fraude, id_revision) AS is_fraud
    FROM (SELECT DISTINCT event_day, review_day FROM judged) AS days
    JOIN judged ON judged.event_day IS NOT DISTINCT FROM days.event_day
        AND judged.review_day <= days.review_day
    GROUP BY days.event_day, days.review_day, id_transaccion, monto_usd),
totals AS (
    SELECT event_day, count(*) AS charges, sum(monto_usd)::DECIMAL(28,2) AS approved_amount
    FROM purchases GROUP BY event_day)
SELECT totals.event_day, review_day, charges, approved_amount, count(*) FILTER (is_fraud) AS frauds,
    coalesce(sum(monto_usd) FILTER (is_fraud), 0)::DECIMAL(28,2) AS fraud_amount
FROM totals LEFT JOIN labels ON labels.event_day IS NOT DISTINCT FROM totals.event_day
GROUP BY ALL"""
