"""DuckDB SQL that computes the incremental spike report in a single query."""

from spendwatch.plans.shared_sql import IS_SPIKE, TIMELINE_ROWS_CTE, REPORT_COLUMNS

SPIKE_REPORT_INCREMENTAL = f"""
WITH {TIMELINE_ROWS_CTE},
opening AS (
    SELECT id_cliente, monto_usd AS baseline FROM hist_transacciones
    WHERE estado_transaccion = 'aprobada' AND fecha_hora IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente
        ORDER BY fecha_hora DESC, id_transaccion DESC NULLS FIRST, monto_usd DESC NULLS FIRST) = 1),
trail AS (
    SELECT *, lag(monto_usd, 1, baseline) OVER (
        PARTITION BY id_cliente
        ORDER BY fecha_archivo, fecha_hora, id_transaccion NULLS LAST) AS monto_anterior
    FROM placed ANTI JOIN hist_transacciones USING (id_transaccion)
    LEFT JOIN opening USING (id_cliente)
    WHERE estado_transaccion = 'aprobada')
SELECT fecha_archivo, {REPORT_COLUMNS} FROM trail WHERE {IS_SPIKE}"""
