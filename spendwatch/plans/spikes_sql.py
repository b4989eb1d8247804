"""The spike report and its variants in DuckDB SQL."""

from spendwatch.plans.shared_sql import (
    AMOUNTS_AND_FACTOR,
    IS_SPIKE,
    REPORT_COLUMNS,
    TIMELINE_WINDOW,
    APPROVAL_HISTORY_CTE,
)

_STORED_APPROVAL_HISTORY_CTE = f"""trail AS (
    SELECT *, lag(monto_usd) OVER timeline AS monto_anterior, row_number() OVER timeline AS place
    FROM hist_transacciones WHERE estado_transaccion = 'aprobada'
    WINDOW timeline AS ({TIMELINE_WINDOW}, monto_usd NULLS LAST))"""

SPIKE_REPORT = f"""
WITH {_STORED_APPROVAL_HISTORY_CTE}
SELECT {REPORT_COLUMNS} FROM trail WHERE {IS_SPIKE}"""

SPIKE_REPORT_MISSING_AS_SPIKE = f"""
WITH {_STORED_APPROVAL_HISTORY_CTE}
SELECT {REPORT_COLUMNS} FROM trail
WHERE place > 1 AND (monto_usd IS NULL OR {IS_SPIKE})"""

PREVIOUS_AMOUNT = f"WITH {APPROVAL_HISTORY_CTE} SELECT {REPORT_COLUMNS} FROM trail"

OTHER_LEDGER_SPIKES = f"""
WITH priced AS (
    SELECT *, try_cast(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18,2)) AS monto_usd
    FROM orders WHERE o_orderstatus = 'F'),
trail AS (
    SELECT *, lag(monto_usd) OVER (
        PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS monto_anterior
    FROM priced)
SELECT o_orderkey, o_custkey, o_orderdate, {AMOUNTS_AND_FACTOR}
FROM trail WHERE {IS_SPIKE}"""

DAILY_SCOPE_SPIKE_GAPS = f"""
WITH {APPROVAL_HISTORY_CTE},
scoped AS (
    SELECT id_transaccion, id_cliente, fecha_archivo, monto_usd,
        lag(monto_usd) OVER (
            PARTITION BY id_cliente, fecha_archivo
            ORDER BY fecha_hora NULLS LAST, id_transaccion NULLS LAST) AS previous_in_file,
        monto_anterior AS previous_overall
    FROM trail)
SELECT *,
    CASE WHEN monto_usd >= 5::HUGEINT * previous_overall
        THEN 'history_only' ELSE 'file_only' END AS found_by
FROM scoped
WHERE coalesce(monto_usd >= 5::HUGEINT * previous_overall, false)
    <> coalesce(monto_usd >= 5::HUGEINT * previous_in_file, false)"""
