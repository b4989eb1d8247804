"""DuckDB reference queries for parsed CSV records and quarantined lines."""

from spendwatch.plans.shared_sql import PARSED_LINES_CTE

CSV_SCAN = f"""
WITH {PARSED_LINES_CTE}
SELECT archivo, row_number() OVER (PARTITION BY archivo ORDER BY num_linea) AS record_no,
    id_transaccion, id_cliente, fecha_hora, monto_usd, tipo_comercio, estado_transaccion
FROM lines WHERE is_record"""

CSV_QUARANTINE = f"""
WITH {PARSED_LINES_CTE}
SELECT archivo, num_linea, linea, reason FROM lines WHERE reason IS NOT NULL"""
