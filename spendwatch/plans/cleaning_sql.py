"""DuckDB reference queries for the data quality rules."""

from spendwatch.plans.shared_sql import IMPUTED_AMOUNT, DEDUPED_CTE, IS_UNUSUAL

DEDUP_KEEP_FIRST = f"WITH {DEDUPED_CTE} SELECT * FROM kept"

IMPUTE_REJECTED = f"""
SELECT secuencia, id_transaccion, estado_transaccion, {IMPUTED_AMOUNT} AS monto_usd,
    coalesce(t.monto_usd IS NULL AND estado_transaccion = 'rechazada', false) AS imputed
FROM transacciones t"""

FLAG_UNUSUAL = f"""
SELECT secuencia, id_transaccion, monto_usd, tipo_comercio, {IS_UNUSUAL} AS es_monto_inusual
FROM transacciones"""

CONFORM_TYPES = f"""
WITH {DEDUPED_CTE}
SELECT coalesce(id_transaccion, 'nan') AS id_transaccion,
    coalesce(id_cliente, 'nan') AS id_cliente,
    coalesce(strftime(fecha_hora, '%Y-%m-%d %H:%M:%S'), 'nan') AS fecha_hora,
    {IMPUTED_AMOUNT} AS monto_usd,
    coalesce(tipo_comercio, 'nan') AS tipo_comercio,
    coalesce(estado_transaccion, 'nan') AS estado_transaccion,
    {IS_UNUSUAL} AS es_monto_inusual
FROM kept"""
