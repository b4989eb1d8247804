"""DuckDB SQL for auditing key constraints and repairing the stored star schema."""

PK_VIOLATIONS = """
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'hist_transacciones' AS table_name, id_transaccion AS key_value FROM hist_transacciones
    UNION ALL SELECT 'hist_clientes', id_cliente FROM hist_clientes
    UNION ALL SELECT 'hist_comercios', CAST(id_comercio AS VARCHAR) FROM hist_comercios)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1"""

_UNKNOWN_CUSTOMER = """id_cliente IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hist_clientes c WHERE c.id_cliente = f.id_cliente)"""
_UNKNOWN_MERCHANT = """id_comercio IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hist_comercios m WHERE m.id_comercio = f.id_comercio)"""

FK_VIOLATIONS = f"""
SELECT 'id_cliente' AS fk_column, id_cliente AS key_value, count(*) AS row_count
FROM hist_transacciones f WHERE {_UNKNOWN_CUSTOMER} GROUP BY id_cliente
UNION ALL
SELECT 'id_comercio', CAST(id_comercio AS VARCHAR), count(*)
FROM hist_transacciones f WHERE {_UNKNOWN_MERCHANT} GROUP BY id_comercio"""

STORED_FACT_REPAIR = f"""
SELECT *,
    CASE WHEN id_transaccion IS NULL THEN 'missing_id'
        WHEN count(*) OVER (PARTITION BY id_transaccion) > 1 THEN 'conflict'
        WHEN {_UNKNOWN_CUSTOMER} THEN 'unknown_customer'
        WHEN {_UNKNOWN_MERCHANT} THEN 'unknown_merchant'
        ELSE 'kept' END AS outcome
FROM (SELECT *, count(*) AS copies FROM hist_transacciones GROUP BY ALL) f"""
