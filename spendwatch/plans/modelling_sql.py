"""DuckDB SQL for the star schema and its dimensions."""

from spendwatch.plans.shared_sql import DEDUPED_CTE, build_facts_cte

BUILD_STAR = f"WITH {DEDUPED_CTE}, {build_facts_cte('kept')} SELECT * EXCLUDE (tipo_comercio) FROM facts"

CUSTOMER_DIM = f"WITH {DEDUPED_CTE} SELECT DISTINCT id_cliente FROM kept"

MERCHANT_DIM = f"""
WITH {DEDUPED_CTE}
SELECT tipo_comercio, CAST(row_number() OVER (ORDER BY min(secuencia)) AS INT) AS id_comercio
FROM kept GROUP BY tipo_comercio"""

MERCHANT_KEY_DRIFT = """
WITH kept AS (
    SELECT * FROM transacciones
    QUALIFY row_number() OVER (PARTITION BY fecha_archivo, id_transaccion ORDER BY secuencia) = 1),
numbered AS (
    SELECT fecha_archivo,
        CAST(row_number() OVER (PARTITION BY fecha_archivo ORDER BY min(secuencia)) AS INT)
            AS id_comercio,
        tipo_comercio
    FROM kept GROUP BY fecha_archivo, tipo_comercio)
SELECT *, lag(id_comercio) OVER (PARTITION BY tipo_comercio ORDER BY fecha_archivo) AS previous_id,
    coalesce(previous_id <> id_comercio, false) AS changed
FROM numbered"""
