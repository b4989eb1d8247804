"""DuckDB reference queries for the incremental dimension loads."""

from spendwatch.plans.shared_sql import DEDUPED_CTE

CUSTOMER_DIM_MERGE = f"""
WITH {DEDUPED_CTE}
SELECT DISTINCT id_cliente, false AS is_new, CAST(NULL AS DATE) AS added_on
FROM hist_clientes WHERE id_cliente IS NOT NULL
UNION ALL
SELECT id_cliente, true, min(fecha_archivo)
FROM kept ANTI JOIN hist_clientes USING (id_cliente)
WHERE id_cliente IS NOT NULL GROUP BY id_cliente"""

MERCHANT_DIM_EXTEND = f"""
WITH {DEDUPED_CTE},
pairs AS (
    SELECT DISTINCT tipo_comercio, id_comercio FROM hist_comercios WHERE id_comercio IS NOT NULL)
SELECT *, false AS is_new FROM pairs
UNION ALL
SELECT tipo_comercio,
    (SELECT coalesce(max(id_comercio), 0) FROM pairs) + row_number() OVER (ORDER BY min(secuencia)),
    true
FROM kept ANTI JOIN pairs ON kept.tipo_comercio IS NOT DISTINCT FROM pairs.tipo_comercio
GROUP BY tipo_comercio"""
