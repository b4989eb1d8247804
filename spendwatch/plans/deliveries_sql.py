"""DuckDB reference query for the fact table of the latest valid delivery."""

from spendwatch.plans.shared_sql import PARSED_LINES_CTE, build_facts_cte

PUBLISH_STAR = f"""
WITH {PARSED_LINES_CTE},
passing AS (
    SELECT fecha_archivo FROM lineas_csv
    EXCEPT SELECT fecha_archivo FROM lines WHERE reason IS NOT NULL),
kept AS (
    SELECT * FROM lines WHERE fecha_archivo = (SELECT max(fecha_archivo) FROM passing)
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia) = 1),
{build_facts_cte("kept")}
SELECT * EXCLUDE (tipo_comercio) FROM facts"""
