"""Common table expressions for the DuckDB statements that the tests compare the jobs with."""

from spendwatch.schema import RECORD_FIELDS
from spendwatch.sources.csv_format import HEADER, MISSING_TOKENS

DEDUPED_CTE = """kept AS (
    SELECT * FROM transacciones
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia) = 1)"""

TIMELINE_ROWS_CTE = f"""{DEDUPED_CTE},
placed AS (SELECT * FROM kept WHERE id_cliente IS NOT NULL AND fecha_hora IS NOT NULL)"""

TIMELINE_WINDOW = (
    "PARTITION BY id_cliente ORDER BY fecha_hora NULLS LAST, id_transaccion NULLS LAST"
)

IS_SPIKE = "monto_usd >= 5::HUGEINT * monto_anterior"

APPROVAL_HISTORY_CTE = f"""{DEDUPED_CTE},
trail AS (
    SELECT *, lag(monto_usd) OVER ({TIMELINE_WINDOW}) AS monto_anterior
    FROM kept WHERE estado_transaccion = 'aprobada'),
spikes AS (SELECT * FROM trail WHERE {IS_SPIKE})"""

IMPUTED_AMOUNT = """CAST(CASE WHEN monto_usd IS NULL AND estado_transaccion = 'rechazada' THEN 0
    ELSE monto_usd END AS DECIMAL(18,2))"""

IS_UNUSUAL = "coalesce(monto_usd > 1500 AND tipo_comercio = 'internacional', false)"

APPROVED_AMOUNT = """CAST(coalesce(sum(monto_usd) FILTER (estado_transaccion = 'aprobada'), 0)
    AS DECIMAL(28,2))"""

# DuckDB divides decimals as doubles, so the factor is rounded in whole numbers of cents.
AMOUNTS_AND_FACTOR = """monto_anterior, monto_usd AS monto_actual,
    CAST(CAST(sign(monto_usd) * sign(monto_anterior) * (
        (200 * abs(100 * monto_usd::DECIMAL(38,2))::HUGEINT
            + abs(100 * monto_anterior::DECIMAL(38,2))::HUGEINT)
        // nullif(2 * abs(100 * monto_anterior::DECIMAL(38,2))::HUGEINT, 0)
    ) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(21,2)) AS factor_incremento"""

REPORT_COLUMNS = f"id_transaccion, id_cliente, fecha_hora, {AMOUNTS_AND_FACTOR}"

_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(RECORD_FIELDS)) + "$"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_AMOUNT_PATTERN = r"-?[0-9]{1,15}(\.[0-9]+)?"

# Every line that isn't skipped, typed, with its place in file order and its fault, if it has one.
PARSED_LINES_CTE = f"""unquoted AS (
    SELECT *, regexp_matches(linea, '{_LINE_PATTERN}') AS shaped, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN [{", ".join(f"regexp_extract(linea, '{_LINE_PATTERN}', {n})" for n in range(1, 7))}]
    ] AS fields
    FROM lineas_csv WHERE linea NOT IN ('', '{HEADER}')),
nulled AS (
    SELECT *, [CASE WHEN field NOT IN {MISSING_TOKENS} THEN field END FOR field IN fields] AS f
    FROM unquoted),
lines AS (
    SELECT archivo, num_linea, fecha_archivo, linea,
        row_number() OVER (ORDER BY archivo, num_linea) AS secuencia,
        f[1] AS id_transaccion, f[2] AS id_cliente,
        CASE WHEN regexp_full_match(f[3], '{_TIMESTAMP_PATTERN}') AND f[3] >= '0001'
            THEN try_cast(f[3] AS TIMESTAMP) END AS fecha_hora,
        CASE WHEN regexp_full_match(f[4], '{_AMOUNT_PATTERN}')
            THEN try_cast(f[4] AS DECIMAL(18,2)) END AS monto_usd,
        f[5] AS tipo_comercio, f[6] AS estado_transaccion,
        CASE WHEN NOT shaped THEN 'shape'
            WHEN f[3] IS NOT NULL AND fecha_hora IS NULL THEN 'time'
            WHEN f[4] IS NOT NULL AND monto_usd IS NULL THEN 'amount'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN f[2] IS NULL THEN 'missing_customer' END AS reason,
        coalesce(reason LIKE 'missing%', true) AS is_record
    FROM nulled)"""


def build_facts_cte(rows: str) -> str:
    """The expression ``facts``: the fact table of deduplicated rows, with the merchant type."""
    return f"""facts AS (
    SELECT id_transaccion, id_cliente,
        CAST(dense_rank() OVER (ORDER BY type_first_seen) AS INT) AS id_comercio,
        fecha_hora, {IMPUTED_AMOUNT} AS monto_usd, estado_transaccion, {IS_UNUSUAL} AS es_monto_inusual,
        tipo_comercio
    FROM (SELECT *, min(secuencia) OVER (PARTITION BY tipo_comercio) AS type_first_seen
          FROM {rows}))"""


FACT_SPIKES_CTE = f"""spikes AS (
    SELECT *, lag(monto_usd) OVER ({TIMELINE_WINDOW}) AS monto_anterior
    FROM facts WHERE estado_transaccion = 'aprobada'
    QUALIFY {IS_SPIKE})"""

KEYED_FACTS_CTE = f"""{DEDUPED_CTE},
keyed AS (SELECT * FROM kept WHERE id_transaccion IS NOT NULL AND id_cliente IS NOT NULL),
{build_facts_cte("keyed")}"""
