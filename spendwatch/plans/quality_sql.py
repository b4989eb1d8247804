"""DuckDB reference queries for the feed data quality checks."""

from spendwatch.plans.shared_sql import DEDUPED_CTE, IS_UNUSUAL
from spendwatch.schema import RECORD_FIELDS

LOAD_RECONCILIATION = f"""
WITH marked AS (
    SELECT *, row_number() OVER copies = 1 AS kept,
        first_value(fecha_archivo) OVER copies = fecha_archivo AS same_file
    FROM transacciones WINDOW copies AS (PARTITION BY id_transaccion ORDER BY secuencia))
SELECT fecha_archivo, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept AND same_file) AS same_file_repeats,
    count(*) FILTER (NOT same_file) AS other_file_repeats,
    count(*) FILTER (kept AND monto_usd IS NULL AND estado_transaccion = 'rechazada')
        AS imputed_rows,
    count(*) FILTER (kept AND {IS_UNUSUAL}) AS unusual_rows,
    CAST(coalesce(sum(monto_usd) FILTER (kept), 0) AS DECIMAL(28,2)) AS kept_amount,
    CAST(coalesce(sum(monto_usd) FILTER (NOT kept), 0) AS DECIMAL(28,2)) AS repeated_amount
FROM marked GROUP BY fecha_archivo"""

_NAME_IF_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in RECORD_FIELDS[1:]
)

DUPLICATE_CONFLICTS = f"""
SELECT id_transaccion, count(*) AS copies,
    count(DISTINCT ({", ".join(RECORD_FIELDS[1:])})) AS variants,
    concat_ws(',', {_NAME_IF_VARYING}) AS differing_fields, min(secuencia) AS first_secuencia
FROM transacciones WHERE id_transaccion IS NOT NULL
GROUP BY id_transaccion HAVING variants > 1"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT fecha_archivo, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
    CAST({"NULL" if name in ("fecha_hora", "monto_usd") else f"max(length({name}))"} AS INT)
        AS max_length
FROM transacciones GROUP BY fecha_archivo""" for name in RECORD_FIELDS)

UNEXPECTED_LABELS = """
WITH cells AS (
    SELECT 'estado_transaccion' AS column_name, estado_transaccion AS label, fecha_archivo,
        ['aprobada', 'rechazada', 'pendiente'] AS expected
    FROM transacciones
    UNION ALL
    SELECT 'tipo_comercio', tipo_comercio, fecha_archivo, ['nacional', 'internacional']
    FROM transacciones),
trimmed AS (SELECT *, trim(label, ' ' || chr(9) || chr(160)) AS core FROM cells)
SELECT column_name, label, count(*) AS row_count, min(fecha_archivo) AS first_seen,
    min(lower(core)) FILTER (
        regexp_full_match(core, '[A-Za-z]+') AND list_contains(expected, lower(core)))
        AS likely_label
FROM trimmed WHERE label IS NULL OR NOT list_contains(expected, label)
GROUP BY column_name, label"""

CUSTOMER_ID_VARIANTS = """
SELECT id_cliente,
    first_value(id_cliente) OVER (
        PARTITION BY translate(trim(id_cliente, ' ' || chr(9) || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY count(*) DESC, id_cliente) AS likely_id,
    count(*) AS row_count, min(fecha_archivo) AS first_seen
FROM transacciones GROUP BY id_cliente QUALIFY id_cliente <> likely_id"""

LATE_ARRIVAL_PROFILE = f"""
WITH {DEDUPED_CTE},
compared AS (
    SELECT *, max(fecha_hora) OVER (PARTITION BY id_cliente ORDER BY secuencia) AS latest FROM kept)
SELECT fecha_archivo, CAST(fecha_archivo - CAST(fecha_hora AS DATE) AS INT) AS days_late,
    count(*) AS transactions,
    count(*) FILTER (id_cliente IS NOT NULL AND latest > fecha_hora) AS out_of_order
FROM compared GROUP BY fecha_archivo, days_late"""

AMOUNT_DRIFT = """
WITH banded AS (
    SELECT fecha_archivo, len([cut FOR cut IN [10, 50, 100, 500, 1500] IF monto_usd > cut]) AS band
    FROM (SELECT * FROM transacciones UNION ALL BY NAME SELECT * FROM hist_transacciones)
    WHERE estado_transaccion = 'aprobada' AND monto_usd IS NOT NULL),
counts AS (SELECT fecha_archivo, band, count(*) AS n FROM banded GROUP BY ALL),
grid AS (
    SELECT fecha_archivo, count(*) AS row_count, unnest(range(6)) AS band
    FROM banded WHERE fecha_archivo IS NOT NULL GROUP BY fecha_archivo),
shares AS (
    SELECT grid.fecha_archivo, row_count, (coalesce(own.n, 0) + 1) / (row_count + 6) AS p,
        (coalesce(usual.n, 0) + 1)
            / (SELECT count(*) + 6 FROM banded WHERE fecha_archivo IS NULL) AS q
    FROM grid
    LEFT JOIN counts own ON own.fecha_archivo = grid.fecha_archivo AND own.band = grid.band
    LEFT JOIN counts usual ON usual.fecha_archivo IS NULL AND usual.band = grid.band)
SELECT fecha_archivo, row_count, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY fecha_archivo, row_count"""

PENDING_AGING = """
WITH latest AS (
    SELECT *, min(fecha_archivo) FILTER (estado_transaccion = 'pendiente')
        OVER (PARTITION BY id_transaccion) AS pending_since
    FROM transacciones WHERE id_transaccion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia DESC) = 1)
SELECT id_transaccion, id_cliente, monto_usd, pending_since,
    CAST((SELECT max(fecha_archivo) FROM transacciones) - pending_since AS INT) AS days_open
FROM latest WHERE estado_transaccion = 'pendiente'"""
