"""Types, columns and names of the tables that the library reads and writes."""

from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
FACTOR_TYPE = DecimalType(21, 2)

# The fields of a transaction record, in input CSV column order.
RECORD_FIELDS = (
    "id_transaccion",
    "id_cliente",
    "fecha_hora",
    "monto_usd",
    "tipo_comercio",
    "estado_transaccion",
)

# The fields that identify a charge in an alert.
CHARGE_FIELDS = ("id_transaccion", "id_cliente", "fecha_hora", "monto_usd")

# The three star schema tables, their keys, and the fact table columns.
CUSTOMERS = "dim_clientes"
MERCHANTS = "dim_comercios"
FACTS = "fact_transacciones"
STAR_TABLES = (CUSTOMERS, MERCHANTS, FACTS)
PRIMARY_KEYS = {
    CUSTOMERS: "id_cliente",
    MERCHANTS: "id_comercio",
    FACTS: "id_transaccion",
}
FOREIGN_KEYS = {"id_cliente": CUSTOMERS, "id_comercio": MERCHANTS}
FACT_COLUMNS = (
    "id_transaccion",
    "id_cliente",
    "id_comercio",
    "fecha_hora",
    "monto_usd",
    "estado_transaccion",
    "es_monto_inusual",
)

# Auxiliary tables that the jobs maintain alongside the star schema.
QUARANTINE = "quarantine"
SPIKE_REPORT = "spike_report"

FACTS_SCHEMA = (
    "id_transaccion string, id_cliente string, id_comercio int, fecha_hora timestamp_ntz, "
    "monto_usd decimal(18,2), estado_transaccion string, es_monto_inusual boolean"
)
CUSTOMERS_SCHEMA = "id_cliente string"
MERCHANTS_SCHEMA = "tipo_comercio string, id_comercio int"
FEED_SCHEMA = (
    "secuencia bigint, fecha_archivo date, id_transaccion string, id_cliente string, "
    "fecha_hora timestamp_ntz, monto_usd decimal(18,2), tipo_comercio string, "
    "estado_transaccion string"
)
LINES_SCHEMA = "archivo string, num_linea bigint, fecha_archivo date, linea string"
STORED_FACTS_SCHEMA = (
    "id_transaccion string, id_cliente string, id_comercio bigint, fecha_hora timestamp_ntz, "
    "monto_usd decimal(18,2), estado_transaccion string"
)
STORED_MERCHANTS_SCHEMA = "tipo_comercio string, id_comercio bigint"
REVIEWS_SCHEMA = "id_revision bigint, id_transaccion string, fecha_revision timestamp_ntz, es_fraude boolean"
