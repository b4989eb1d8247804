"""Readers and helpers for a data folder's standard tables, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendwatch import schema

_FOOTER_SAMPLE_SIZE = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str, ddl: str | None = None
) -> DataFrame:
    """Read a table from ``data_dir``. Passing ``ddl`` avoids a schema inference job."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files' records, typed but not cleaned. ``secuencia`` is their file order."""
    return read_table(spark, data_dir, "transacciones", schema.FEED_SCHEMA)


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return read_table(spark, data_dir, "lineas_csv", schema.LINES_SCHEMA)


def read_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from previous loads. Its key constraints are not enforced."""
    return read_table(spark, data_dir, "hist_transacciones", schema.STORED_FACTS_SCHEMA)


def read_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer dimension from previous loads."""
    return read_table(spark, data_dir, "hist_clientes", schema.CUSTOMERS_SCHEMA)


def read_stored_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant-type dimension from previous loads."""
    return read_table(spark, data_dir, "hist_comercios", schema.STORED_MERCHANTS_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud analysts' review decisions."""
    return read_table(spark, data_dir, "revisiones", schema.REVIEWS_SCHEMA)


def create_empty_table(
    spark: SparkSession, table_schema: StructType | str
) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).select(*null_columns).limit(0)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as one per file or day.

    Uses Arrow to avoid starting a Python worker.
    """
    struct_type = StructType.fromDDL(ddl)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct Parquet scan, and so has a deterministic row order."""
    source = _get_source_plan(df)
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().toString() == "parquet"
    )


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count of ``df`` for partitioning decisions.

    For Parquet scans, extrapolate from the rows per byte in a sample of file footers, without
    reading the data and ignoring filters. Other plans fall back to ``count()``.
    """
    if not is_parquet_scan(df):
        return df.count()
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    uri_cls, path_cls, input_file_cls, reader_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    conf = spark._jsc.hadoopConfiguration()
    sample_rows = 0
    sample_bytes = 0
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(conf)
        .build()
    )
    for index in range(0, len(files), len(files) // (_FOOTER_SAMPLE_SIZE + 1) + 1):
        file = input_file_cls.fromPath(path_cls(uri_cls(files[index])), conf)
        reader = reader_cls.open(file, options)
        sample_rows = sample_rows + reader.getRecordCount()
        sample_bytes = sample_bytes + file.getLength()
        reader.close()
    return (
        sample_rows * _get_source_plan(df).relation().sizeInBytes() // sample_bytes
        if sample_rows
        else df.count()
    )


def _get_source_plan(df: DataFrame):
    """Return the analyzed plan node beneath any projections, filters and aliases."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan
