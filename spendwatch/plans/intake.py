"""Ingest CSV files of any layout into one typed table, with an audit row for every file."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from spendwatch.errors import as_load_error
from spendwatch.functions.money import to_money_total
from spendwatch.functions.rules import approved_total
from spendwatch.sources.csv_files import CsvFiles, CsvFolder
from spendwatch.sources.csv_format import is_record
from spendwatch.sources.csv_listing import DeliveredFile
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Store
from spendwatch.sources.tables import create_small_table

RECORDS = "records"
FILES = "files"


def take_in(folder: CsvFolder, store: Store) -> DataFrame:
    """Atomically replace the ``records`` and ``files`` tables and return ``files``.

    Line endings, column order and compression are detected per file, and extra columns are
    ignored. ``records`` holds the rows of accepted files, with ``archivo`` and ``record_no``.
    ``files`` has one audit row per file, with its control totals or its rejection reason in
    ``refusal``. If no file is accepted, ``LoadError`` is raised and existing tables are unchanged.
    """
    with as_load_error(
        f"Could not take in {folder.path}"
    ), scratch_scope(), store.draft() as draft:
        csv_files = folder.contents()
        if not csv_files.accepted().files:
            csv_files.require_all()
        records = draft.replace(RECORDS, csv_files.accepted().records())
        file_audit = draft.replace(FILES, _build_file_audit(csv_files, records))
        draft.commit()
    return file_audit


def _build_file_audit(csv_files: CsvFiles, records: DataFrame) -> DataFrame:
    file_metadata = create_small_table(
        records.sparkSession,
        map(_get_file_metadata, csv_files.files),
        "archivo string, crlf boolean, missing_column string, refusal string",
    )
    count = F.count("*").alias("records")
    loaded_totals = records.groupBy("archivo").agg(
        count,
        count_distinct("id_cliente").alias("customers"),
        approved_total().alias("approved_amount"),
    )
    rejected = replace(csv_files, files=csv_files.refused()).lines().where(is_record())
    totals = loaded_totals.unionByName(
        rejected.groupBy("archivo").agg(count), allowMissingColumns=True
    )
    is_loaded, zero = isnull("refusal"), lit(0)
    return file_metadata.join(totals, "archivo", "left").select(
        "archivo",
        "crlf",
        "missing_column",
        coalesce("records", zero).alias("records"),
        when(is_loaded, coalesce("customers", zero)).alias("customers"),
        when(is_loaded, to_money_total(col("approved_amount"))).alias(
            "approved_amount"
        ),
        "refusal",
    )


def _get_file_metadata(file: DeliveredFile) -> tuple[str, bool, str | None, str | None]:
    if file.header is None:
        return file.name, False, None, file.refusal()
    missing_columns = ",".join(file.header.missing()) or None
    return file.name, file.header.line_end == "\r\n", missing_columns, file.refusal()
