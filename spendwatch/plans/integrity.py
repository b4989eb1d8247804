"""Audit and repair a stored star schema whose key constraints were never enforced."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, xxhash64

from spendwatch.operators.joins import distinct_keys, join_dimension, lookup
from spendwatch.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import group_sum
from spendwatch.operators.skew import Sample
from spendwatch.operators.star import Star
from spendwatch.schema import FACTS, QUARANTINE
from spendwatch.sources.scratch import stage
from spendwatch.sources.store import Store
from spendwatch.sources.tables import (
    read_stored_customers,
    read_stored_facts,
    read_stored_merchants,
)


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the previously loaded customer, merchant and fact tables from ``data_dir``."""
    return Star(
        read_stored_customers(spark, data_dir),
        read_stored_merchants(spark, data_dir),
        read_stored_facts(spark, data_dir),
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in the three stored star schema tables."""
    star = read_stored_star(spark, data_dir)
    return _union_with_labels(
        "table_name",
        {
            "hist_transacciones": find_primary_key_violations(
                star.facts, "id_transaccion"
            ),
            "hist_clientes": find_primary_key_violations(star.customers, "id_cliente"),
            "hist_comercios": find_primary_key_violations(
                star.merchants, "id_comercio"
            ),
        },
    )


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts' customer and merchant keys that have no matching dimension row."""
    star = read_stored_star(spark, data_dir)
    return _union_with_labels(
        "fk_column",
        {
            "id_cliente": find_foreign_key_violations(
                star.facts, star.customers, "id_cliente"
            ),
            "id_comercio": find_foreign_key_violations(
                star.facts, star.merchants, "id_comercio"
            ),
        },
    )


def classify_facts(star: Star) -> DataFrame:
    """Return each distinct fact with its row count (``copies``) and validation ``outcome``.

    The outcome is either ``kept`` or the reason the fact is rejected.
    """
    columns = star.facts.columns
    sample = Sample.of(star.facts).staged()
    distinct_facts = star.facts.groupBy(*columns).agg(count("*").alias("copies"))
    by_id = OrderedGroups(sample, ["id_transaccion"], [xxhash64(*columns)])
    df = by_id.annotate(distinct_facts, {"variants": group_sum(lit(1))})

    merchants = distinct_keys(star.merchants, "id_comercio").withColumn(
        "merchant", lit(True)
    )
    customers = distinct_keys(star.customers, "id_cliente").withColumn(
        "customer", lit(True)
    )
    df = join_dimension(df, merchants, ["id_comercio"], sample=sample)
    df = lookup(df, customers, ["id_cliente"], sample=sample)
    outcome = (
        when(isnull("id_transaccion"), "missing_id")
        .when(col("variants") > 1, "conflict")
        .when(isnotnull("id_cliente") & isnull("customer"), "unknown_customer")
        .when(isnotnull("id_comercio") & isnull("merchant"), "unknown_merchant")
        .otherwise("kept")
    )
    return df.select(*columns, "copies", outcome.alias("outcome"))


def repair_facts(star: Star, store: Store) -> DataFrame:
    """Store the deduplicated valid facts, quarantine the rest, and return all classified facts."""
    classified = stage(classify_facts(star))
    is_valid = col("outcome") == "kept"
    with store.draft() as draft:
        draft.replace(FACTS, classified.where(is_valid).select(*star.facts.columns))
        draft.replace(QUARANTINE, classified.where(~is_valid))
        draft.commit()
    return classified


def stored_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce key constraints on the stored facts and return each distinct row's outcome."""
    return repair_facts(read_stored_star(spark, data_dir), Store.temporary(spark))


def _union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)
