"""Tests for the JDBC load, using a Derby database embedded in the test's Spark process."""

from dataclasses import replace

import pytest
from spendwatch.errors import LoadError
from spendwatch.schema import SPIKE_REPORT
from spendwatch.session import overridden
from spendwatch.sources import database as database_module
from spendwatch.sources.database import (
    NUM_PARTITIONS_OPTION,
    DERBY,
    SETTINGS_PREFIX,
    Database,
    KeyedTable,
    embedded_database,
)
from spendwatch.sources.tables import read_feed
from tests.support import collect_row_counts, collect_sorted_values


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield replace(embedded_db, properties={NUM_PARTITIONS_OPTION: "2"})


def test_tables_are_replaced_atomically(spark, database, monkeypatch):
    def make_tables(num_rows):
        return {name: KeyedTable(spark.range(num_rows), "id") for name in ("a", "b")}

    database.replace_tables(make_tables(3))
    database.replace_tables(make_tables(1))
    monkeypatch.setattr(
        database_module, "DERBY", replace(DERBY, rename="fails after the drops")
    )
    with pytest.raises(LoadError):
        database.replace_tables(make_tables(2))
    assert [
        collect_sorted_values(database.read(name), "id") for name in ("a", "b")
    ] == [[0], [0]]


def test_key_constraints_are_enforced_with_exact_text_comparison(
    spark, database, monkeypatch
):
    monkeypatch.setattr(
        database_module, "DERBY", replace(DERBY, compares_text_exactly=True)
    )
    child_table = KeyedTable(
        spark.range(3).selectExpr("id AS own", "id"), "own", {"id": "parents"}
    )
    for _ in range(2):
        database.replace_tables(
            {"parents": KeyedTable(spark.range(3), "id"), "children": child_table}
        )
    with pytest.raises(LoadError):
        database.replace_tables(
            {"parents": KeyedTable(spark.range(2), "id"), "children": child_table}
        )
    assert collect_sorted_values(database.read("parents").where("id > 0"), "id") == [
        1,
        2,
    ]


def test_rewrites_only_rows_duplicated_by_task_retry(spark, database, monkeypatch):
    original_append, row_counts = Database._append, []

    def append_with_duplicates(self, name, rows, key):
        row_counts.append(rows.count())
        original_append(
            self,
            name,
            rows.union(rows.where("id < 3")) if len(row_counts) == 1 else rows,
            key,
        )

    monkeypatch.setattr(Database, "_append", append_with_duplicates)
    database.replace_tables({"a": KeyedTable(spark.range(2000), "id")})
    assert collect_sorted_values(database.read("a"), "id") == list(range(2000))
    # Three appends: the full load, the duplicate keys to delete, and the reinserted rows.
    assert row_counts == [2000, 3, 3]


def test_unreachable_database_raises_load_error(spark):
    with pytest.raises(LoadError):
        Database(spark, "jdbc:none").replace_tables(
            {"a": KeyedTable(spark.range(1), "id")}
        )


def test_url_and_credentials_are_read_from_settings(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:none",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    with overridden(spark, settings):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.properties) == (
        "jdbc:none",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(configured_db)


def test_partitioned_read_respects_num_partitions(spark, database, monkeypatch):
    monkeypatch.setattr(
        database_module, "DERBY", replace(DERBY, compares_text_exactly=True)
    )
    database.replace_tables({"a": KeyedTable(spark.range(-60, 60), "id")})
    df = replace(database, properties={NUM_PARTITIONS_OPTION: "12"}).read("a", "id")
    assert collect_sorted_values(df, "id") == list(range(-60, 60))
    assert collect_row_counts(df.selectExpr("spark_partition_id()")) == {
        (partition_id,): 10 for partition_id in range(12)
    }
