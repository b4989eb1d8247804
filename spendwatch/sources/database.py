"""Read and write the star schema in a relational database over JDBC.

Spark commits each partition independently, so data is first loaded into staging tables and
validated by row count. A single transaction then swaps them in for the existing tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendwatch.errors import LoadError
from spendwatch.session import is_single_process
from spendwatch.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.spendwatch.jdbc."

# The JDBC option that caps concurrent database connections, and therefore tasks.
NUM_PARTITIONS_OPTION = "numPartitions"

_MAX_WRITE_ATTEMPTS = 8
_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    NUM_PARTITIONS_OPTION: "8",
}


@dataclass(frozen=True)
class KeyedTable:
    """Rows to load, their primary key, and the table that each foreign key column references."""

    rows: DataFrame
    primary_key: str
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and behaviour. The defaults target PostgreSQL."""

    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    # If False, predicate pushdown, key-range reads and constraints are disabled; Spark still
    # validates keys.
    compares_text_exactly: bool = True


# Derby ignores trailing spaces when it compares text, and cannot compare long text at all.
DERBY = Dialect(rename="RENAME TABLE {old} TO {new}", compares_text_exactly=False)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and the caller's connection properties, which override the defaults."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database at ``spark.spendwatch.jdbc.url``, or None if that is unset.

        The other settings under that prefix, such as ``user``, become its JDBC properties.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return (
            cls(spark, properties.pop("url"), properties)
            if "url" in properties
            else None
        )

    @property
    def dialect(self) -> Dialect:
        return DERBY if self.url.startswith("jdbc:derby:") else Dialect()

    @property
    def connections(self) -> int:
        return int(self._options()[NUM_PARTITIONS_OPTION])

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Read a table. Given its primary ``key``, each connection reads one key range."""
        exact_comparison = self.dialect.compares_text_exactly
        options = {
            **self._options(),
            "preferTimestampNTZ": "true",
            "pushDownPredicate": str(exact_comparison),
        }
        predicates = self._key_ranges(name, key) if key and exact_comparison else None
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )

    def replace_tables(self, tables: Mapping[str, KeyedTable]) -> None:
        """Replace the tables atomically. List each table after the tables it references."""
        suffix = uuid.uuid4().hex[:12]
        staging_names = {name: f"{name}_{suffix}" for name in tables}
        try:
            for name, table in tables.items():
                with scratch_scope():
                    self._load(staging_names[name], table)
            with self._transaction() as connection:
                if self.dialect.compares_text_exactly:
                    _execute(
                        connection, *generate_constraint_ddl(tables, staging_names)
                    )
                _drop_existing(connection, list(tables))
                for name in tables:
                    _execute(
                        connection,
                        self.dialect.rename.format(old=staging_names[name], new=name),
                    )
        except Exception as exc:
            with suppress(Py4JJavaError), self._transaction() as connection:
                _drop_existing(connection, list(staging_names.values()))
            raise LoadError(
                f"Could not replace {', '.join(tables)} in the database"
            ) from exc

    def _load(self, name: str, table: KeyedTable) -> None:
        """Write each row exactly once.

        A task lost just after it commits is retried and duplicates its rows, which the row count
        detects. Those rows are deleted and rewritten, so each attempt is smaller than the last.
        """
        key = table.primary_key
        pending_rows = table.rows
        expected_count = table.rows.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._append(name, pending_rows, key)
            with self._transaction() as connection:
                if (
                    int(_fetch_scalar(connection, f"SELECT COUNT(*) FROM {name}"))
                    == expected_count
                ):
                    return
            log.warning("Writing the doubled rows of %s again", name)
            key_counts = self.read(name).groupBy(key).count()
            duplicate_keys = stage(key_counts.where(col("count") > 1).select(key))
            self._delete(name, duplicate_keys, key)
            pending_rows = table.rows.join(duplicate_keys, key, "semi")
        raise LoadError(f"{name} did not receive each row exactly once")

    def _append(self, name: str, df: DataFrame, key: str) -> None:
        writer = df.repartition(self.connections, key).write
        writer.jdbc(self.url, name, "append", self._options())

    def _delete(self, name: str, keys: DataFrame, key: str) -> None:
        keys_table = f"{name}_keys"
        statement = (
            f'DELETE FROM {name} WHERE "{key}" IN (SELECT "{key}" FROM {keys_table})'
        )
        try:
            self._append(keys_table, keys, key)
            with self._transaction() as connection:
                _execute(connection, statement)
        finally:
            with self._transaction() as connection:
                _drop_existing(connection, [keys_table])

    def _key_ranges(self, name: str, key: str) -> list[str] | None:
        """Build predicates that split a table into equal partitions in the database's key order."""
        is_text = self.read(name).schema[key].dataType.typeName() == "string"
        column, boundaries = f'"{key}"', []
        with self._transaction() as connection:
            row_count = int(_fetch_scalar(connection, f"SELECT COUNT(*) FROM {name}"))
            stride = row_count // self.connections
            for _ in range(self.connections - 1 if stride else 0):
                where_clause = (
                    f"WHERE {column} >= {boundaries[-1]}" if boundaries else ""
                )
                value = _fetch_scalar(
                    connection,
                    f"SELECT {column} FROM {name} {where_clause} ORDER BY {column} "
                    f"OFFSET {stride} ROWS FETCH FIRST 1 ROWS ONLY",
                )
                boundaries.append(
                    "'" + value.replace("'", "''") + "'" if is_text else value
                )
        if not boundaries:
            return None
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]}",
            *inner_ranges,
            f"{column} >= {boundaries[-1]}",
        ]

    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.properties}

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def generate_constraint_ddl(
    tables: Mapping[str, KeyedTable], staging_names: Mapping[str, str]
) -> Iterator[str]:
    """Yield DDL that adds primary and foreign key constraints to each ``staging_names[table]``."""
    for name, table in tables.items():
        alter = f"ALTER TABLE {staging_names[name]} ADD"
        yield f'{alter} PRIMARY KEY ("{table.primary_key}")'
        for column, target in table.foreign_keys.items():
            yield f'{alter} FOREIGN KEY ("{column}") REFERENCES {staging_names[target]}'


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in the driver JVM. It opens no port.

    Executors in other processes cannot reach it, so it requires a local session.
    """
    if not is_single_process(spark):
        raise LoadError(
            f"An embedded database needs a local session; set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:star_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _execute(connection: JavaObject, *statements: str) -> None:
    for statement in statements:
        connection.createStatement().executeUpdate(statement)


def _fetch_scalar(connection: JavaObject, query: str) -> str:
    result = connection.createStatement().executeQuery(query)
    try:
        result.next()
        return result.getString(1)
    finally:
        result.close()


def _drop_existing(connection: JavaObject, names: list[str]) -> None:
    """Drop the tables if they exist, in reverse order to respect foreign key dependencies."""
    metadata = connection.getMetaData()
    result_set = metadata.getTables(None, connection.getSchema(), "%", None)
    existing = set()
    while result_set.next():
        existing.add(result_set.getString("TABLE_NAME").lower())
    result_set.close()
    _execute(
        connection,
        *(f"DROP TABLE {name}" for name in reversed(names) if name in existing),
    )
