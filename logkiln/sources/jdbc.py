"""JDBC access to an external relational database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logkiln.settings import JdbcSettings

logger = logging.getLogger(__name__)

# Column types per JDBC dialect; unlisted columns are BIGINT. Derby measures string length in UTF-16
# code units, up to two per character. Timestamps are stored in Derby as ISO strings because its
# TIMESTAMP type cannot hold times that fall in a daylight saving gap of the JVM time zone.
_MYSQL_TYPES = {
    "line_hash": "CHAR(32) NOT NULL",
    "remote_ip": "VARCHAR(45) NOT NULL",
    "ts": "DATETIME NOT NULL",
    "method": "VARCHAR(10)",
    "path": "TEXT",
    "status": "SMALLINT",
    "user_agent": "TEXT",
    "hour_bucket": "CHAR(19) NOT NULL",
    "error_5xx_pct": "DOUBLE",
    "event_date": "DATE NOT NULL",
    "log_date": "DATE NOT NULL",
    "path_clean": "TEXT",
}
_DERBY_TYPES = _MYSQL_TYPES | {
    "remote_ip": "VARCHAR(90) NOT NULL",
    "ts": "VARCHAR(26) NOT NULL",
    "method": "CLOB(20)",
    "path": "CLOB(65535)",
    "user_agent": "CLOB(65535)",
    "path_clean": "CLOB(65535)",
}
_COLUMN_TYPES = {"mysql": _MYSQL_TYPES, "mariadb": _MYSQL_TYPES, "derby": _DERBY_TYPES}

# Transfer dates and timestamps as strings to avoid JDBC's JVM time zone and calendar conversion.
_TEXT_ENCODED_COLUMNS = ("ts", "event_date", "log_date")
_MAX_WRITE_ATTEMPTS = 4


class RowCountMismatchError(Exception):
    """Raised when the row count in the database differs from the number of rows written."""


class Database:
    """JDBC client. Executors transfer the rows; the driver only runs statements that carry none."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings) -> None:
        dialect = settings.url.removeprefix("jdbc:").partition(":")[0]
        if dialect not in _COLUMN_TYPES:
            raise ValueError(
                f"Unsupported database '{dialect}'; use {', '.join(_COLUMN_TYPES)}"
            )
        self.connections = settings.connections
        self._spark = spark
        self._url = settings.url
        self._types = _COLUMN_TYPES[dialect]
        options = {
            "user": settings.user,
            "password": settings.password,
            "fetchsize": str(settings.batch_rows),
            "batchsize": str(settings.batch_rows),
        }
        self._options = {
            key: value for key, value in options.items() if value is not None
        }

    def create_if_absent(
        self,
        table: str,
        columns: Sequence[str],
        primary_key: Sequence[str] = (),
        index: str | None = None,
    ) -> None:
        definitions = [f"{name} {self._types.get(name, 'BIGINT')}" for name in columns]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({', '.join(primary_key)})")
        try:
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            index_ddl = (
                [f"CREATE INDEX {table}_{index} ON {table} ({index})"] if index else []
            )
            self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})", *index_ddl)

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def read(
        self, table: str, schema: StructType, predicates: Sequence[str]
    ) -> DataFrame:
        """Read the rows matching the SQL ``predicates``, with one partition per predicate."""
        raw_df = self._spark.read.jdbc(
            self._url,
            f"(SELECT {', '.join(_with_text_casts(schema.names))} FROM {table}) fetched",
            predicates=list(predicates) or ["1 = 0"],
            properties=self._options,
        )
        typed_columns = (
            col(_text_column_name(field.name))
            .cast(field.dataType)
            .alias(field.name, metadata={})
            for field in schema
        )
        return raw_df.select(*typed_columns)

    def count(self, table: str) -> int:
        count_query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        return self._spark.read.jdbc(
            self._url, count_query, properties=self._options
        ).first()[0]

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, in batches. Each partition is one transaction."""
        string_casts = {
            name: col(name).cast("string")
            for name in df.columns
            if name in _TEXT_ENCODED_COLUMNS
        }
        df.withColumns(string_casts).write.jdbc(
            self._url, table, "append", self._options
        )

    def _connect(self):
        """Connect via Spark's connection factory so that driver JARs added to Spark are found."""
        jvm_sql = self._spark._jvm.org.apache.spark.sql
        scala_options = self._spark._jvm.PythonUtils.toScalaMap(self._options)
        jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self._url, "unused", scala_options
        )
        return (
            jvm_sql.jdbc.JdbcDialects.get(self._url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )


def with_retries(write: Callable[[], None], table: str) -> None:
    """Call ``write``, retrying on JVM errors and row count mismatches.

    Each task commits independently. If an executor is lost just after a commit, Spark retries the
    task and writes its rows twice. ``write`` must detect these duplicates and be safe to rerun.
    """
    for attempt in range(1, _MAX_WRITE_ATTEMPTS):
        try:
            return write()
        except (Py4JJavaError, RowCountMismatchError):
            logger.warning("Writing to %s failed on attempt %d", table, attempt)
    return write()


def _text_column_name(column: str) -> str:
    return f"{column}_text" if column in _TEXT_ENCODED_COLUMNS else column


def _with_text_casts(columns: Sequence[str]) -> list[str]:
    text_columns = [name for name in columns if name in _TEXT_ENCODED_COLUMNS]
    return [
        *columns,
        *(
            f"CAST({name} AS CHAR(26)) AS {_text_column_name(name)}"
            for name in text_columns
        ),
    ]
