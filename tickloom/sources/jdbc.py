"""Read, append to and overwrite relational database tables over JDBC."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, minute, pmod, timestamp_add
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tickloom.functions.clock import from_wall_clock, to_wall_clock

SETTINGS_PREFIX = "spark.tickloom.jdbc."
ROWS_PER_CALL = 10_000
STAGING_ATTEMPTS = 3
LOADS_TABLE = "tickloom_loads"

# Derby's maximum VARCHAR length, used in the explicit cast it requires from CLOB to VARCHAR.
_MAX_VARCHAR_LENGTH = 32_672
_TIMESTAMP_TYPES = (TimestampType(), TimestampNTZType())
_MINUTES_PER_DAY = 24 * 60


class _StoredColumn(NamedTuple):
    quoted: str
    kind: str


@contextmanager
def open_database(spark: SparkSession) -> Iterator["Database"]:
    """The database of `spark.tickloom.jdbc.url`, `.user`, `.password`, `.connections` and so on.

    Without a URL, a session that runs in a single process gets a new in-memory database, which is dropped
    at the end.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    url = settings.pop("url", None)
    connections = int(settings.pop("connections", Database.connections))
    if url:
        yield Database(spark, url, settings, connections)
        return
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url: executors cannot reach an in-memory database"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tickloom{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true", settings, connections)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds the user, password and any other JDBC options.

    Tables must have exactly the declared columns, in any case and order, and need no primary key. Rows are
    written to a staging table over parallel connections, then copied to the target in one transaction, so
    readers never see a partial write and task retries create no duplicates. Timezone-aware timestamps are
    stored in UTC regardless of the system time zone.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def append(self, rows: DataFrame, table: str, load_id: str | None = None) -> None:
        """Append rows, creating the table if it is missing. Skip a `load_id` already committed to the table."""
        if load_id is None:
            self._move_in(rows, table)
            return
        self._create_if_missing(
            self.spark.sql("SELECT '' AS load_name"),
            LOADS_TABLE,
            "load_name varchar(500)",
        )
        load_literal = _quote_sql_literal(f"{table}/{load_id}")
        column = self._columns(LOADS_TABLE)["load_name"].quoted
        if self._first_row(
            f"SELECT COUNT(*) FROM {LOADS_TABLE} WHERE {column} = {load_literal}"
        ) == ["0"]:
            self._move_in(
                rows, table, [f"INSERT INTO {LOADS_TABLE} VALUES ({load_literal})"]
            )

    def replace(self, rows: DataFrame, table: str) -> None:
        """Replace all rows, creating the table if it is missing. Grants and views are preserved."""
        self._move_in(rows, table, [f"DELETE FROM {table}"])

    def read(
        self,
        table: str,
        schema: StructType,
        split_by: str | None = None,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table in parallel, partitioned by equal ranges of timestamp column `split_by` or by `predicates`.

        JDBC converts timestamps through the JVM time zone, which shifts values that fall in a DST gap. The
        query therefore also selects each timestamp's minute of day, which is used to undo the shift.
        """
        table_columns = self._columns(table)
        select_exprs, output_columns = [], []
        for index, target_field in enumerate(schema):
            column = table_columns[target_field.name.lower()].quoted
            if target_field.dataType in _TIMESTAMP_TYPES:
                select_exprs.append(f"CAST({column} AS VARCHAR(40)) AS value_{index}")
                select_exprs.append(
                    f"{{fn HOUR({column})}} * 60 + {{fn MINUTE({column})}} AS minute_{index}"
                )
                output_columns.append(
                    _restore_timestamp(
                        col(f"value_{index}"), col(f"minute_{index}"), target_field
                    )
                )
            else:
                select_exprs.append(f"{column} AS value_{index}")
                output_columns.append(col(f"value_{index}").cast(target_field.dataType))
        if split_by:
            predicates = self._time_ranges(
                table, table_columns[split_by.lower()].quoted
            )
        subquery = (
            f"(SELECT whole.*, {', '.join(select_exprs)} FROM {table} whole) spelled"
        )
        reader = self.spark.read.option("fetchsize", ROWS_PER_CALL)
        rows = reader.jdbc(
            self.url, subquery, predicates=predicates, properties=self.properties
        )
        return rows.select(output_columns).toDF(*schema.names)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _move_in(
        self, rows: DataFrame, table: str, pre_statements: Sequence[str] = ()
    ) -> None:
        tz_aware_columns = [
            column.name for column in rows.schema if column.dataType == TimestampType()
        ]
        rows = rows.withColumns(
            {name: to_wall_clock(name, "UTC") for name in tz_aware_columns}
        )
        timestamp_columns = [
            column.name for column in rows.schema if column.dataType in _TIMESTAMP_TYPES
        ]
        self._create_if_missing(rows, table)
        with self._staged(
            rows.withColumns(
                {name: col(name).cast("string") for name in timestamp_columns}
            )
        ) as staging_table:
            source_columns = self._columns(staging_table)
            target_columns = self._columns(table)

            def build_cast_expr(name: str) -> str:
                source = source_columns[name.lower()]
                target = target_columns[name.lower()]
                needs_varchar_cast = source.kind == "CLOB" and target.kind != "CLOB"
                expr = (
                    f"CAST({source.quoted} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"
                    if needs_varchar_cast
                    else source.quoted
                )
                return self._parsed_time(expr) if name in timestamp_columns else expr

            column_list = ", ".join(
                target_columns[name.lower()].quoted for name in rows.columns
            )
            select_list = ", ".join(map(build_cast_expr, rows.columns))
            self.execute(
                *pre_statements,
                f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}",
            )

    def _parsed_time(self, expr: str) -> str:
        """Build SQL to parse a timestamp. Derby's CAST uses the JVM time zone, but its TIMESTAMP() does not."""
        return (
            f"TIMESTAMP({expr})"
            if self.url.startswith("jdbc:derby:")
            else f"CAST({expr} AS TIMESTAMP)"
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Yield a staging table holding `rows`. A count check detects duplicates from tasks retried after commit."""
        expected_count = [str(rows.count())]
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"tickloom_staging_{uuid.uuid4().hex}"
            self._create_if_missing(rows, staging_table)
            try:
                self._insert(rows, staging_table)
                if (
                    self._first_row(f"SELECT COUNT(*) FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{STAGING_ATTEMPTS} attempts did not stage exactly {expected_count[0]} rows"
        )

    def _insert(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=ROWS_PER_CALL
        )
        writer.jdbc(self.url, table, "append", self.properties)

    def _create_if_missing(
        self, template_df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        nullable_df = template_df.select(
            [
                lit(None).cast(column.dataType).alias(column.name)
                for column in template_df.schema
            ]
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        nullable_df.limit(0).write.options(**options).jdbc(
            self.url, table, "ignore", self.properties
        )

    def _time_ranges(self, table: str, column: str) -> list[str] | None:
        bounds = self._first_row(f"SELECT MIN({column}), MAX({column}) FROM {table}")
        if None in bounds or self.connections == 1:
            return None
        min_ts, max_ts = map(datetime.fromisoformat, bounds)
        split_points = (
            min_ts + (max_ts - min_ts) * index / self.connections
            for index in range(1, self.connections)
        )
        boundaries = [
            f"{{ts '{split_point.replace(tzinfo=None).isoformat(' ', 'seconds')}'}}"
            for split_point in split_points
        ]
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _columns(self, table: str) -> dict[str, _StoredColumn]:
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            indices = range(1, metadata.getColumnCount() + 1)
            column_types = {
                metadata.getColumnName(index): metadata.getColumnTypeName(index)
                for index in indices
            }
        return {
            name.lower(): _StoredColumn(f"{quote}{name}{quote}", type_name)
            for name, type_name in column_types.items()
        }

    def _first_row(self, query: str) -> list[str | None]:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _connect(self) -> closing[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )


def _restore_timestamp(
    timestamp_str: Column, minute_of_day: Column, target_field: StructField
) -> Column:
    parsed_ts = timestamp_str.cast("timestamp_ntz")
    shift_minutes = pmod(
        hour(parsed_ts) * 60 + minute(parsed_ts) - minute_of_day.cast("int"),
        lit(_MINUTES_PER_DAY),
    )
    corrected_ts = timestamp_add("MINUTE", -shift_minutes, parsed_ts)
    return (
        from_wall_clock(corrected_ts, "UTC")
        if target_field.dataType == TimestampType()
        else corrected_ts
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
