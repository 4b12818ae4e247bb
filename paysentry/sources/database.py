"""JDBC access to the relational tables that the serving application reads."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from paysentry.functions.fields import all_of
from paysentry.functions.times import as_utc, from_utc_ntz, utc_now, to_utc_ntz
from paysentry.operators.ordered import with_row_number
from paysentry.operators.uniqueness import ArrivalOrder, arrival_columns, first_arrivals
from paysentry.schemas import DOUBLE, INT, LONG, TEXT, TIME, build_schema
from paysentry.session import cached, truncate_lineage, is_local_mode
from paysentry.sources.stores import Insertion, Store
from paysentry.sources.tables import conform_to_schema

URL_SETTING = "spark.paysentry.jdbc.url"

# Without a fetch size, the PostgreSQL driver loads a task's entire result set at once.
_FETCH_ROWS = 10_000

_REQUIRED = (
    "transaction_id",
    "user_id",
    "transaction_amount",
    "event_time",
    "fraud_flag",
    "fraud_score",
    "created_at",
)
_SQL_TYPES = {
    DOUBLE: "DOUBLE PRECISION",
    INT: "INTEGER",
    LONG: "BIGINT",
    TIME: "TIMESTAMP",
}
_DIGEST = "id_digest"


@dataclass(frozen=True)
class _Dialect:
    """A database's JDBC driver and its string storage, length and comparison semantics."""

    jdbc_class: str
    unlimited_text: str
    allows_nul: bool
    counts_utf16_units: bool
    ignores_trailing_spaces: bool


_DERBY = _Dialect(
    jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
    unlimited_text="CLOB",
    allows_nul=True,
    counts_utf16_units=True,
    ignores_trailing_spaces=True,
)
_POSTGRESQL = _Dialect(
    jdbc_class="org.postgresql.Driver",
    unlimited_text="TEXT",
    allows_nul=False,
    counts_utf16_units=False,
    ignores_trailing_spaces=False,
)


@dataclass(frozen=True)
class _TableColumn:
    """Database column metadata: the quoted name and the maximum string length, if any."""

    name: str
    longest: int | None


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or embedded Derby database, used by at most `connections` concurrent tasks."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database named by `spark.paysentry.jdbc.url`.

        A local session may leave the setting out and gets a new in-memory Derby database, which
        only its own process can see.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        if not is_local_mode(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        null_log_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_log_method)
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true")


class DatabaseStore:
    """A counterpart to `Store` that is backed by a database table.

    A missing table is created with unbounded text columns and a unique constraint on a hash of the
    transaction id. A table owned by the serving application is used as is, with its own length
    limits and id comparison rules. `<table>_loads` records each row's source batch and message.

    Tasks write each batch to a staging table, and a single transaction inserts the new ids into the
    target. A task retried after committing therefore can't violate the unique constraint or leave
    a partial batch.
    """

    def __init__(
        self, spark: SparkSession, database: Database, table: str, fields: StructType
    ):
        if not (table.isascii() and table.isidentifier()):
            raise ValueError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.fields = fields.names
        self.schema = build_schema(fields, id=LONG, created_at=TIME, message_id=LONG)
        self._database = database
        self._dialect = (
            _DERBY if database.url.startswith("jdbc:derby:") else _POSTGRESQL
        )
        self._values = build_schema(fields, created_at=TIME)
        self._name = next(filter(self._describe, [table, table.upper()]), table)
        self._table, self._loads = f'"{self._name}"', f'"{self._name}_loads"'
        self._create_what_is_absent()
        self._columns = self._describe(self._name)
        self._id = self._columns["id"].name

    def accepts(self) -> Column:
        """Return a predicate for rows whose strings fit the table. Others would fail the batch."""
        violations = []
        for name in self.fields:
            if self.schema[name].dataType == TEXT and not self._dialect.allows_nul:
                violations.append(F.col(name).contains("\0"))
            if max_length := self._columns[name].longest:
                utf16_units = F.octet_length(F.encode(name, "UTF-16BE")) / 2
                length = (
                    utf16_units if self._dialect.counts_utf16_units else F.length(name)
                )
                violations.append(length > max_length)
        return all_of(~violation.eqNullSafe(True) for violation in violations)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or those with `event_time >= since`. The filter is pushed down."""
        if since is None:
            return self._read_where("1 = 1")
        lower_bound = f"CAST('{as_utc(since):%Y-%m-%d %H:%M:%S.%f}' AS TIMESTAMP)"
        return self._read_where(
            f"t.{self._columns['event_time'].name} >= {lower_bound}"
        )

    def insert(
        self, rows: DataFrame, arrival: ArrivalOrder, batch_key: str | None = None
    ) -> Insertion:
        """Insert the first row in `arrival` order for each new transaction id."""
        batch_key = batch_key or uuid4().hex
        batch_filter = f"l.batch_key = {_quote_literal(batch_key)}"
        replayed = self._id_range(batch_filter) is not None
        if not replayed:
            with cached(
                first_arrivals(self._with_digest(rows), _DIGEST, arrival)
            ) as deduped_df:
                ranked_df = with_row_number(deduped_df, "id", arrival_columns(arrival))
                self._merge(
                    ranked_df.withColumn("created_at", F.lit(utc_now())), batch_key
                )
        return Insertion(self._read_where(batch_filter), batch_key, replayed)

    def adopt(self, rows: DataFrame) -> None:
        """Import rows from another store, preserving their ids and skipping existing rows."""
        self._merge(self._with_digest(rows), uuid4().hex, keep_ids=True)

    def _with_digest(self, rows: DataFrame) -> DataFrame:
        """Add a hash of `transaction_id` that follows the table's equality semantics."""
        key = F.col("transaction_id")
        if self._dialect.ignores_trailing_spaces and _DIGEST not in self._columns:
            key = F.rtrim(key)
        return rows.withColumn(_DIGEST, F.sha2(key, 256))

    def _merge(self, rows: DataFrame, batch_key: str, keep_ids: bool = False) -> None:
        """Insert new transactions in `id` order, preserving those ids if `keep_ids` is set."""
        key = _DIGEST if _DIGEST in self._columns else "transaction_id"
        names = list(dict.fromkeys([*self._values.names, key, *["id"] * keep_ids]))
        join_condition = f"t.{self._columns[key].name} = {self._staged(key)}"
        with self._staging(rows) as (
            staging,
            id_index,
        ), self._transaction() as statement:
            # Derby can't read CLOBs back from a sort that spilled to disk, so force an ordered
            # index scan. PostgreSQL treats the hint as a comment.
            ordered_source = (
                f'{staging} s --DERBY-PROPERTIES index={id_index}\nORDER BY s."id"'
            )
            for sql in (
                f"DELETE FROM {staging} s WHERE EXISTS (SELECT 1 FROM {staging} e"
                f' WHERE e."{_DIGEST}" = s."{_DIGEST}" AND e.copy_no < s.copy_no)',
                f"DELETE FROM {staging} s"
                f" WHERE EXISTS (SELECT 1 FROM {self._table} t WHERE {join_condition})",
                f"INSERT INTO {self._table} ({', '.join(self._columns[n].name for n in names)})"
                f" SELECT {', '.join(map(self._staged, names))} FROM {ordered_source}",
                f"INSERT INTO {self._loads} SELECT t.{self._id}, {_quote_literal(batch_key)},"
                f' s."message_id" FROM {staging} s JOIN {self._table} t ON {join_condition}',
            ):
                statement.executeUpdate(sql)
            if keep_ids:
                (max_id,) = _fetch_first_row(
                    statement, f"SELECT MAX({self._id}) FROM {self._table}"
                )
                restart_clause = (
                    f"ALTER COLUMN {self._id} RESTART WITH {(max_id or 0) + 1}"
                )
                statement.executeUpdate(f"ALTER TABLE {self._table} {restart_clause}")

    @contextmanager
    def _staging(self, rows: DataFrame) -> Iterator[tuple[str, str]]:
        """Stage rows in a temporary table and yield the quoted table and `id` index names."""
        name = f"{self._name}_{uuid4().hex[:12]}"
        column_defs = ", ".join(
            f'"{column.name}" {self._type(column)}' for column in self.schema
        )
        self._execute(
            f'CREATE TABLE "{name}" (copy_no BIGINT GENERATED ALWAYS AS IDENTITY, {column_defs},'
            f' "{_DIGEST}" VARCHAR(64))'
        )
        try:
            ntz_columns = {
                name: to_utc_ntz(name) for name in ("event_time", "created_at")
            }
            df = conform_to_schema(
                rows, build_schema(self.schema, **{_DIGEST: TEXT})
            ).withColumns(ntz_columns)
            df.write.save(
                format="jdbc", mode="append", dbtable=f'"{name}"', **self._options()
            )
            self._execute(
                f'CREATE INDEX "{name}_by_digest" ON "{name}" ("{_DIGEST}", copy_no)',
                f'CREATE INDEX "{name}_by_id" ON "{name}" ("id")',
            )
            yield f'"{name}"', f'"{name}_by_id"'
        finally:
            self._execute(f'DROP TABLE "{name}"')

    def _staged(self, name: str) -> str:
        max_length = name != _DIGEST and self._columns[name].longest
        return (
            f'CAST(s."{name}" AS VARCHAR({max_length}))'
            if max_length
            else f's."{name}"'
        )

    def _read_where(self, condition: str) -> DataFrame:
        """Read matching rows in parallel, partitioned by `id` range."""
        min_id, max_id = self._id_range(condition) or (0, 0)
        cols = (
            f't.{self._columns[name].name} AS "{name}"'
            for name in ["id", *self._values.names]
        )
        query = f'SELECT {", ".join(cols)}, l.message_id AS "message_id" {self._from(condition)}'
        df = self.spark.read.load(
            format="jdbc",
            dbtable=f"({query}) chosen",
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            preferTimestampNTZ=True,
            **self._options(),
        )
        ntz_names = [
            f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)
        ]
        timestamp_columns = {name: from_utc_ntz(name) for name in ntz_names}
        return df.withColumns(timestamp_columns).select(*self.schema.names)

    def _from(self, condition: str) -> str:
        join_clause = (
            f"{self._table} t LEFT JOIN {self._loads} l ON l.row_id = t.{self._id}"
        )
        return f"FROM {join_clause} WHERE {condition}"

    def _id_range(self, condition: str) -> tuple[int, int] | None:
        query = f"SELECT MIN(t.{self._id}), MAX(t.{self._id}) {self._from(condition)}"
        with self._transaction() as statement:
            min_id, max_id = _fetch_first_row(statement, query)
        return None if min_id is None else (min_id, max_id)

    def _describe(self, table: str) -> dict[str, _TableColumn]:
        """Return column metadata keyed by lowercase name; empty if the table doesn't exist."""
        columns = {}
        with self._connect() as connection:
            result = connection.getMetaData().getColumns(
                None, connection.getSchema(), table, None
            )
            while result.next():
                if result.getString("TABLE_NAME") == table:
                    name, sql_type = result.getString("COLUMN_NAME"), result.getString(
                        "TYPE_NAME"
                    )
                    size = (
                        result.getInt("COLUMN_SIZE")
                        if sql_type.upper() == "VARCHAR"
                        else None
                    )
                    max_length = size if size and size < 2**31 - 1 else None
                    columns[name.lower()] = _TableColumn(f'"{name}"', max_length)
        return columns

    def _create_what_is_absent(self) -> None:
        if not self._describe(self._name):
            column_defs = ", ".join(
                f'"{c.name}" {self._type(c)}'
                + (" NOT NULL" if c.name in _REQUIRED else "")
                for c in self._values
            )
            self._execute(
                f'CREATE TABLE {self._table} ("id" BIGINT GENERATED BY DEFAULT AS IDENTITY'
                f' PRIMARY KEY, {column_defs}, "{_DIGEST}" VARCHAR(64) NOT NULL UNIQUE)',
                f'CREATE INDEX "{self._name}_by_time" ON {self._table} ("event_time")',
            )
        if not self._describe(f"{self._name}_loads"):
            self._execute(
                f"CREATE TABLE {self._loads}"
                " (row_id BIGINT PRIMARY KEY, batch_key VARCHAR(255) NOT NULL, message_id BIGINT)",
                f'CREATE INDEX "{self._name}_by_batch" ON {self._loads} (batch_key)',
            )

    def _type(self, column: StructField) -> str:
        return _SQL_TYPES.get(column.dataType, self._dialect.unlimited_text)

    def _options(self) -> dict[str, object]:
        return {
            **self._database.properties,
            "url": self._database.url,
            "driver": self._dialect.jdbc_class,
            "numPartitions": self._database.connections,
            "fetchsize": _FETCH_ROWS,
        }

    def _execute(self, *sql_statements: str) -> None:
        with self._transaction() as statement:
            for sql in sql_statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> closing:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self._database.properties.items():
            properties.setProperty(name, value)
        jdbc_driver = getattr(self.spark._jvm, self._dialect.jdbc_class)()
        return closing(jdbc_driver.connect(self._database.url, properties))


def sync_to_store(
    table: DatabaseStore, store: Store, run_key: str | None = None
) -> int:
    """Copy missing rows to the store, unchanged, as batch `run_key` and return the number copied.

    The comparison reads only `id` and `transaction_id` but covers every row, so missing rows are
    found regardless of commit time. Full rows are fetched from the lowest missing `id` onward.
    """
    df = table.read()
    missing_df = df.select("id", "transaction_id").join(
        store.keys(), "transaction_id", "left_anti"
    )
    (min_id,) = missing_df.agg(F.min("id")).first()
    return (
        0
        if min_id is None
        else store.adopt(truncate_lineage(df.filter(df.id >= min_id)), run_key)
    )


def _fetch_first_row(statement: JavaObject, query: str) -> list:
    result = statement.executeQuery(query)
    result.next()
    return [
        result.getObject(i + 1) for i in range(result.getMetaData().getColumnCount())
    ]


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("'", "''"))
