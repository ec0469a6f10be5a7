"""JDBC sink for relational database tables.

Executors load the rows into ``<table>_staging`` in parallel. One transaction then applies them to
the target table and records the idempotency token in ``<table>_token``, so writes are atomic and
no row passes through Python.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from topupwatch.sinks.base import DELETED, Table, TableSpec, WriteMode
from topupwatch.storage import cached

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Database-specific identifier quoting, column types and upsert syntax."""

    quote_mark: str
    key_text: str
    long_text: str
    timestamp: str
    table_names: str
    row_after: str
    has_merge: bool

    def quote(self, identifier: str) -> str:
        """Quote and escape a table or column name for use in SQL."""
        return (
            self.quote_mark
            + identifier.replace(self.quote_mark, self.quote_mark * 2)
            + self.quote_mark
        )

    def column_type(self, spark_type: str, is_key: bool) -> str:
        """Map a Spark type's ``simpleString()`` to its SQL type."""
        type_overrides = {
            "string": self.key_text if is_key else self.long_text,
            "timestamp_ntz": self.timestamp,
        }
        return type_overrides.get(spark_type, spark_type.upper())


# MySQL's default collation would merge provinces whose names differ only in case or accents.
MYSQL = Dialect(
    quote_mark="`",
    key_text="VARCHAR(255) COLLATE utf8mb4_0900_bin",
    long_text="LONGTEXT COLLATE utf8mb4_0900_bin",
    timestamp="DATETIME(6)",
    table_names="SELECT table_name AS name FROM information_schema.tables WHERE table_schema = DATABASE()",
    row_after="LIMIT 1 OFFSET {skipped}",
    has_merge=False,
)
DERBY = Dialect(
    quote_mark='"',
    key_text="VARCHAR(255)",
    long_text="CLOB",
    timestamp="TIMESTAMP",
    table_names="SELECT tablename AS name FROM sys.systables",
    row_after="OFFSET {skipped} ROWS FETCH FIRST 1 ROW ONLY",
    has_merge=True,
)
DIALECTS = {"mysql": MYSQL, "derby": DERBY}


def build_merge_statements(
    dialect: Dialect,
    mode: WriteMode,
    table: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
) -> list[str]:
    """Build the SQL statements that apply the rows in ``staging`` to ``table``."""
    quote = dialect.quote
    table, staging, is_deleted = quote(table), quote(staging), f"s.{quote(DELETED)}"
    target_columns = ", ".join(map(quote, columns))
    source_columns = ", ".join(f"s.{quote(name)}" for name in columns)
    insert_sql = f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {staging} s"
    if mode == "append":
        return [insert_sql]
    if mode == "replace":
        return [f"DELETE FROM {table}", insert_sql]

    join_condition = " AND ".join(
        f"{table}.{quote(key)} = s.{quote(key)}" for key in keys
    )
    assignments = ", ".join(
        f"{quote(name)} = s.{quote(name)}" for name in columns if name not in keys
    )
    delete_sql = f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {is_deleted} AND {join_condition})"
    if not dialect.has_merge:
        return [
            delete_sql,
            f"{insert_sql} WHERE NOT {is_deleted} ON DUPLICATE KEY UPDATE {assignments}",
        ]
    merge_sql = (
        f"MERGE INTO {table} USING {staging} s ON {join_condition}"
        f" WHEN MATCHED THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED AND NOT {is_deleted} THEN INSERT ({target_columns}) VALUES ({source_columns})"
    )
    return [delete_sql, merge_sql]


@dataclass(frozen=True)
class JdbcStore:
    """A database-backed store. The JDBC driver must be on Spark's classpath.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. ``run_transaction``
    executes a list of statements as one transaction; by default they run in the session's JVM.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    run_transaction: Callable[[Sequence[str]], None] | None = None

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"No dialect for {subprotocol!r}; known are: {', '.join(DIALECTS)}."
            )
        return DIALECTS[subprotocol]

    def table(self, spec: TableSpec) -> "JdbcTable":
        """Open a table; the first write creates it. An existing table needs a unique index on its keys."""
        return JdbcTable(self, spec)

    def query(self, sql: str) -> DataFrame:
        """Return a DataFrame for a ``SELECT`` query, which runs each time the DataFrame is evaluated."""
        reader = self.spark.read.format("jdbc").options(
            preferTimestampNTZ=True, **self.properties
        )
        return reader.options(url=self.url, query=sql).load()

    def scan(self, name: str, partition_column: str) -> DataFrame:
        """Read a full table in roughly equal range partitions, using one connection per partition.

        ``partition_column`` must be an indexed, non-null string column.
        """
        table = self.dialect.quote(name)
        column = self.dialect.quote(partition_column)
        row_count = self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]
        upper_bounds = []
        for partition_index in range(1, self.max_connections):
            offset_clause = self.dialect.row_after.format(
                skipped=row_count * partition_index // self.max_connections
            )
            boundary_row = self.query(
                f"SELECT {column} FROM {table} ORDER BY {column} {offset_clause}"
            ).first()
            if boundary_row and _is_safe_literal(boundary_row[0]):
                upper_bounds.append(f"{column} < {_to_sql_literal(boundary_row[0])}")
        # Assign each row to the first upper bound it satisfies, so it is in exactly one range under any collation.
        cumulative_bounds = [
            "1 = 0",
            *(
                " OR ".join(upper_bounds[:end])
                for end in range(1, len(upper_bounds) + 1)
            ),
            "1 = 1",
        ]
        predicates = [
            f"({upper}) AND NOT ({lower})"
            for lower, upper in pairwise(cumulative_bounds)
        ]
        options = {"preferTimestampNTZ": "true", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists. Connection failures raise instead of returning ``False``."""
        return not self.query(
            f"SELECT name FROM ({self.dialect.table_names}) t WHERE name = {_to_sql_literal(name)}"
        ).isEmpty()

    def create(
        self, name: str, schema: StructType, keys: Sequence[str], unique: bool = True
    ) -> None:
        """Create a table if it does not exist; with ``unique``, the keys become its primary key."""
        if self.exists(name):
            return
        quote = self.dialect.quote
        column_type = self.dialect.column_type
        definitions = [
            f"{quote(c.name)} {column_type(c.dataType.simpleString(), c.name in keys)}"
            for c in schema
        ]
        if keys and unique:
            definitions.append(f"PRIMARY KEY ({', '.join(map(quote, keys))})")
        self.execute([f"CREATE TABLE {quote(name)} ({', '.join(definitions)})"])

    def load(self, name: str, df: DataFrame) -> None:
        """Truncate a table and load ``df`` into it from the executors.

        A task that is lost just after committing is rerun and inserts duplicates. A row count check
        detects this and retries the load.
        """
        table = self.dialect.quote(name)
        options = {"numPartitions": str(self.max_connections), **self.properties}
        with cached(df):
            expected_count = df.count()
            for _ in range(_LOAD_ATTEMPTS):
                self.execute([f"TRUNCATE TABLE {table}"])
                df.write.jdbc(self.url, table, mode="append", properties=options)
                if (
                    self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]
                    == expected_count
                ):
                    return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows written to it; is another job using it?"
        )

    def execute(self, statements: Sequence[str]) -> None:
        """Run the statements as one transaction."""
        (self.run_transaction or self._run_in_jvm)(statements)

    def _run_in_jvm(self, statements: Sequence[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


class JdbcTable(Table):
    """A table in a :class:`JdbcStore`. String key columns are limited to 255 characters."""

    def __init__(self, store: JdbcStore, spec: TableSpec):
        super().__init__(store.spark, spec)
        self._store = store
        self._staging = f"{spec.name}_staging"
        self._tokens = f"{spec.name}_token"
        self._created = False

    def read(self) -> DataFrame:
        """Read the table lazily; the result reflects its contents at evaluation time.

        A ``bulky`` table whose first key is a string is read in parallel. That read is not a consistent
        snapshot: a concurrent write may be visible in some key ranges but not in others.
        """
        keys = self.spec.keys
        use_range_scan = (
            self.spec.bulky and keys and self.schema[keys[0]].dataType == StringType()
        )
        return self._read(keys[0] if use_range_scan else None)

    def read_slices(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given slices with one filtered query, since computing range bounds would scan the full index."""
        return self._read(None).where(
            col(self.spec.partition_by[0]).isin(list(partition_values))
        )

    def last_token(self) -> str | None:
        if not (self._created or self._store.exists(self._tokens)):
            return None
        row = self._store.query(
            f"SELECT * FROM {self._store.dialect.quote(self._tokens)}"
        ).first()
        return row["token"] if row else None

    def _read(self, partition_column: str | None) -> DataFrame:
        store, name = self._store, self.spec.name
        if not (self._created or store.exists(name)):
            return self._no_rows()
        df = (
            store.scan(name, partition_column)
            if partition_column
            else store.query(f"SELECT * FROM {store.dialect.quote(name)}")
        )
        return df.selectExpr(*self._typed_columns())

    def _write(self, mode: WriteMode, df: DataFrame, token: str | None) -> None:
        self._create()
        self._store.load(
            self._staging,
            df if mode == "upsert" else df.selectExpr("*", f"false AS {DELETED}"),
        )
        name, keys = self.spec.name, self.spec.keys
        statements = build_merge_statements(
            self._store.dialect, mode, name, self._staging, self.schema.names, keys
        )
        if token is not None:
            token_table = self._store.dialect.quote(self._tokens)
            statements += [
                f"DELETE FROM {token_table}",
                f"INSERT INTO {token_table} VALUES ({_to_sql_literal(token)})",
            ]
        self._store.execute(statements)

    def _create(self) -> None:
        if not self._created:
            staging_schema = StructType.fromDDL(
                f"{self.spec.columns}, {DELETED} boolean"
            )
            self._store.create(self.spec.name, self.schema, self.spec.keys)
            self._store.create(
                self._staging, staging_schema, self.spec.keys, unique=False
            )
            self._store.create(
                self._tokens, StructType.fromDDL("token string"), ["token"]
            )
            self._created = True


def _is_safe_literal(value: str) -> bool:
    return "'" not in value and "\\" not in value


def _to_sql_literal(value: str) -> str:
    """Format a table name, token or key as a SQL string literal."""
    if not _is_safe_literal(value):
        raise ValueError(f"Quotes and backslashes are not allowed in {value!r}.")
    return f"'{value}'"
