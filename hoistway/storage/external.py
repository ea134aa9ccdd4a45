"""Register a store's tables as external tables in the session catalog so SQL can query them by name.

The catalog holds only table and partition metadata. Registering copies no data, and dropping a partition deletes
no files.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from hoistway.storage import folders, layout
from hoistway.storage.tables import BATCH, Table, to_ddl

# Spark deletes a database's location when it is dropped, so use an empty directory next to the tables.
_DATABASES_DIR = "_databases"


@dataclass(frozen=True)
class Database:
    """The catalog database ``name`` for the store at the fully qualified path ``root``."""

    spark: SparkSession
    root: str
    name: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, name: str) -> "Database":
        """Get or create the named database. Raise ``ValueError`` if it does not belong to this store."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A database is named with small letters, digits and underscores, unlike {name!r}"
            )
        database = cls(spark, root, name)
        location = f"{root}/{_DATABASES_DIR}/{name}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {_quote_sql_literal(root)} LOCATION {_quote_sql_literal(location)}"
        )
        if not database._is_own():
            raise ValueError(
                f"The database {name} does not belong to the store at {root}"
            )
        return database

    @classmethod
    def all_of(cls, spark: SparkSession, root: str) -> list["Database"]:
        """List the catalog databases that belong to the store at ``root``."""
        candidates = (
            cls(spark, root, path.rpartition("/")[2])
            for path in folders.glob_paths(spark, f"{root}/{_DATABASES_DIR}/*")
        )
        return [
            database
            for database in candidates
            if spark.catalog.databaseExists(database.name) and database._is_own()
        ]

    def register(self, table: Table) -> str:
        """Register a stored table in the catalog and return its qualified name.

        A batched table is registered as ``<name>_batches``, and ``<name>`` is a view of the latest record per key.
        """
        partition_cols = ", ".join(table.partition_columns)
        qualified_name = f"{self.name}.{table.name}"
        columns = {
            column: data_type
            for column, data_type in table.file_columns.items()
            if column not in table.lineage
        }
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files(table)} ({to_ddl(columns | table.partition_columns)}) USING parquet "
            f"PARTITIONED BY ({partition_cols}) LOCATION {_quote_sql_literal(table.path(self.root))}"
        )
        self.refresh(table)
        if table.batched:
            select_exprs = (
                c if c in table.key else f"max_by({c}, {BATCH}) AS {c}"
                for c in table.columns
            )
            self.create_view(
                table.name,
                f"SELECT {', '.join(select_exprs)}, {partition_cols} FROM {self._files(table)} "
                f"GROUP BY {', '.join(table.key)}, {partition_cols}",
            )
        return qualified_name

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name}.{name} AS {query}")

    def refresh(self, table: Table) -> None:
        """Add a registered table's new partitions to the catalog and invalidate its cached file listings."""
        if self.spark.catalog.tableExists(self._files(table)):
            stored_partitions = layout.partitions(
                self.spark, table.path(self.root), table
            )
            self._alter(
                table,
                "ADD IF NOT EXISTS",
                set(stored_partitions) - self._partitions(table),
                " ",
            )
            self.spark.catalog.refreshTable(self._files(table))

    def drop_chunks(self, table: Table, chunks: Collection[date]) -> None:
        """Drop the catalog partitions for the given chunks of a registered table."""
        if self.spark.catalog.tableExists(self._files(table)):
            partitions_to_drop = [
                name
                for name in self._partitions(table)
                if layout.parse_chunk_start_date(name) in chunks
            ]
            self._alter(table, "DROP IF EXISTS", partitions_to_drop, ", ")

    def _is_own(self) -> bool:
        return self.spark.catalog.getDatabase(self.name).description == self.root

    def _files(self, table: Table) -> str:
        return f"{self.name}.{table.name}" + ("_batches" if table.batched else "")

    def _partitions(self, table: Table) -> set[str]:
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self._files(table)}").collect()
        }

    def _alter(
        self, table: Table, action: str, partitions: Collection[str], separator: str
    ) -> None:
        partition_specs = (
            re.sub(r"=([^/]+)", r" = '\1'", name).replace("/", ", ")
            for name in sorted(partitions)
        )
        if clauses := separator.join(f"PARTITION ({spec})" for spec in partition_specs):
            self.spark.sql(f"ALTER TABLE {self._files(table)} {action} {clauses}")


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
