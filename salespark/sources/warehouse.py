"""The Parquet warehouse the jobs maintain.

A job writes rows into new folders that nobody reads yet. When all of them are written it adds one small
file, the next state of the warehouse, which lists the folders of every table. So a job that changes
several tables changes them together or, if it stops anywhere before the end, not at all, and whoever reads
meanwhile keeps the tables as they were. Folders and states that are no longer current stay until an
administrator removes them.

A table that was never written reads as empty with its declared schema, so a first run needs no set-up.
Parquet files found at ``<root>/<table>`` are a table's rows until the first change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salespark import schemas
from salespark.sources.storage import create_file, has_parquet_data, list_names, read_file

CUSTOMERS = "customers"
CUSTOMER_HISTORY = "customer_history"
PRODUCTS = "products"
LANDING = "landing"
LEDGER = "ledger"
SALES_FACT = "sales_fact"
LOAD_AUDIT = "load_audit"
QUARANTINE = "quarantine"

#: Declared schema per stored table; marts and reports keep the schema they are written with.
TABLE_SCHEMAS: dict[str, StructType] = {
    CUSTOMERS: schemas.CUSTOMERS,
    CUSTOMER_HISTORY: schemas.CUSTOMER_HISTORY,
    PRODUCTS: schemas.PRODUCTS,
    LANDING: schemas.LANDING,
    LEDGER: schemas.LEDGER,
    SALES_FACT: schemas.SALES_FACT,
    LOAD_AUDIT: schemas.LOAD_AUDIT,
}


class ConcurrentChangeError(RuntimeError):
    """Raised when another job changed the same table meanwhile; nothing of this change is visible."""


@dataclass(frozen=True)
class Warehouse:
    """Table locations under ``root`` (any file system URI Spark can write to)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def states_path(self) -> str:
        return self.path("states")

    def checkpoint_path(self, stream: str) -> str:
        return self.path(f"_checkpoints/{stream}")

    def state(self, spark: SparkSession) -> tuple[int, dict]:
        """The number of the current state and, per table, its folders, its generation (a new one whenever
        stored rows are replaced) and the tables whose rows it sums up."""
        names = [n for n in list_names(spark, self.states_path) if n.isdigit()]
        if not names:
            return 0, {}
        return int(max(names)), json.loads(read_file(spark, f"{self.states_path}/{max(names)}"))

    def begin(self, spark: SparkSession) -> None:
        """Give a new warehouse its first state, so that streams have something to follow."""
        if not self.state(spark)[0]:
            create_file(spark, f"{self.states_path}/{1:012d}", "{}")

    @contextmanager
    def change(self, spark: SparkSession) -> Iterator[Change]:
        """Change tables together: all that the block writes becomes visible when it ends without an error."""
        change = Change(self, spark)
        yield change
        change._publish()

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        """A stored table with its declared schema (no footer inference), empty if unwritten."""
        return Change(self, spark).read(table, schema)

    def read_mart(self, spark: SparkSession, mart: str) -> DataFrame:
        return self.read(spark, f"marts/{mart}")

    def append(self, df: DataFrame, table: str, part: str | None = None) -> None:
        with self.change(df.sparkSession) as change:
            change.append(df, table, part)

    def replace(self, df: DataFrame, table: str, part: str | None = None) -> None:
        """Replace a table whole; ``df`` may read the table it replaces."""
        with self.change(df.sparkSession) as change:
            change.replace(df, table, part)


class Change:
    """The tables of a warehouse as one job sees and changes them."""

    def __init__(self, warehouse: Warehouse, spark: SparkSession):
        self.warehouse, self.spark = warehouse, spark
        self.number, self.before = warehouse.state(spark)
        self.after: dict[str, dict] = {}

    def _entry(self, table: str) -> dict:
        entry = self.after.get(table) or self.before.get(table)
        if entry is None:
            plain = [table] if has_parquet_data(self.spark, self.warehouse.path(table)) else []
            entry = {"generation": "", "folders": plain}
        return entry

    def folders(self, table: str) -> list[str]:
        return self._entry(table)["folders"]

    def read(self, table: str, schema: StructType | None = None, folders: list[str] | None = None) -> DataFrame:
        """A table with what this change has written so far, or only some of its ``folders``."""
        schema = schema or TABLE_SCHEMAS.get(table)
        folders = self._entry(table)["folders"] if folders is None else folders
        if folders:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(*(self.warehouse.path(f) for f in folders))
        if schema is None:
            raise FileNotFoundError(f"table {table!r} has not been written under {self.warehouse.root}")
        return self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, table: str, part: str | None = None) -> list[str]:
        """Write rows into new folders that are not part of the table yet; with ``part``, one folder per
        value of that column, which is not stored itself."""
        folder = f"tables/{table}/{uuid.uuid4().hex[:16]}"
        if part is None:
            df.write.parquet(self.warehouse.path(folder))
            return [folder]
        df.write.partitionBy(part).parquet(self.warehouse.path(folder))
        return [f"{folder}/{n}" for n in list_names(self.spark, self.warehouse.path(folder)) if n.startswith(f"{part}=")]

    def _reach(self, source: str | None) -> dict:
        entry = self._entry(source) if source else None
        return {source: [entry["generation"], len(entry["folders"])]} if source else {}

    def add(self, folders: list[str], table: str, sums_up: str | None = None) -> None:
        """Make written folders part of a table. ``sums_up`` is as in :meth:`replace`."""
        entry = self._entry(table)
        self.after[table] = {**entry, "folders": [*entry["folders"], *folders],
                             "follows": {**entry.get("follows", {}), **self._reach(sums_up)}}

    def append(self, df: DataFrame, table: str, part: str | None = None) -> None:
        self.add(self.write(df, table, part), table)

    def replace(self, df: DataFrame, table: str, part: str | None = None, keep: list[str] = (),
                sums_up: str | None = None) -> None:
        """Replace a table's rows, but for those in the folders to ``keep``. ``sums_up`` names a table all of
        whose current rows are dealt with in the new ones (see :meth:`unseen`)."""
        self.after[table] = {"generation": uuid.uuid4().hex, "folders": [*keep, *self.write(df, table, part)],
                             "follows": self._reach(sums_up)}

    def unseen(self, source: str, table: str) -> tuple[DataFrame | None, bool]:
        """The rows of ``source`` that ``table`` does not sum up yet, or None when there are none, and whether
        they add to what it holds. They do not when stored rows of the source were replaced since: then the
        rows are all there are, and the table starts anew."""
        entry = self._entry(source)
        generation, seen = self._entry(table).get("follows", {}).get(source, (None, 0))
        if generation != entry["generation"]:
            return self.read(source), False
        new = entry["folders"][seen:]
        return (self.read(source, folders=new) if new else None), True

    def _publish(self) -> None:
        """Add the next state. When another job was first, its changes to other tables are taken along."""
        tables, number = self.before, self.number
        if not self.after:
            return
        while not create_file(self.spark, f"{self.warehouse.states_path}/{number + 1:012d}",
                              json.dumps({**tables, **self.after}, indent=0)):
            number, tables = self.warehouse.state(self.spark)
            changed = [t for t in self.after if tables.get(t) != self.before.get(t)]
            if changed:
                raise ConcurrentChangeError(f"another job changed {', '.join(changed)} meanwhile")
