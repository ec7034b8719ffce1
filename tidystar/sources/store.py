"""A Parquet table store with atomic multi-table transactions.

Plain Parquet appends are not atomic: a job that fails between two tables leaves orphaned rows, and a restarted
job writes duplicates. Here every write goes to a new directory, and a small JSON manifest under ``_commits``
lists the paths that make up each table, along with each job's progress. Readers only use the latest manifest,
so a transaction is either fully visible or not visible at all.

Data files are never modified or removed, so a DataFrame that was read earlier stays valid. Deletes are
merge-on-read: they write position delete files, and reads filter out those rows until there are enough to justify
a rewrite. Concurrency control is optimistic: a transaction fails if another one committed after it started.
"""

import json
import math
import random
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tidystar.functions.text import quoted
from tidystar.models.spec import Field, Table
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.sizing import fits_broadcast, max_broadcast_rows
from tidystar.plans.workspace import materialize, new_scratch_path
from tidystar.sources import files
from tidystar.sources.tables import create_empty_dataframe, table_path

# A table is rewritten once more than this fraction of the rows in its files has been deleted.
MAX_DELETED_FRACTION = 0.25
MOST_DELETE_LISTS = 16
MAX_COMMIT_ATTEMPTS = 50

# The row index comes first because joins sort by it much faster than by file paths with a common prefix.
_ROW_POSITIONS = Table("places", (Field("_row", "bigint"), Field("_file")))
_ROW_POSITION_BYTES = 256


class SchemaMismatchError(ValueError):
    """The columns or types being written don't match the target table's schema."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the job can be retried."""


class Snapshot:
    """A read-only view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, commit: dict[str, Any]):
        self.spark = spark
        self._commit = commit

    @property
    def table_names(self) -> list[str]:
        return list(self._commit["tables"])

    def declaration(self, name: str) -> Table:
        """Return the schema that a table was created with."""
        return Table.of(name, self._commit["tables"][name]["types"].items())

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. A declared table that was never written is empty."""
        table = self.declaration(table) if isinstance(table, str) else table
        df = self._scan(table, self._paths(table))
        return (
            self._undeleted(table, _with_row_positions(df)).drop(
                *_ROW_POSITIONS.columns
            )
            if self._delete_lists(table)
            else df
        )

    def is_unwritten(self, table: Table) -> bool:
        """Return whether the table has no files, in which case it is known to be empty without a Spark job."""
        return not self._paths(table)

    def latest_id(self, table: Table, column: str | None = None) -> int:
        """Return the maximum of an ID column (the primary key by default), or 0. New IDs continue from it."""
        if self.is_unwritten(table):
            return 0
        return (
            self.read(table)
            .selectExpr(f"max({column or table.primary_key[0]})")
            .first()[0]
            or 0
        )

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress that a job recorded with :meth:`Transaction.note_progress`."""
        return self._commit["progress"].get(job, default)

    def _paths(self, table: Table) -> list[str]:
        return self._commit["tables"].get(table.name, {}).get("paths", [])

    def _delete_lists(self, table: Table) -> list[str]:
        return self._commit["tables"].get(table.name, {}).get("deleted", [])

    def _undeleted(self, table: Table, positioned_df: DataFrame) -> DataFrame:
        delete_paths = self._delete_lists(table)
        return (
            positioned_df.join(
                self._places(table, delete_paths), _ROW_POSITIONS.columns, "anti"
            )
            if delete_paths
            else positioned_df
        )

    def _places(self, table: Table, delete_paths: list[str]) -> DataFrame:
        """Read position delete files with a join hint: broadcast if few rows are deleted, otherwise sort-merge.

        Size on disk is a poor estimate: a file stores each path once, whereas every row in memory has a copy.
        """
        deleted_count = self._commit["tables"][table.name].get("deleted_rows", math.inf)
        can_broadcast = deleted_count <= max_broadcast_rows(
            self.spark, _ROW_POSITION_BYTES
        )
        return self._scan(_ROW_POSITIONS, delete_paths).hint(
            "broadcast" if can_broadcast else "merge"
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, table)
        )


class Transaction(Snapshot):
    """Uncommitted changes with read-your-writes semantics. Different tables may be written concurrently."""

    def __init__(self, spark: SparkSession, commit: dict[str, Any], root: str):
        super().__init__(spark, commit)
        self._root = root

    def create(self, table: Table) -> None:
        """Create the table if it doesn't exist, and validate its stored schema against the declared one."""
        metadata = self._commit["tables"].setdefault(
            table.name, {"types": table.types, "paths": []}
        )
        _require_same_types(table.name, metadata["types"], table.types)

    def adopt(self, table: Table, path: str) -> None:
        """Add a Parquet file or unpartitioned directory to a table without copying or modifying it."""
        self.create(table)
        self._paths(table).append(files.to_absolute_path(self.spark, path))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return a scan of only the appended rows."""
        self.create(table)
        _require_same_types(table.name, table.types, dict(df.dtypes))
        path = self._write(table, df.selectExpr(*map(quoted, table.columns)))
        self._paths(table).append(path)
        return self._scan(table, [path])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written rows."""
        written_df = self.append(table, df)
        del self._paths(table)[:-1]
        if delete_paths := self._delete_lists(table):
            delete_paths.clear()
            self._commit["tables"][table.name]["deleted_rows"] = 0
        return written_df

    def append_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.append, *entry) for entry in tables.items())
        )

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *entry) for entry in tables.items())
        )

    def delete(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Delete and return the rows that match ``keys_df`` on all of its columns.

        ``keys_df`` must be distinct. Only the table's key columns are scanned, and only the positions of matching
        rows are written, so the write cost is proportional to the number of matches. To upsert, call this and
        then append the merged rows.
        """
        stored_df = self._scan(table, self._paths(table))
        if self.is_unwritten(table):
            return stored_df
        keys_df = keys_df if fits_broadcast(keys_df) else materialize(keys_df)
        positioned_df = _with_row_positions(
            stored_df
            if fits_broadcast(stored_df)
            else stored_df.filter(_key_range_predicate(keys_df))
        )
        spread_by = None if table.is_key(keys_df.columns) else "_row"
        matched_df = join_dimension(
            positioned_df,
            keys_df,
            keys_df.columns,
            how="semi",
            null_safe=True,
            spread_by=spread_by,
        )
        new_delete_path = self._write(
            table, self._undeleted(table, matched_df.select(*_ROW_POSITIONS.columns))
        )

        delete_paths = self._commit["tables"][table.name].setdefault("deleted", [])
        delete_paths.append(new_delete_path)
        deleted_positions_df = self._scan(_ROW_POSITIONS, delete_paths)
        deleted_count, stored_count = run_concurrently(
            self.spark, deleted_positions_df.count, stored_df.count
        )
        self._commit["tables"][table.name]["deleted_rows"] = deleted_count
        deleted_df = positioned_df.join(
            self._places(table, [new_delete_path]), _ROW_POSITIONS.columns, "semi"
        ).drop(*_ROW_POSITIONS.columns)
        if deleted_count > MAX_DELETED_FRACTION * stored_count:
            self.replace(table, self.read(table))
        elif not deleted_count:
            delete_paths.clear()
        elif len(delete_paths) > MOST_DELETE_LISTS:
            delete_paths[:] = [
                self._write(table, deleted_positions_df.hint("rebalance"))
            ]
        return deleted_df

    def _write(self, table: Table, df: DataFrame) -> str:
        path = f"{self._root}/{table.name}/{uuid.uuid4().hex}"
        df.write.options(**files.NO_SUCCESS_MARKER).parquet(path)
        return path

    def note_progress(self, job: str, value: Any) -> None:
        """Record a small JSON value in the same commit as the data, so that a restarted job can resume."""
        self._commit["progress"][job] = value


class TableStore:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.to_absolute_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the application's scratch space."""
        return cls(spark, new_scratch_path(spark, "store"))

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, *tables: Table
    ) -> "TableStore":
        """Shallow-clone tables from a data directory into a scratch store. The originals are never modified."""
        store = cls.scratch(spark)
        with store.transaction() as tx:
            for table in tables:
                tx.adopt(table, table_path(data_dir, table))
        return store

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self._latest_commit())

    def read(self, table: Table | str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or is discarded if it raises."""
        commit = self._latest_commit()
        original_json = json.dumps(commit)
        yield Transaction(self.spark, commit, self.root)
        if json.dumps(commit) == original_json:
            return
        commit["version"] += 1
        try:
            path = f"{self.root}/_commits/{commit['version']:012d}.json"
            files.create_file_atomically(self.spark, path, json.dumps(commit).encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during the transaction"
            ) from error

    def retrying(self, operation: Callable[[Transaction], Any]) -> Any:
        """Run ``operation`` in a transaction, retrying against the latest state after a commit conflict."""
        for attempt in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError), self.transaction() as tx:
                return operation(tx)
            time.sleep(random.uniform(0, 0.1 * attempt))
        with self.transaction() as tx:
            return operation(tx)

    def compact(self, name: str) -> None:
        """Rewrite a table into well-sized files after many small appends."""
        with self.transaction() as tx:
            tx.replace(tx.declaration(name), tx.read(name).hint("rebalance"))

    def _latest_commit(self) -> dict[str, Any]:
        path = files.find_last_glob_match(self.spark, f"{self.root}/_commits/*.json")
        return (
            json.loads(files.read_text(self.spark, path))
            if path
            else {"version": 0, "tables": {}, "progress": {}}
        )


def _key_range_predicate(keys_df: DataFrame) -> Column:
    """Build a range predicate covering all keys. IDs increase over time, so it prunes most older row groups."""
    name, data_type = keys_df.dtypes[0]
    if data_type != "bigint":
        return lit(True)
    min_key, max_key = keys_df.agg(F.min(name), F.max(name)).first()
    return col(name).between(min_key, max_key) | isnull(name)


def _with_row_positions(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def _require_same_types(
    name: str, expected: Mapping[str, str], actual: Mapping[str, str]
) -> None:
    if expected != actual:
        missing = sorted(expected.items() - actual.items())
        extra = sorted(actual.items() - expected.items())
        raise SchemaMismatchError(f"{name} needs {missing} but got {extra}")
