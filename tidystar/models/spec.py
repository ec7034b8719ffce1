"""Declarative table schemas used by the readers, the store, validation checks and deletes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from tidystar.functions.text import quoted


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type name, and ``width`` is the maximum length in characters."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to the parent column of the same name. Restricts deletes unless ``cascade`` is set."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table's columns and key constraints."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @classmethod
    def of(cls, name: str, dtypes: Iterable[tuple[str, str]]) -> Table:
        """Build a table without constraints from ``(name, type)`` pairs such as ``DataFrame.dtypes``."""
        return cls(name, tuple(Field(*pair) for pair in dtypes))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """The source data columns, excluding ingestion metadata."""
        return [field.name for field in self.fields if field not in INGESTION_FIELDS]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    def is_key(self, columns: Iterable[str]) -> bool:
        """Return whether the columns match the primary key or a unique constraint."""
        return set(columns) in [
            set(self.primary_key),
            *({name} for name in self.unique),
        ]

    def field(self, name: str) -> Field:
        """Return the named field, for use in a validation rule or another table."""
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for use in another table."""
        return tuple(self.field(name) for name in names)


@dataclass(frozen=True)
class Model:
    """Tables related by foreign keys, with parents listed before their children.

    Spark stores integers as ``bigint``; ``integer_type`` is the type they must fit in the target database.
    """

    name: str
    tables: tuple[Table, ...]
    integer_type: str = "int"

    def children_of(self, parent: Table) -> list[tuple[Table, ForeignKey]]:
        """Return the (table, foreign key) pairs that reference ``parent``."""
        return [
            (table, key)
            for table in self.tables
            for key in table.foreign_keys
            if key.parent == parent.name
        ]

    def levels(self) -> list[list[Table]]:
        """Group the tables by dependency level, so that each level only references earlier ones."""
        depth: dict[str, int] = {}
        for table in self.tables:
            depth[table.name] = max(
                (depth[key.parent] + 1 for key in table.foreign_keys), default=0
            )
        return [
            [t for t in self.tables if depth[t.name] == level]
            for level in sorted(set(depth.values()))
        ]


# Every feed starts with ingestion metadata: the row's position in file order and its delivery date.
INGESTION_FIELDS = (
    Field("row_id", "bigint", required=True),
    Field("batch_date", "date", required=True),
)
INGESTION_ORDER = ("batch_date", "row_id")


def id_field(name: str) -> Field:
    """Return a non-nullable ``bigint`` key field."""
    return Field(name, "bigint", required=True)


def build_quarantine_table(feed: Table) -> Table:
    """Define a feed's quarantine table, which holds complete rejected rows and their rejection reasons."""
    return Table(f"{feed.name}_quarantine", (*feed.fields, Field("reasons")))
