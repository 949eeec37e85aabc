"""Classes for defining table schemas: types, constraints, defaults, primary and foreign keys.

Parquet does not enforce these definitions. They are applied by the readers and integrity operators.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import DataType, StructField, StructType


class Default(Enum):
    """A column default that is resolved at load time."""

    LOAD_TIME = "load time"


class ReferentialAction(Enum):
    """The action to take when a referenced parent row is deleted or its key is updated."""

    RESTRICT = "restrict"
    CASCADE = "cascade"


@dataclass(frozen=True)
class Field:
    """A column definition. Lengths are in code points, and range bounds are inclusive.

    A ``stamped`` column is set to the update time whenever its row changes. A ``time_of_day``
    column holds seconds since midnight, which may be formatted as ``HH:mm:ss`` in text files.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    default: object = None
    stamped: bool = False
    time_of_day: bool = False
    comment: str | None = None

    @property
    def struct_field(self) -> StructField:
        metadata = {"comment": self.comment} if self.comment else None
        return StructField(self.name, self.type, metadata=metadata)


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values reference the primary key of ``parent``."""

    column: str
    parent: str
    on_delete: ReferentialAction = ReferentialAction.RESTRICT
    on_update: ReferentialAction = ReferentialAction.RESTRICT


@dataclass(frozen=True)
class Table:
    """A table definition. Without a primary ``key``, duplicate rows are allowed and preserved."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([field.struct_field for field in self.fields])
