"""Keyed table specification: schema, partitioning and primary key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

TEXT_FORMATS = ("uuid", "time")
NESTED_TYPES = (ArrayType, MapType, StructType)

# Partition fields with this prefix only distribute data and never identify a row.
SHARD_PREFIX = "shard"


@dataclass(frozen=True)
class TableSpec:
    """Table metadata used by the jobs.

    Attributes:
        name: Table name used in dead letters.
        schema: Columns in table order. ``nullable=False`` marks a column as required.
        partition_by: Partition fields. Names not in the schema refer to derived fields.
        key: Primary key columns. Defaults to the required columns plus the partition fields,
            excluding shard fields and fields prefixed with the last required column's name.
        formats: Maps string columns to their format: ``uuid`` or ``time`` (time of day).
        upper_case_members: Whether row images use uppercase field names rather than the exact
            names in the schema.
    """

    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    formats: Mapping[str, str] = field(default_factory=dict)
    upper_case_members: bool = True

    def __post_init__(self) -> None:
        key = set(self.key or self._derived_key())
        if not key:
            raise ValueError(
                f"table {self.name} has no key: require a column or name the key"
            )
        if invalid_keys := key - set(self.comparable):
            raise ValueError(
                f"key of table {self.name} is no plain column: {sorted(invalid_keys)}"
            )
        for column, text_format in self.formats.items():
            is_string = (
                column in self.columns and self.schema[column].dataType == StringType()
            )
            if not is_string or text_format not in TEXT_FORMATS:
                raise ValueError(
                    f"column {column} of {self.name} cannot hold {text_format!r}"
                )
        object.__setattr__(
            self, "key", tuple(name for name in self.columns if name in key)
        )
        object.__setattr__(self, "partition_by", tuple(self.partition_by))

    def _derived_key(self) -> list[str]:
        required = [column.name for column in self.schema if not column.nullable]
        if not required:
            return []
        skip_prefixes = (SHARD_PREFIX, required[-1])
        return required + [
            name for name in self.partition_by if not name.startswith(skip_prefixes)
        ]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def members(self) -> dict[str, str]:
        """Mapping from column names to row image field names."""
        return {name: self.member(name) for name in self.columns}

    def member(self, name: str) -> str:
        """Return the row image field name for a column or nested field."""
        return name.upper() if self.upper_case_members else name

    @property
    def comparable(self) -> list[str]:
        """Columns that can be compared in a lookup: all except arrays, maps and structs."""
        return [c.name for c in self.schema if not isinstance(c.dataType, NESTED_TYPES)]

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in self.partition_by if name in self.columns]

    @property
    def row_type(self) -> StructType:
        """The schema with every column nullable, matching row images and Parquet files."""
        return StructType([StructField(c.name, c.dataType) for c in self.schema])

    def only_comparable(self) -> TableSpec:
        """Return a copy of this spec without array, map and struct columns."""
        return replace(
            self, schema=StructType([self.schema[name] for name in self.comparable])
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "name": self.name,
            "schema": self.schema.jsonValue(),
            "partition_by": list(self.partition_by),
            "key": list(self.key),
            "formats": dict(self.formats),
            "upper_case_members": self.upper_case_members,
        }

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> TableSpec:
        return cls(**{**document, "schema": StructType.fromJson(document["schema"])})
