"""Build jobs from JSON settings.

A job's settings map to the attributes of its class and are documented in the class docstring.
Unknown settings, missing settings and values of the wrong type are rejected before anything runs.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeward.sinks.catalog import CatalogTable
from lakeward.sinks.tables import FOLD_SHARE, ParquetTable
from lakeward.spec import TableSpec


class SettingsError(ValueError):
    """An invalid setting. The message includes the path to it."""


@dataclass(frozen=True)
class _ParquetTableSettings:
    path: str
    write_tasks: int | None = None
    fold_share: float = FOLD_SHARE


@dataclass(frozen=True)
class _CatalogTableSettings:
    name: str
    spec: TableSpec | None = None
    write_tasks: int | None = None


_TABLE_SETTINGS = {
    ParquetTable: _ParquetTableSettings,
    CatalogTable: _CatalogTableSettings,
}


def build(
    spark: SparkSession, target_type: Any, value: Any, path: str = "settings"
) -> Any:
    """Build an instance of ``target_type`` from parsed JSON.

    Wherever a string is expected, ``{"env": "NAME"}`` resolves to that environment variable, which
    keeps passphrases out of config files.
    """
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        if value is None and NoneType in type_args:
            return None
        candidates = [candidate for candidate in type_args if candidate is not NoneType]
        return build(spark, _best_matching_class(candidates, value), value, path)
    if origin is Sequence:
        items = enumerate(_require_type(value, list, path))
        return [
            build(spark, type_args[0], item, f"{path}[{index}]")
            for index, item in items
        ]
    if origin is Mapping:
        items = _require_type(value, dict, path).items()
        return {
            type_args[0](k): build(spark, type_args[1], v, f"{path}.{k}")
            for k, v in items
        }
    try:
        return _build_value(spark, target_type, value, path)
    except SettingsError:
        raise
    except (ValueError, AnalysisException) as error:
        raise SettingsError(f"{path}: {error}") from error


def _build_value(spark: SparkSession, target_type: type, value: Any, path: str) -> Any:
    if target_type in _TABLE_SETTINGS:
        return target_type(
            spark, **_build_attributes(spark, _TABLE_SETTINGS[target_type], value, path)
        )
    if dataclasses.is_dataclass(target_type):
        return target_type(**_build_attributes(spark, target_type, value, path))
    if target_type is StructType:
        return StructType.fromDDL(_require_type(value, str, path))
    if target_type is datetime:
        return datetime.fromisoformat(_require_type(value, str, path))
    if target_type is str and isinstance(value, dict) and list(value) == ["env"]:
        if value["env"] not in os.environ:
            raise ValueError(f"the environment variable {value['env']} is not set")
        return os.environ[value["env"]]
    return _require_type(
        float(value) if target_type is float and type(value) is int else value,
        target_type,
        path,
    )


def _build_attributes(
    spark: SparkSession, target_type: type, value: Any, path: str
) -> dict[str, Any]:
    settings = _require_type(value, dict, path)
    hints = get_type_hints(target_type)
    fields = dataclasses.fields(target_type)
    if unknown := sorted(set(settings) - {field.name for field in fields}):
        raise SettingsError(f"{path}: unknown setting {', '.join(unknown)}")
    required = (
        f.name for f in fields if f.default is f.default_factory is dataclasses.MISSING
    )
    if missing := [name for name in required if name not in settings]:
        raise SettingsError(f"{path}: missing setting {', '.join(missing)}")
    return {
        name: build(spark, hints[name], item, f"{path}.{name}")
        for name, item in settings.items()
    }


def _best_matching_class(candidates: list[Any], value: Any) -> Any:
    """Return the candidate class whose fields match the most keys in ``value``."""
    if len(candidates) == 1 or not isinstance(value, dict):
        return candidates[0]

    def count_matching_fields(cls: type) -> int:
        return sum(
            f.name in value for f in dataclasses.fields(_TABLE_SETTINGS.get(cls, cls))
        )

    return max(candidates, key=count_matching_fields)


def _require_type(value: Any, expected_type: type, path: str) -> Any:
    if type(value) is not expected_type:
        raise SettingsError(
            f"{path}: expected {expected_type.__name__}, found {type(value).__name__}"
        )
    return value
