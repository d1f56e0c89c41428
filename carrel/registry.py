"""Report registry: run reports by name, parsing string parameters from a command line or form."""

import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping
from types import NoneType, UnionType
from typing import Any, TypeVar, Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from carrel.periods import Period
from carrel.sources.tables import Tables

_Report = TypeVar("_Report", bound=Callable[..., DataFrame])

REPORTS: dict[str, Callable[..., DataFrame]] = {}


def report(function: _Report) -> _Report:
    """Register a report under its function name."""
    REPORTS[function.__name__] = function
    return function


def run_report(name: str, tables: Tables, /, **parameters: Any) -> DataFrame:
    """Build a report. An unknown name or a missing, unknown or malformed parameter raises ``ValueError``.

    Strings are parsed according to the parameter's type hint: ``2024`` or ``START..END`` for a period, ``3,5,8``
    for a list of codes, ``none`` for ``None``, and JSON for lists of strings, mappings and filters.
    """
    if name not in REPORTS:
        raise ValueError(f"there is no report {name!r}")
    function = REPORTS[name]
    try:
        inspect.signature(function).bind(tables, **parameters)
    except TypeError as error:
        raise ValueError(f"{name}: {error}") from None
    return function(tables, **_convert_params(parameters, get_type_hints(function)))


def _convert_params(
    params: Mapping[str, Any], type_hints: Mapping[str, Any]
) -> dict[str, Any]:
    converted = {}
    for name, value in params.items():
        if name not in type_hints:
            raise ValueError(f"there is no parameter {name!r}")
        try:
            converted[name] = _convert_value(value, type_hints[name])
        except ValueError as error:
            raise ValueError(f"parameter {name}: {error}") from None
    return converted


def _convert_value(value: Any, type_hint: Any) -> Any:
    allowed_types = (
        get_args(type_hint)
        if get_origin(type_hint) in (Union, UnionType)
        else (type_hint,)
    )
    if value is None or (isinstance(value, str) and str in allowed_types):
        return value
    if value == "none" and NoneType in allowed_types:
        return None
    target_type = next(
        candidate for candidate in allowed_types if candidate is not NoneType
    )
    if isinstance(value, str):
        value = _parse_string(value, target_type)
    if dataclasses.is_dataclass(target_type) and not isinstance(value, target_type):
        return target_type(
            **_convert_params(_as_mapping(value), get_type_hints(target_type))
        )
    if get_origin(target_type) is Mapping:
        return {
            key: _convert_value(entry, get_args(target_type)[1])
            for key, entry in _as_mapping(value).items()
        }
    if isinstance(value, list) and get_args(target_type):
        return [_convert_value(entry, get_args(target_type)[0]) for entry in value]
    return value


def _as_mapping(value: Any) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise ValueError(f"expected names with values, got {value!r}")
    return value


def _parse_string(text: str, target_type: Any) -> Any:
    if target_type is Period:
        return Period.parse(text)
    if target_type in (int, float):
        return target_type(text)
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text.lower() == "true"
    if (
        dataclasses.is_dataclass(target_type)
        or get_origin(target_type) is Mapping
        or text.startswith("[")
    ):
        return json.loads(text)
    return text.split(",") if text else []
