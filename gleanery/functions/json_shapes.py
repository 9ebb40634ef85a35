"""Validate JSON values against a declared shape (a lightweight schema).

A shape mirrors the value it describes: a dict for an object, a one-element list for an array, and
a `Scalar` for a leaf. Null is only valid under `Nullable`; missing and undeclared keys are always
allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scalar:
    """A leaf type: a description for error messages and a SQL predicate on its variant type."""

    description: str
    type_test: str


@dataclass(frozen=True)
class Nullable:
    """A shape that also accepts a JSON null."""

    shape: Shape


Shape = Union[Scalar, Nullable, dict, list]

TEXT = Scalar("a string", "= 'STRING'")
# Integers beyond 64 bits are parsed as decimals of at least 19 digits.
TEXT_OR_INTEGER = Scalar(
    "a string or an integer", "RLIKE '^(STRING|BIGINT|DECIMAL[(](19|[23][0-9]),0[)])$'"
)


def validate_shape(column: str, shape: Shape) -> Column:
    """Return a variant column's validation errors as one message, or '' if it matches the shape."""
    return F.expr(
        f"trim(TRAILING '; ' FROM {_shape_errors_sql(column, '$', column, shape)})"
    )


def _shape_errors_sql(root: str, path: str, label: str, shape: Shape) -> str:
    """Build SQL that lists the validation errors at `path` in `root`, each followed by '; '."""
    value = f"try_variant_get({root}, '{path}')"
    should_validate = f"{value} IS NOT NULL"
    if isinstance(shape, Nullable):
        should_validate += f" AND NOT is_variant_null({value})"
        shape = shape.shape

    def type_error_sql(expected: str) -> str:
        return f"if({should_validate}, '{label} is not {expected}; ', '')"

    if isinstance(shape, dict):
        field_errors = ", ".join(
            _shape_errors_sql(root, f"{path}.{key}", f"{label}.{key}", field_shape)
            for key, field_shape in shape.items()
        )
        is_object = f"try_variant_get({root}, '{path}', 'struct<_: int>') IS NOT NULL"
        return f"if({is_object}, concat({field_errors}), {type_error_sql('an object')})"
    if isinstance(shape, list):
        element = f"{root}_element"
        validator = (
            f"{element} -> {_shape_errors_sql(element, '$', f'{label}[]', shape[0])}"
        )
        errors = f"transform(try_variant_get({root}, '{path}', 'array<variant>'), {validator})"
        return f"coalesce(array_join(array_distinct({errors}), ''), {type_error_sql('an array')})"
    return f"if(schema_of_variant({value}) {shape.type_test}, '', {type_error_sql(shape.description)})"
