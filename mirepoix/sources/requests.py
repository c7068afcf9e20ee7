"""Parse JSON Lines logs of lookups and uploads. Batch and streaming jobs share these stateless, per-line parsers.

A parsed log has the typed request fields, the raw ``line``, and a ``problem`` column with the JSON error, if any. A
line that is not an object with an integer ``query_id`` is malformed; it has no ID, so its log position (``place``)
identifies it instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    forall,
    is_variant_null,
    when,
)

from mirepoix.functions import strict_json as json
from mirepoix.sources.deliveries import list_files
from mirepoix.sources.lines import read_lines

_RECIPE_TYPE = (
    "struct<name: string, ingredients: array<struct<name: string, quantity: string>>>"
)
LOOKUP_SCHEMA = (
    "query_id bigint, requested_at timestamp_ntz, ingredient string, result_limit int"
)
UPLOAD_SCHEMA = f"query_id bigint, uploaded_at timestamp_ntz, recipe {_RECIPE_TYPE}"


def _request_field(path: str) -> Column:
    return json.field(col("request"), path)


def _is_null_or_type(type_check: Callable[[Column], Column], value: Column) -> Column:
    """Check a value's type, allowing missing and null values. Required fields are validated downstream."""
    return value.isNull() | is_variant_null(value) | type_check(value)


def _parse_integer(value: Column) -> Column:
    text = value.try_cast("string")
    return when(
        json.is_number(value) & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")
    )


def _parse_limit(value: Column) -> Column:
    """Parse an integer or numeric string. Clients that build a lookup from a URL send the limit as a string."""
    text = value.try_cast("string")
    return coalesce(
        _parse_integer(value), when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    ).try_cast("int")


def _parse_requests(
    lines_df: DataFrame,
    columns: Mapping[str, Column],
    type_checks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    is_malformed = col("query_id").isNull()
    error = when(is_malformed, "Not a JSON object with an integer query_id")
    for path, type_check in type_checks.items():
        error = error.when(
            ~_is_null_or_type(type_check, _request_field(path)), f"Wrong type: {path}"
        )
    parsed_df = json.with_documents(lines_df, "line", "request").withColumn(
        "query_id", _parse_integer(_request_field("query_id"))
    )
    location = when(
        is_malformed, concat_ws(":", "file_name", "position.part", "position.row")
    )
    return parsed_df.withColumns({**columns, "problem": error, "place": location}).drop(
        "request", "file_name", "position"
    )


def parse_lookups(lines_df: DataFrame) -> DataFrame:
    """Parse lookups from a DataFrame with ``file_name``, ``position`` and ``line`` columns."""
    columns = {
        "requested_at": _request_field("requested_at").try_cast("timestamp_ntz"),
        "ingredient": _request_field("ingredient").try_cast("string"),
        "result_limit": _parse_limit(_request_field("result_limit")),
    }
    string_checks = dict.fromkeys(("requested_at", "ingredient"), json.is_string)
    return _parse_requests(
        lines_df,
        columns,
        {
            **string_checks,
            "result_limit": lambda value: _parse_limit(value).isNotNull(),
        },
    )


def parse_uploads(lines_df: DataFrame) -> DataFrame:
    """Parse uploads from a DataFrame with ``file_name``, ``position`` and ``line`` columns."""

    def is_ingredient(item: Column) -> Column:
        name_ok, quantity_ok = (
            _is_null_or_type(json.is_string, json.field(item, field))
            for field in ("name", "quantity")
        )
        return json.is_object(item) & name_ok & quantity_ok

    def is_ingredient_list(items: Column) -> Column:
        return forall(
            json.elements(items), lambda item: _is_null_or_type(is_ingredient, item)
        ).eqNullSafe(True)

    columns = {
        "uploaded_at": _request_field("uploaded_at").try_cast("timestamp_ntz"),
        "recipe": _request_field("recipe").try_cast(_RECIPE_TYPE),
    }
    type_checks = {
        "uploaded_at": json.is_string,
        "recipe": json.is_object,
        "recipe.name": json.is_string,
    }
    return _parse_requests(
        lines_df, columns, {**type_checks, "recipe.ingredients": is_ingredient_list}
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    return parse_lookups(read_lines(list_files(spark, path)))


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    return parse_uploads(read_lines(list_files(spark, path)))
