"""Read semicolon-delimited flight event files, and write and read comma-delimited capacity exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    lit,
    posexplode,
    split,
    when,
)
from pyspark.sql.types import StructType

from mirepoix.functions.text import empty_if_null
from mirepoix.sources.lines import read_lines_after_header

# The fields of an event line, in order.
EVENT_FIELDS = (
    "address",
    "altitude",
    "callsign",
    "event_date",
    "destination_iata",
    "destination_icao",
    "equipment",
    "event",
    "flight",
    "flight_id",
    "latitude",
    "longitude",
    "operator",
    "origin_iata",
    "origin_icao",
    "registration",
    "event_time",
)
_NUMBER_TYPES = {"altitude": "int", "latitude": "double", "longitude": "double"}
# A cast alone would also accept surrounding whitespace, 'NaN' and '1d'.
_NUMBER_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def read_event_lines(listing: DataFrame) -> DataFrame:
    """Read ``file_name`` and ``line`` from listed files, skipping each first line as the header even if it is empty."""
    return read_lines_after_header(listing).drop("position")


def split_event_lines(deliveries: DataFrame) -> DataFrame:
    """Explode the ``content`` of archived files into one row per ``line``, skipping the header."""
    keep_cols = [name for name in deliveries.columns if name != "content"]
    lines = deliveries.select(
        *keep_cols, posexplode(split("content", r"\r?\n|\r\z")).alias("line_no", "line")
    )
    return lines.filter(col("line_no") > 0).drop("line_no")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty ``line`` into typed event fields and a rejection ``reason``, which is null if valid.

    The reason is 'field_count' or the name of an invalid numeric field. Empty numeric fields become null; empty
    text fields stay ''.
    """
    schema = ", ".join(f"{name} string" for name in (*EVENT_FIELDS, "malformed"))
    options = {
        "sep": ";",
        "escape": '"',
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "malformed",
    }
    fields = col("fields")
    reason = when(fields["malformed"].isNotNull(), "field_count")
    values = {name: empty_if_null(fields[name]) for name in EVENT_FIELDS}
    for name, data_type in _NUMBER_TYPES.items():
        raw_value = values[name]
        values[name] = when(
            raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value.try_cast(data_type)
        )
        reason = reason.when((raw_value != "") & values[name].isNull(), name)
    return (
        lines.filter(col("line") != "")
        # Exploding a one-element array blocks predicate pushdown, which would reparse the line for each filtered field.
        .withColumn("fields", explode(array(from_csv("line", lit(schema), options))))
        .withColumns({**values, "reason": reason})
        .drop("fields")
    )


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid typed events from parsed lines, without deduplicating."""
    return parsed.filter(col("reason").isNull()).drop("line", "reason")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source columns and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop(*EVENT_FIELDS)


def write_csv(df: DataFrame, folder: str) -> str:
    """Write RFC 4180 files with a header to a new folder and return its path. Values are not trimmed."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return folder


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, filling null strings with ''."""
    return spark.read.csv(
        folder, schema=schema, header=True, escape='"', multiLine=True, lineSep="\n"
    ).fillna("")
