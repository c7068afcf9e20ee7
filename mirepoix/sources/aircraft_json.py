"""Read and restore the aircraft catalogue, which is delivered as JSON Lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from mirepoix.functions import strict_json as json
from mirepoix.sources.deliveries import list_files
from mirepoix.sources.lines import read_lines

_TEXT_FIELDS = ("code_icao", "code_iata", "full_name", "category")
_NUMBER_FIELDS = ("average_speed_mph", "volume", "payload")


def parse_aircraft_lines(lines: DataFrame) -> DataFrame:
    """Parse rows of ``line_no`` and ``json_text`` into aircraft types, deduplicated by ICAO code.

    Malformed lines and lines with a missing, null or mistyped field are skipped. The last valid line per code is kept.
    """
    record = col("record")
    checks = [json.is_string(json.field(record, name)) for name in _TEXT_FIELDS]
    checks += [json.is_number(json.field(record, name)) for name in _NUMBER_FIELDS]
    aircraft = struct(
        *[
            json.field(record, name).try_cast("string").alias(name)
            for name in _TEXT_FIELDS
        ],
        *[
            json.field(record, name).try_cast("double").alias(name)
            for name in _NUMBER_FIELDS
        ],
    )
    return (
        json.with_documents(lines, "json_text", "record")
        .filter(reduce(and_, checks))
        .select("line_no", aircraft.alias("aircraft"))
        .groupBy("aircraft.code_icao")
        .agg(max_by("aircraft", "line_no").alias("aircraft"))
        .select("aircraft.*")
    )


def read_aircraft(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue from a file, or from a folder of files ordered by name."""
    lines = read_lines(list_files(spark, path))
    return parse_aircraft_lines(
        lines.select(struct("file_name", "position"), "line").toDF(
            "line_no", "json_text"
        )
    )


def restore_aircraft_lines(lines: DataFrame, folder: str) -> str:
    """Write archived rows of ``line_no`` and ``json_text`` to a new folder as JSON Lines and return its path."""
    lines.orderBy("line_no").select("json_text").write.text(folder)
    return folder
