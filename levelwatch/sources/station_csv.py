"""Station CSV exports: discovery, header contract, line parsing and the typed readings table.

An export directory is described by two tables: one row per file with its header
line (``file_name``, ``header_line``) and one row per data line (``file_name``,
``line_no``, ``line_text``). Files are matched to columns *by header name*, never by
position, since column order differs from file to file. Every step is a Spark
expression: lines are split with ``from_csv`` and each field is picked by the
position its name has in that file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelwatch.functions.parse import parse_flag, parse_number, parse_utc_time, strip_ws
from levelwatch.schema import (
    ALL_FLAGS, COLUMN_ALIASES, MEASUREMENTS, OPTIONAL_FLAG, READINGS_COLUMNS, REQUIRED_COLUMNS,
)
from levelwatch.operators.scans import running_max_before
from levelwatch.session import BROADCAST_MAX_ROWS, is_small, spread

PARSED_COLUMNS = REQUIRED_COLUMNS + [OPTIONAL_FLAG]


def join_dimension_side(dim: DataFrame) -> DataFrame:
    """``dim`` marked for broadcast when its size is proven small."""
    return F.broadcast(dim) if is_small(dim) else dim


class StationCsvError(ValueError):
    """Raised when the export holds no station CSV or a header lacks required columns."""


def is_station_csv(file_name: Column) -> Column:
    """A station CSV's name ends in '.csv' exactly (case-sensitive)."""
    return file_name.endswith(".csv")


def station_id_from_file(file_name: Column) -> Column:
    """The file name minus its last extension (the last dot and what follows)."""
    return F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)


def header_names(header_line: Column) -> Column:
    """Header names: split on commas, stripped of surrounding white space, aliases renamed."""
    def rename(x: Column) -> Column:
        out = x
        for alias, name in COLUMN_ALIASES.items():
            out = F.when(x == F.lit(alias), F.lit(name)).otherwise(out)
        return out

    return F.transform(F.transform(F.split(header_line, ","), strip_ws), rename)


def station_file_listing(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file: whether it is a station CSV, its station id and its number of data lines."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    csv = is_station_csv(F.col("file_name"))
    return (
        files.select("file_name")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            csv.alias("is_station_csv"),
            F.when(csv, station_id_from_file(F.col("file_name"))).alias("station_id"),
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        )
    )


def header_contract(files: DataFrame) -> DataFrame:
    """Per station CSV: required columns missing (in required order), frozen_high, extra columns."""
    return _contract(files).drop("_width")


def _contract(files: DataFrame) -> DataFrame:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in PARSED_COLUMNS])
    names = header_names(F.col("header_line"))
    return (
        files.where(is_station_csv(F.col("file_name")))
        .select("file_name", names.alias("names"))
        .select(
            "file_name",
            F.size("names").alias("_width"),
            F.filter(required, lambda r: ~F.array_contains(F.col("names"), r)).alias("missing_columns"),
            F.array_contains(F.col("names"), F.lit(OPTIONAL_FLAG)).alias("has_frozen_high"),
            F.filter(F.col("names"), lambda n: ~F.array_contains(known, n)).alias("extra_columns"),
        )
        .withColumn("valid", F.size("missing_columns") == 0)
    )


@dataclass
class HeaderSummary:
    """What one pass over the file table learns: station CSV count and widest header."""

    station_csvs: int
    widest: int


def check_headers(files: DataFrame) -> HeaderSummary:
    """Fail if no station CSV exists, or if any header lacks required columns.

    The error names each invalid file and its missing columns.
    One aggregation gives the counts and the widest header; invalid files are fetched
    only when there are some.
    """
    contract = _contract(files)
    stats = contract.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("bad"),
                         F.max("_width").alias("w")).first()
    if stats.n == 0:
        raise StationCsvError("no station CSV (*.csv) found in the export")
    if stats.bad:
        bad = contract.where(~F.col("valid")).select("file_name", "missing_columns").orderBy("file_name").collect()
        detail = "; ".join(f"{r.file_name}: missing {', '.join(r.missing_columns)}" for r in bad)
        raise StationCsvError(f"station CSV files lack required columns: {detail}")
    return HeaderSummary(stats.n, stats.w)


def _header_positions(files: DataFrame) -> DataFrame:
    """Per station CSV, the 1-based field position of each parsed column (0 when absent)."""
    names = header_names(F.col("header_line"))
    return (
        files.where(is_station_csv(F.col("file_name")))
        .select("file_name", names.alias("names"))
        .select(
            "file_name",
            *[F.array_position(F.col("names"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in PARSED_COLUMNS],
        )
    )


def line_fields(files: DataFrame, lines: DataFrame, summary: HeaderSummary | None = None) -> DataFrame:
    """Station CSV lines with each parsed column's raw text, located through the file's header.

    Columns: file_name, line_no, station_id, has_frozen_high, and ``<column>_text`` for the
    11 required columns and frozen_high; text is as written minus surrounding quotes, '' when empty.
    """
    if summary is None:
        width = files.select(F.max(F.size(F.split("header_line", ",")))).first()[0] or 1
        positions = join_dimension_side(_header_positions(files))
    else:
        width = summary.widest or 1
        positions = _header_positions(files)
        positions = F.broadcast(positions) if summary.station_csvs <= BROADCAST_MAX_ROWS else positions
    csv_schema = ", ".join(f"c{i} string" for i in range(width))
    joined = spread(lines.select("file_name", "line_no", "line_text")).join(positions, "file_name")
    # The parse runs inside a generator (inline of a one-element array): filters on the
    # parsed fields cannot be pushed below it, so each line is parsed once, not once per
    # field reference.
    parsed = (
        joined.select(
            *[c for c in joined.columns if c != "line_text"],
            F.inline(F.array(F.from_csv(F.col("line_text"), csv_schema, {"mode": "PERMISSIVE"}))),
        )
        .withColumn("_fields", F.array(*[F.col(f"c{i}") for i in range(width)]))
    )
    texts = [
        F.when(F.col(f"_pos_{c}") > 0, F.coalesce(F.try_element_at("_fields", F.col(f"_pos_{c}")), F.lit("")))
        .alias(f"{c}_text")
        for c in PARSED_COLUMNS
    ]
    # The texts come out of a generator too: each is read several times by the parsers of its type.
    return parsed.select(
        "file_name",
        "line_no",
        station_id_from_file(F.col("file_name")).alias("station_id"),
        (F.col(f"_pos_{OPTIONAL_FLAG}") > 0).alias("has_frozen_high"),
        F.inline(F.array(F.struct(*texts))),
    )


def typed_lines(fields: DataFrame) -> DataFrame:
    """Typed values of every station CSV line, bad times included (time NULL)."""
    return fields.select(
        "file_name",
        "line_no",
        "station_id",
        parse_utc_time(F.col("time_text")).alias("time"),
        *[parse_number(F.col(f"{m}_text")).alias(m) for m in MEASUREMENTS],
        *[parse_flag(F.col(f"{f}_text")).alias(f) for f in ALL_FLAGS],
    )


def ingest_station_tables(files: DataFrame, lines: DataFrame, validate: bool = True) -> DataFrame:
    """The combined readings table: one typed row per station CSV line whose time parses.

    Repeated lines stay repeated; extra columns are dropped; frozen_high is 0 where a file lacks it.
    """
    summary = check_headers(files) if validate else None
    return typed_lines(line_fields(files, lines, summary)).where(F.col("time").isNotNull()).select(*READINGS_COLUMNS)


def dropped_time_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantine: station CSV lines whose time field does not parse, with the text as written."""
    fields = line_fields(files, lines)
    return fields.where(parse_utc_time(F.col("time_text")).isNull()).select(
        "file_name", "line_no", F.col("time_text").alias("time_text")
    )


def normalize_flag_values(files: DataFrame, lines: DataFrame) -> DataFrame:
    """How each distinct raw flag text maps to 0 or 1, with its count, over all flag fields."""
    fields = line_fields(files, lines)
    stacked = fields.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("flag"), F.col(f"{f}_text").alias("raw_text")) for f in ALL_FLAGS
        ])).alias("s")
    ).select("s.*").where(F.col("raw_text").isNotNull())
    return (
        stacked.groupBy("flag", "raw_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("flag", "raw_text", parse_flag(F.col("raw_text")).alias("value"), "occurrences")
    )


def measurement_parse_failures(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per station and measurement, fields that are blank or fail numeric parsing (kept lines only)."""
    fields = line_fields(files, lines).where(parse_utc_time(F.col("time_text")).isNotNull())
    stacked = fields.select(
        "station_id",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measurement"), F.col(f"{m}_text").alias("text")) for m in MEASUREMENTS
        ])).alias("s"),
    ).select("station_id", "s.*")
    blank = strip_ws(F.col("text")) == F.lit("")
    bad = ~blank & parse_number(F.col("text")).isNull()
    return (
        stacked.groupBy("station_id", "measurement")
        .agg(F.count_if(blank).alias("blank_fields"), F.count_if(bad).alias("bad_fields"))
        .where((F.col("blank_fields") + F.col("bad_fields")) > 0)
    )


def out_of_order_lines(files: DataFrame, lines: DataFrame, chunk_lines: int = 65_536) -> DataFrame:
    """Late lines: time strictly earlier than the latest time of earlier lines in the same file.

    A single file may hold a large share of all lines, so the running maximum is not one
    window per file: lines are cut into chunks of ``chunk_lines`` line numbers, each chunk
    computes its own running maximum, and the maxima of earlier chunks come from a small
    per-chunk summary.
    """
    typed = typed_lines(line_fields(files, lines)).where(F.col("time").isNotNull())
    prior = running_max_before(typed, "file_name", "line_no", "time", chunk_lines)
    return prior.where(F.col("time") < F.col("_prior")).select(
        "file_name",
        "line_no",
        "time",
        ((F.unix_micros("_prior") - F.unix_micros("time")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
