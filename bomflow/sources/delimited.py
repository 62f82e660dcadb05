"""Raw ``;``-separated extract files.

Each file carries its own header line naming the 24 extract columns in any
order, so files cannot share one reader schema.  The files are therefore read
as lines ``(file_name, line_no, line)`` and parsed with built-in expressions:

* a leading byte-order mark and a trailing carriage return are removed;
* empty lines and repeats of the file's header are skipped;
* fields split on the separator outside double quotes, a quoted field loses its
  quotes and a doubled quote inside it becomes one quote;
* a line whose field count differs from its header's is quarantined.

An empty field gives '' except in the path column, where it gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.schemas import EXTRACT_COLUMNS, PATH

_BOM = "﻿"


def _field_pattern(sep: str) -> str:
    s = "\\" + sep if not sep.isalnum() else sep
    # A field starts at the line start or after a separator and ends before a separator or the end.
    # It is either quoted (doubled quotes inside; an unterminated quote runs to the end) or plain.
    # The repeats are possessive: they never backtrack, so a long field takes no stack.
    return f'(?<=^|{s})("(?:[^"]++|"")*+(?:"|$)|[^{s}]*+)(?={s}|$)'


def split_fields(line: Column, sep: str = ";") -> Column:
    """Array of the raw fields of a delimited line, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(_field_pattern(sep)), 1)


def unquote(field: Column) -> Column:
    """Value of one raw field: outer quotes removed and doubled quotes halved."""
    inner = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "\\A" + _BOM, ""), "\r\\z", "")


def _classified(lines: DataFrame, sep: str, headers: DataFrame | None = None) -> DataFrame:
    """Each line with its cleaned text, raw fields, its file's header fields and a kind.

    kind is 'header' (line 1), 'skipped' (empty or a repeated header), 'row' or 'bad'.
    ``headers`` holds each file's (file_name, header) where the lines have no numbers.
    The header of each file is joined on file_name: one row per file, so the join
    never multiplies lines and AQE may broadcast it when the file count is small.
    """
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("clean"))
    if headers is None:
        headers = cleaned.filter(F.col("line_no") == 1).select("file_name", F.col("clean").alias("header"))
    headers = headers.withColumn("header_fields", F.transform(split_fields(F.col("header"), sep), unquote))
    joined = cleaned.join(headers, "file_name", "left")
    fields = split_fields(F.col("clean"), sep)
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when((F.col("clean") == "") | (F.col("clean") == F.col("header")), F.lit("skipped"))
        .when(F.col("header").isNull(), F.lit("bad"))
        .when(F.size(fields) == F.size("header_fields"), F.lit("row"))
        .otherwise(F.lit("bad"))
    )
    return joined.select(
        "file_name", "line_no", "line", "header_fields",
        fields.alias("fields"), kind.alias("kind"),
    )


def parse_extract_lines(lines: DataFrame, sep: str = ";", headers: DataFrame | None = None) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` into file_name, line_no and the 24 extract columns.

    Columns are matched by header name, so every file may order them differently.
    Only lines whose field count matches their header produce rows.
    """
    rows = _classified(lines, sep, headers).filter(F.col("kind") == "row")

    def value(name: str) -> Column:
        pos = F.array_position(F.col("header_fields"), F.lit(name))
        raw = F.when(pos > 0, unquote(F.element_at(F.col("fields"), F.greatest(pos, F.lit(1)).cast("int"))))
        if name == PATH:
            return F.when(raw != "", raw).alias(name)
        return raw.alias(name)

    return rows.select("file_name", "line_no", *[value(c) for c in EXTRACT_COLUMNS])


def quarantined_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Lines, other than headers and skipped lines, whose field count differs from their header's."""
    bad = _classified(lines, sep).filter(F.col("kind") == "bad")
    return bad.select(
        "file_name", "line_no", "line",
        F.size("fields").cast("int").alias("n_fields"),
        F.size("header_fields").cast("int").alias("expected_fields"),
    )


def decoded_path(path: Column) -> Column:
    """A file's path as it was named; Spark reports blanks and other signs URL-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files under ``path`` as ``(file_name, line_no, line)``.

    Each file is read whole and split on newlines, so that line numbers are exact: for files
    that fit into memory. ``scan_csv`` needs no line numbers and reads files of any size.
    """
    raw = spark.read.text(path, wholetext=True)
    per_file = raw.select(
        F.element_at(F.split(decoded_path(F.input_file_name()), "/"), -1).alias("file_name"),
        F.split(F.col("value"), "\n", -1).alias("lines"),
    )
    exploded = per_file.select("file_name", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line"))
    # A final newline leaves one empty trailing element that is not a line of the file.
    return exploded.filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def scan_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited extract files into the 24 extract columns, all strings, parsed by each file's header.

    The files are read in splits; only each file's first line is looked up for its other lines.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"), place.alias("place")
    )
    headers = lines.groupBy("file_name").agg(clean_line(F.min_by("line", "place")).alias("header"))
    return parse_extract_lines(lines.drop("place"), sep, headers).select(*EXTRACT_COLUMNS)
