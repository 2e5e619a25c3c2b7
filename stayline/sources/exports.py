"""Parse raw CSV exports of labelled customers line by line, so a malformed line cannot corrupt the rest of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.numbers import decimal_number, integer_number, full_match
from stayline.functions.sql import with_expressions, lit, aliased_columns
from stayline.runtime import broadcast_if_small, materialize
from stayline.schema import SNAPSHOT_TYPES, TABLE_SCHEMAS, to_ddl
from stayline.sources import files
from stayline.sources.tables import is_parquet, read_path

SKIPPED = "skipped"
LOADED = "loaded"
MALFORMED = "malformed"

# Spark's CSV parser silently pads short lines and accepts unclosed quotes, so line structure is validated separately.
# All quantifiers are possessive, so long fields match in linear time without growing the stack.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = (
    rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(SNAPSHOT_TYPES) - 1},}}+"
)

_PARSERS_BY_TYPE = {"int": integer_number, "double": decimal_number}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from CSV files or a Parquet table of raw lines."""
    if is_parquet(path):
        return read_path(
            spark, path, TABLE_SCHEMAS["export_lines"], "The table of export lines"
        )
    text_df = spark.read.text(
        files.require_path(spark, path, "The customer export"), lineSep="\n"
    )
    line_columns = aliased_columns(
        file_name="_metadata.file_name",
        line_text="value",
        _file="_metadata.file_path",
        _start="_metadata.file_block_start",
        _row="monotonically_increasing_id()",
    )
    # Large files are read in splits. Number lines within each split, then offset by the line count of earlier splits.
    lines_df = materialize(text_df.select(*line_columns))
    splits_df = lines_df.groupBy("_file", "_start").agg(
        *aliased_columns(_last="max(_row)", _lines="count(*)")
    )
    offsets_df = with_expressions(
        splits_df,
        _shift="sum(_lines) OVER (PARTITION BY _file ORDER BY _start) - _last",
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["_file", "_start"])
    return joined_df.selectExpr("file_name", "_row + _shift AS line_no", "line_text")


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed snapshot columns and an ``outcome``: 'skipped', 'loaded' or 'malformed'.

    Headers and blank lines are skipped. A line is malformed if it has too few fields, an unclosed quote, or
    a non-numeric value in a numeric column. Extra trailing fields are ignored.
    """
    text_expr = f"if(endswith(line_text, {lit(chr(13))}), left(line_text, length(line_text) - 1), line_text)"
    string_schema = to_ddl(dict.fromkeys(SNAPSHOT_TYPES, "string"))
    # Use a generator to parse each line once; with a projection, every filter on a parsed field would rerun from_csv.
    fields = F.inline_outer(
        F.array(F.from_csv("_text", string_schema, {"escape": '"', "lineSep": "\n"}))
    )
    parsed_df = with_expressions(lines_df, _text=text_expr).select("*", fields)

    string_exprs = {name: f"nullif({name}, '')" for name in SNAPSHOT_TYPES}
    numeric_exprs = {
        name: _PARSERS_BY_TYPE[dtype](name)
        for name, dtype in SNAPSHOT_TYPES.items()
        if dtype in _PARSERS_BY_TYPE
    }
    has_invalid_number = " OR ".join(
        f"({name} != '' AND {expr} IS NULL)" for name, expr in numeric_exprs.items()
    )
    outcome_expr = f"""CASE
        WHEN line_no = 1 OR trim(_text) = '' THEN '{SKIPPED}'
        WHEN {has_invalid_number} OR NOT {full_match("_text", _CSV_LINE_PATTERN)} THEN '{MALFORMED}'
        ELSE '{LOADED}' END"""
    return with_expressions(
        parsed_df, **{**string_exprs, **numeric_exprs}, outcome=outcome_expr
    ).drop("_text")
