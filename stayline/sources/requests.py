"""Parse JSON payloads from the scoring service's request log into validated customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayline.functions.numbers import decimal_number
from stayline.functions.sql import with_expressions, lit, is_in
from stayline.operators.quality import SCORING_RULES, with_violations
from stayline.schema import ATTRIBUTE_TYPES, ATTRIBUTES, UNKNOWN_ID, to_ddl

SINGLE, BATCH = "/predict", "/predict/batch"
MALFORMED_PAYLOAD = "payload:malformed"

# Read values as strings so that a type mismatch invalidates only that field, not the whole payload.
_RECORD_SCHEMA = to_ddl(dict.fromkeys(("customer_id", *ATTRIBUTES), "string"))
_RECORD_LIST_SCHEMA = f"array<struct<{_RECORD_SCHEMA}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
_OBJECT_START_PATTERN = r"\A\s*+\{"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def filter_by_endpoint(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests whose endpoint exactly matches one of ``endpoints``."""
    return requests_df.filter(is_in("endpoint", endpoints))


def parse_request_records(requests_df: DataFrame) -> DataFrame:
    """Explode scoring requests into one row per record, with ``record_no``, typed attributes and ``violations``.

    Every request produces at least one row: a malformed payload yields ``record_no`` 0 and the violation
    'payload:malformed', and an empty list yields a null ``record_no`` and no violations.
    """
    passthrough_columns = [name for name in requests_df.columns if name != "payload"]
    parsed_df = _with_record_list(filter_by_endpoint(requests_df, SINGLE, BATCH))
    exploded_df = with_expressions(parsed_df, _malformed="_records IS NULL").selectExpr(
        *passthrough_columns,
        "_malformed",
        "posexplode_outer(_records) AS (_place, _record)",
    )
    numeric_exprs = {
        name: _parse_number(name)
        for name, dtype in ATTRIBUTE_TYPES.items()
        if dtype != "string"
    }
    integer_exprs = {
        name: _to_integer(name)
        for name, dtype in ATTRIBUTE_TYPES.items()
        if dtype == "int"
    }
    flattened_df = exploded_df.selectExpr(
        *passthrough_columns, "if(_malformed, 0, _place + 1) AS record_no", "_record.*"
    )
    typed_df = with_expressions(
        with_expressions(
            flattened_df,
            **numeric_exprs,
            customer_id=f"coalesce(customer_id, {lit(UNKNOWN_ID)})",
        ),
        **integer_exprs,
    )
    violations_expr = f"CASE WHEN record_no > 0 THEN violations WHEN record_no = 0 THEN {lit([MALFORMED_PAYLOAD])} END"
    return with_expressions(
        with_violations(typed_df, SCORING_RULES),
        violations=f"coalesce({violations_expr}, array())",
    )


def list_violations(records_df: DataFrame) -> DataFrame:
    """Explode the violations from ``parse_request_records`` into ``request_id, record_no, field_name, problem``."""
    violations_df = records_df.selectExpr(
        "request_id", "record_no", "explode_outer(violations) AS fault"
    )
    return violations_df.filter("fault IS NOT NULL").selectExpr(
        "request_id",
        "record_no",
        "split_part(fault, ':', 1) AS field_name",
        "split_part(fault, ':', 2) AS problem",
    )


def _with_record_list(requests_df: DataFrame) -> DataFrame:
    """Add ``_records``, an array of the payload's records with string values, or null if the payload is malformed."""
    envelope_expr = _from_json(
        "payload", f"customers {_RECORD_LIST_SCHEMA}, _flaw string"
    )
    # Duplicate keys should resolve to the last value, but the parser skips values of the wrong type, so reparse it.
    last_customers_expr = _from_json(
        f"{_from_json('payload', 'customers string')}.customers", _RECORD_LIST_SCHEMA
    )
    # The parser also accepts an object or a quoted array. Prefix all strings so that only a real array starts with [.
    prefixed_payload = (
        f"""regexp_replace(payload, {lit(_JSON_STRING_PATTERN)}, {lit('"_$1"')})"""
    )
    is_array = f"startswith({_from_json(prefixed_payload, '_customers string')}._customers, '[')"
    return with_expressions(
        with_expressions(
            requests_df, _batch=f"if(endpoint = '{BATCH}', {envelope_expr}, NULL)"
        ),
        _records=f"""CASE
            WHEN NOT {_is_json_object("payload")} THEN NULL
            WHEN endpoint = '{SINGLE}' THEN array({_from_json("payload", _RECORD_SCHEMA)})
            WHEN _batch._flaw IS NOT NULL AND ({last_customers_expr} IS NULL OR NOT {is_array}) THEN NULL
            WHEN forall(_batch.customers, customer -> customer IS NOT NULL) THEN _batch.customers END""",
    )


def _is_json_object(expr: str) -> str:
    """Build a SQL predicate checking that ``expr`` is a single well-formed JSON object with no trailing content.

    Spark's parser tolerates invalid syntax inside requested fields and ignores anything after the first value.
    To catch both, append a sentinel, request only that field and check that the parser reaches it. The sentinel
    is a hash of the input, so the input cannot spoof it.
    """
    sentinel = f"string(xxhash64({expr}))"
    wrapped_json = f"""concat('[', {expr}, ',{{"_seal":"', {sentinel}, '"}}]')"""
    has_sentinel = f"get({_from_json(wrapped_json, 'array<struct<_seal string>>')}, 1)._seal <=> {sentinel}"
    return f"({expr} RLIKE {lit(_OBJECT_START_PATTERN)} AND {has_sentinel})"


def _from_json(expr: str, schema: str) -> str:
    options = ", ".join(
        f"{lit(name)}, {lit(value)}" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({expr}, {lit(schema)}, map({options}))"


def _parse_number(expr: str) -> str:
    """Build SQL to parse a plain or quoted number. Invalid values become NaN and fail validation; nulls stay null."""
    return f"if({expr} IS NULL, NULL, coalesce({decimal_number(expr)}, double('nan')))"


def _to_integer(expr: str) -> str:
    """Build SQL to cast a number to int. Non-int values become -1 and fail validation; nulls stay null."""
    return f"if({expr} IS NULL, NULL, if({expr} = try_cast({expr} AS int), try_cast({expr} AS int), -1))"
