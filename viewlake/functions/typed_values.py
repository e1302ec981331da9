"""Lenient conversion of JSON fields to typed values. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.events import FLAG, JSON, NUMBER, TIME
from viewlake.functions.json_text import STRICT_JSON, quote_json_numbers
from viewlake.operators.frames import with_column_evaluated_once

# Accepted formats for timestamps, numbers and booleans.
_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"
_EPOCH_SECONDS = r"\d{1,10}"
_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?"
_TRUE_LITERALS = "'true', 't', 'yes', 'y', 'on', '1'"
_FALSE_LITERALS = "'false', 'f', 'no', 'n', 'off', '0'"


def extract_raw_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add one raw column per declared field of the JSON in ``data``, parsing each row once.

    Numbers and nested JSON are read as variants to distinguish strings from nested values, which needs
    the library's required session settings. ``inline`` stops the optimizer from repeating the parse in
    each downstream filter. In the rare rows whose numbers had to be quoted, nested JSON is read from
    the original text.
    """
    raw_types = {
        name: "variant" if type_ in (NUMBER, JSON) else "string"
        for name, type_ in fields.items()
    }
    scalar_fields = [name for name, type_ in fields.items() if type_ != JSON]
    df = with_column_evaluated_once(
        df, "_quoted", quote_json_numbers(F.col("data"), scalar_fields)
    )
    schema = ", ".join(f"{name} {type_}" for name, type_ in raw_types.items())
    parsed = df.select(
        "*",
        F.inline(
            F.array(F.from_json(F.coalesce("_quoted", "data"), schema, STRICT_JSON))
        ),
    )
    for name in (name for name, type_ in fields.items() if type_ == JSON):
        original_value = F.from_json("data", f"{name} variant", STRICT_JSON)[name]
        parsed = parsed.withColumn(
            name, F.when(F.isnull("_quoted"), F.col(name)).otherwise(original_value)
        )
    return parsed.drop("_quoted")


def is_missing(name: str) -> Column:
    """Return whether a raw field was absent or a JSON null."""
    return F.expr(f"cast({name} as string) is null")


def typed_value(name: str, type_: str) -> Column:
    """Convert a raw column from `extract_raw_fields` to its declared type."""
    build_sql = {
        TIME: _time,
        NUMBER: _parse_number_sql,
        FLAG: _parse_boolean_sql,
        JSON: _to_json_sql,
    }.get(type_, _text)
    return F.expr(build_sql(name))


def with_typed_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a typed column for each declared field of the JSON in ``data``."""
    typed_columns = {name: typed_value(name, type_) for name, type_ in fields.items()}
    return extract_raw_fields(df, fields).withColumns(typed_columns)


def register_time_function(spark: SparkSession) -> None:
    """Register the lenient timestamp parser as the SQL function ``tolerant_timestamp(text)``."""
    signature = "tolerant_timestamp(text string) returns timestamp"
    spark.sql(
        f"create or replace temporary function {signature} return {_time('text')}"
    )


def _text(name: str) -> str:
    if name.endswith("_id") or name == "variant":
        return f"trim({name})"
    return f"upper(nullif({name}, ''))" if name == "country" else name


def _time(name: str) -> str:
    return rf"""case
        when {name} rlike r'\A{_LOCAL_TIME}{_ZONE}\z' then try_cast({name} as timestamp)
        when {name} rlike r'\A{_LOCAL_TIME}\z' then try_cast({name} || 'Z' as timestamp)
        when {name} rlike r'\A{_EPOCH_SECONDS}\z' then timestamp_seconds(try_cast({name} as bigint))
    end"""


def _parse_number_sql(name: str) -> str:
    text = f"cast({name} as string)"
    rounded = f"try_cast(try_cast({text} as decimal(20, 0)) as bigint)"
    # The cast rejects large exponents, even when the mantissa is zero.
    zero_fallback = rf"if({text} rlike r'\A[+-]?[0.]+[eE]', 0, null)"
    return rf"if({text} rlike r'\A{_DECIMAL}\z', coalesce({rounded}, {zero_fallback}), null)"


def _parse_boolean_sql(name: str) -> str:
    return f"""case
        when lower({name}) in ({_TRUE_LITERALS}) then true
        when lower({name}) in ({_FALSE_LITERALS}) then false
    end"""


def _to_json_sql(name: str) -> str:
    return f"if(is_variant_null({name}), null, to_json({name}))"
