"""Surrogate keys: lower-case hex MD5 digests, null if any input is null.

Keys are deterministic, so fact tables can compute them without joining to the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TEXT_KEY = "md5({0})"
_PAIR_KEY = "md5({0} || '|' || {1})"
# The digest of 'yyyy-MM-dd HH:00:00 +00:00'.
_HOUR_KEY = """md5(
    cast(date_from_unix_date(floor(unix_seconds({0}) / 86400)) as string) || ' '
    || lpad(cast(pmod(floor(unix_seconds({0}) / 3600), 24) as string), 2, '0') || ':00:00 +00:00'
)"""


def text_key(column: str) -> Column:
    return F.expr(_TEXT_KEY.format(column))


def pair_key(first_column: str, second_column: str) -> Column:
    return F.expr(_PAIR_KEY.format(first_column, second_column))


def hour_key(column: str) -> Column:
    """Return the surrogate key for a timestamp's UTC hour."""
    return F.expr(_HOUR_KEY.format(column))


def register_key_functions(spark: SparkSession) -> None:
    """Offer the three keys to SQL as ``sk_text(a)``, ``sk_pair(a, b)`` and ``sk_hour(t)``."""
    for signature, body in {
        "sk_text(a string)": _TEXT_KEY.format("a"),
        "sk_pair(a string, b string)": _PAIR_KEY.format("a", "b"),
        "sk_hour(t timestamp)": _HOUR_KEY.format("t"),
    }.items():
        spark.sql(
            f"create or replace temporary function {signature} returns string return {body}"
        )
