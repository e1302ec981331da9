"""Edge-case tests for column expressions."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_as_dict, collect_sorted_rows
from viewlake.events import FLAG, JSON, NUMBER, TEXT, TIME
from viewlake.functions import json_text, keys, measures, times
from viewlake.functions.typed_values import with_typed_fields
from viewlake.session import apply_required_settings


@pytest.fixture(autouse=True)
def required_settings(spark):
    apply_required_settings(spark)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate(spark, type_, values, column_fn) -> dict:
    df = make_df(spark, f"value {type_}", [(value,) for value in values])
    return collect_as_dict(
        df.withColumn("result", column_fn(F.col("value"))), "value", "result"
    )


TYPED_CASES = {
    ("sent_ts", TIME): {
        '"2025-06-19T01:02:03Z"': utc(2025, 6, 19, 1, 2, 3),
        '"2025-06-19 01:02:03.1234569"': utc(2025, 6, 19, 1, 2, 3, 123456),
        '"2025-06-19T01:02:03+10:00"': utc(2025, 6, 18, 15, 2, 3),
        '"2025-10-05T02:15:00"': utc(2025, 10, 5, 2, 15),
        "1750294923": utc(2025, 6, 19, 1, 2, 3),
        '"0"': utc(1970, 1, 1),
        **dict.fromkeys(
            [
                "17502949230",
                "-5",
                "1750294923.5",
                '"2025-02-30T00:00:00Z"',
                '"2025-06-19"',
                '""',
                "null",
            ]
        ),
        **dict.fromkeys(
            [
                '" 2025-06-19T01:02:03Z"',
                '"2025-06-19T01:02:03Z\\n"',
                '"2025-06-19T24:00:00Z"',
                '"now"',
            ]
        ),
    },
    ("position", NUMBER): {
        "2.5": 3,
        '"-2.5"': -3,
        "1e2": 100,
        "9007199254740993e0": 9007199254740993,
        '"0e50"': 0,
        "0.49999999999999999999": 0,
        "9007199254740992.5": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775807.5",
                "1e30",
                "1e999",
                '"1e-999999999"',
                '"12ms"',
                '"1,000"',
                '""',
            ]
        ),
        **dict.fromkeys(["true", "[1]", '{"a":1,"a":2}', "null", '"NaN"']),
    },
    ("clicked", FLAG): {
        "true": True,
        '"YES"': True,
        "1": True,
        '"Off"': False,
        "0": False,
        '"maybe"': None,
        "2": None,
    },
    ("user_id", TEXT): {
        '"  u 1 "': "u 1",
        '"\\tu"': "\tu",
        '" "': "",
        "17": "17",
        "true": "true",
        "[1, 2]": "[1,2]",
    },
    ("session_id", TEXT): {
        digits: digits for digits in ("1.50", "1e2", "-0.0", "12345678901234567890.5")
    },
    ("variant", TEXT): {'" A "': "A"},
    ("query", TEXT): {'" As Is "': " As Is ", '""': "", "null": None},
    ("country", TEXT): {'" au "': " AU ", '""': None},
    ("extra", JSON): {
        '{"a": [1, null]}': '{"a":[1,null]}',
        '"text"': '"text"',
        "5": "5",
        "null": None,
    },
}


@pytest.mark.parametrize(("name", "type_"), TYPED_CASES)
def test_typed_values(spark, name, type_):
    cases = TYPED_CASES[name, type_]
    df = make_df(
        spark,
        "raw string, data string",
        [(raw, f'{{"{name}": {raw}, "last": "kept"}}') for raw in cases],
    )
    typed_df = with_typed_fields(df, {name: type_, "last": TEXT})
    assert collect_as_dict(typed_df, "raw", name) == cases
    assert set(collect_sorted_rows(typed_df, "last")) == {("kept",)}


def test_field_lookup_is_top_level_case_sensitive_and_uses_last_duplicate_key(spark):
    cases = {
        '{"position": 1, "position": 2}': 2,
        '{"position": 1, "position": null}': None,
        '{"Position": 1, "inner": {"position": 2}}': None,
        '[{"position": 1}]': None,
        "5": None,
    }
    df = make_df(spark, "data string", [(data,) for data in cases])
    assert (
        collect_as_dict(with_typed_fields(df, {"position": NUMBER}), "data", "position")
        == cases
    )


def test_preserving_numeric_literals_does_not_alter_nested_json_or_text(spark):
    data = json.dumps(
        {"position": 2.5, "query": '"position": 1.5', "extra": {"position": 1.5}}
    )
    fields = {"position": NUMBER, "query": TEXT, "extra": JSON}
    typed_df = with_typed_fields(make_df(spark, "data string", [(data,)]), fields)
    assert collect_sorted_rows(typed_df.drop("data")) == [
        (3, '"position": 1.5', '{"position":1.5}')
    ]
    ids = evaluate(
        spark,
        "string",
        ['{"id" : 1.50}'],
        lambda text: json_text.extract_id_field(text, "id"),
    )
    assert list(ids.values()) == ["1.50"]


def test_is_json_matches_strict_parser(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    # Synthetic fragments, randomly concatenated into mostly malformed JSON.
    fragments = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"end":1',
        "1",
        "-",
        "01",
        ".5",
        "null",
        "NaN",
        " ",
    ]
    fragments += [
        "'b'",
        '{"a":1}',
        '"\t"',
        '"\\x"',
        "[]",
        "true",
        "//",
        '"',
        "\\",
        "e3",
        "+1",
    ]
    rng = random.Random(3)
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(6000)}
    assert evaluate(spark, "string", texts, json_text.is_json) == {
        text: is_valid_json(text) for text in texts
    }


def test_decode_utf8_drops_invalid_bytes_and_preserves_existing_replacement_characters(
    spark,
):
    # Synthetic UTF-8 input: valid characters, invalid or truncated sequences, an overlong encoding and a surrogate.
    fragments = [char.encode() for char in "a$é€😀�"]
    fragments += [
        b"\xff",
        b"\x80",
        b"\xe2\x82",
        b"\xf0\x9f",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    rng = random.Random(4)
    values = {
        b"".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2000)
    }
    expected = {value: value.decode(errors="ignore") for value in values}
    assert evaluate(spark, "binary", values, json_text.decode_utf8) == expected


def test_strips_leading_and_trailing_unicode_whitespace(spark):
    texts = [" \t a b\r\n", " x　", "", " "]
    assert evaluate(spark, "string", texts, json_text.strip_whitespace) == {
        text: text.strip() for text in texts
    }


def test_rates_are_rounded_to_six_decimals_first(spark):
    cases = [
        (1, 8, 0.125),
        (57, 20_000, 0.0029),
        (496, 10_000_000, 0.0001),
        (-57, 20_000, -0.0029),
        (0, 3, 0.0),
    ]
    cases += [(1, 0, None), (2**62, 2**62, 1.0)]
    df = make_df(spark, "n bigint, d bigint", [case[:2] for case in cases])
    assert collect_sorted_rows(
        df.withColumn("rate", measures.rate("n", "d"))
    ) == sorted(cases)


def test_percentages_are_rounded_half_up(spark):
    df = make_df(spark, "n bigint, d bigint", [(1, 32), (2, 3)])
    assert collect_sorted_rows(df.select(measures.percent("n", "d"))) == [
        (3.13,),
        (66.67,),
    ]


def test_time_parts_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        utc(2025, 12, 31, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
        utc(2025, 10, 5, 2, 15),
    ]
    extractors = [
        times.utc_date,
        times.utc_month,
        times.utc_hour,
        times.utc_time_of_day,
        times.hour_start,
    ]
    df = make_df(spark, "t timestamp", [(timestamp,) for timestamp in timestamps])
    assert collect_sorted_rows(
        df.select(*(extract("t") for extract in extractors))
    ) == [
        (
            t.date(),
            t.date().replace(day=1),
            t.hour,
            f"{t:%H:%M:%S}",
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in sorted(timestamps)
    ]


def test_counts_minute_boundaries_crossed(spark):
    df = make_df(
        spark,
        "a timestamp, b timestamp",
        [(at(59), at(60)), (at(0), at(59.999999)), (at(0), at(-1))],
    )
    assert collect_sorted_rows(df.select(times.count_minute_boundaries("a", "b"))) == [
        (-1,),
        (0,),
        (1,),
    ]


def test_prior_period_has_same_length():
    period = times.DateRange(date(2025, 5, 20), date(2025, 6, 19))
    assert period.prior() == times.DateRange(date(2025, 4, 19), date(2025, 5, 19))
    with pytest.raises(ValueError, match="before its start"):
        times.DateRange(date(2025, 5, 20), date(2025, 5, 19))


def test_surrogate_keys_match_between_dataframe_api_and_sql(spark):
    keys.register_key_functions(spark)
    df = make_df(
        spark,
        "a string, b string, t timestamp",
        [("ü", "c", at(1799)), (None, "c", None)],
    )
    digests = tuple(
        hashlib.md5(text.encode()).hexdigest()
        for text in ("ü", "ü|c", "2025-06-10 12:00:00 +00:00")
    )
    expected = [digests, (None, None, None)]
    assert (
        collect_sorted_rows(
            df.select(keys.text_key("a"), keys.pair_key("a", "b"), keys.hour_key("t"))
        )
        == expected
    )
    assert (
        collect_sorted_rows(df.selectExpr("sk_text(a)", "sk_pair(a, b)", "sk_hour(t)"))
        == expected
    )
