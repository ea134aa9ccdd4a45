from datetime import date

import pytest
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit

from hoistway.functions import clock, json_values, labels, numeric
from tests.building import at


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to values and returns ``{value: result}``."""

    def apply_to_values(column_fn, values, data_type="string"):
        df = spark.range(1).select(
            explode(array(*(lit(v).cast(data_type) for v in values))).alias("value")
        )
        return dict(
            zip(values, df.select(column_fn(col("value"))).toArrow()[0].to_pylist())
        )

    return apply_to_values


def test_equivalent_iso_formats_parse_to_same_instant(evaluate):
    iso_strings = [
        "2025-04-04T19:00:00Z",
        "2025-04-04T19:00:00.000Z",
        "2025-04-04T21:00:00+02:00",
        "2025-04-04T17:30:00-0130",
        "2025-04-04T21:00+02",
        "2025-04-04 19:00:00",
        "20250404T190000Z",
        "20250404T2100+0200",
        "2025-04-04T19:00:00,000Z",
        "2025-04-04T19",
    ]
    assert set(evaluate(clock.parse_iso_instant, iso_strings).values()) == {
        at("2025-04-04 19:00")
    }


def test_invalid_timestamps_parse_to_null(evaluate):
    texts = [
        "",
        "n/a",
        "now",
        "2025",
        "19:00:00",
        "2025-02-30T00:00:00Z",
        "2025-04-04T25:00:00Z",
        "0000-01-01",
        None,
    ]
    assert set(evaluate(clock.parse_iso_instant, texts).values()) == {None}


def test_invalid_compact_dates_parse_to_null(evaluate):
    expected = {
        "20240229": date(2024, 2, 29),
        "20240231": None,
        "2024029": None,
        "unclear": None,
    }
    assert evaluate(clock.parse_compact_date, expected) == expected


def test_utc_day_floors_pre_epoch_timestamps(evaluate):
    expected = {
        "1969-12-31 23:59:59.999999Z": date(1969, 12, 31),
        "1970-01-01 00:00:00Z": date(1970, 1, 1),
    }
    assert evaluate(clock.utc_day, expected, "timestamp") == expected


def test_format_local_time_handles_dst_transitions(evaluate):
    expected = {
        "2024-03-31 00:59:59.9Z": "31.03. 01:59:59",
        "2024-03-31 01:00:00Z": "31.03. 03:00:00",
        "2024-10-27 00:30:00Z": "27.10. 02:30:00",
        "2024-10-27 01:30:00Z": "27.10. 02:30:00",
        "2024-12-31 23:05:09Z": "01.01. 00:05:09",
    }
    assert (
        evaluate(
            lambda ts: clock.format_local_time(ts, seconds=True), expected, "timestamp"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("moment", "midnight"),
    [
        ("2024-03-31 21:59", "2024-03-30 23:00"),
        ("2024-03-31 22:00", "2024-03-31 22:00"),
        ("2024-10-27 22:59", "2024-10-26 22:00"),
    ],
)
def test_local_midnight_handles_dst_transitions(moment, midnight):
    assert clock.local_midnight(at(moment)) == at(midnight)


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "smallint",
            {
                "3": 3,
                "3.5": None,
                '"3"': None,
                "true": None,
                "40000": None,
                "[3]": None,
                "null": None,
            },
        ),
        (
            "double",
            {
                "3": 3.0,
                "2.5e1": 25.0,
                '"NaN"': None,
                "NaN": None,
                "1e999": None,
                '"1.5"': None,
            },
        ),
        ("string", {'"T\\u00fcr"': "Tür", '""': "", "3": None, '{"a": 1}': None}),
        ("boolean", {"false": False, "1": None, '"true"': None}),
        (
            json_values.IDENTIFIER,
            {'"a"': "a", "17": "17", "1" * 25: "1" * 25, "1.5": None, "true": None},
        ),
    ],
)
def test_json_type_mismatches_cast_to_null(evaluate, data_type, expected):
    assert (
        evaluate(
            lambda text: json_values.cast_variant(json_values.parse(text), data_type),
            expected,
        )
        == expected
    )


def test_malformed_json_parses_to_null(evaluate):
    # Synthetic, deliberately malformed response bodies.
    texts = [
        '[{"a": 1}',
        '{"a": 1} trailing',
        '{"a": 1}{"a": 2}',
        "[1], [2]",
        "{'a': 1}",
        "<html>",
        "",
    ]
    texts += ['[{"a": 1}],"junk":1', "[1]}]", "[1]]", '[1],["x"]] tail', "[1],"]
    assert set(
        evaluate(lambda text: isnull(json_values.parse(text)), texts).values()
    ) == {True}


@pytest.mark.parametrize(
    "data_type", ["variant", json_values.VARIANT_ARRAY_TYPE, "array<string>"]
)
def test_truncated_json_is_not_partially_parsed(evaluate, data_type):
    body = '[{"a": [1, {"b": "x}]"}], "c": {"d": null}}, 2.5, [], {}]'
    prefixes = [
        text[:end]
        for text in (body, body[1 : body.index(", 2.5")])
        for end in range(len(text))
    ]
    is_parsed = evaluate(
        lambda text: isnotnull(json_values.parse(text, data_type)), [*prefixes, body]
    )
    assert [text for text in is_parsed if is_parsed[text]] == [body]


def test_dynamic_path_accepts_arbitrary_characters(evaluate):
    body = json_values.parse(lit('{"a b": {"c\\"?": 4}, "n": 1}'))
    expected = {'a b.c"?': 4, "n": 1, "n.deeper": None, "": None, "..": None, "N": None}
    assert (
        evaluate(
            lambda path: json_values.cast_variant(
                json_values.get_by_dynamic_path(body, path), "int"
            ),
            expected,
        )
        == expected
    )


def test_status_band_lower_bounds_are_inclusive(evaluate):
    expected = {9: "ok", 10: "warning", 29: "warning", 30: "critical", None: None}
    assert (
        evaluate(lambda value: labels.status_band(value, (10, 30)), expected, "int")
        == expected
    )


def test_short_label_uses_first_matching_rule(evaluate):
    rules = [("Cargo", "C"), ("East", "E")]
    expected = {"East Cargo": "C", "East": "E", "east": "east"}
    assert evaluate(lambda name: labels.short_label(name, rules), expected) == expected
    assert evaluate(lambda name: labels.short_label(name, []), ["East"]) == {
        "East": "East"
    }


def test_means_round_half_away_from_zero_despite_floating_point_error(evaluate):
    expected = {
        97.94999999999999: 98.0,
        97.9499: 97.9,
        -0.25: -0.3,
        -0.01: 0.0,
        1e308: 1e308,
    }
    result = evaluate(lambda mean: numeric.round_mean(mean, 1), expected, "double")
    assert result == expected and str(result[-0.01]) == "0.0"


def test_parse_number_accepts_only_decimal_strings(evaluate):
    expected = {
        " -1.5 ": -1.5,
        ".5": 0.5,
        "1e2": 100.0,
        "NaN": None,
        "inf": None,
        "1d": None,
        "0x10": None,
    }
    assert evaluate(numeric.parse_number, expected) == expected
