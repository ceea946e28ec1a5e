"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from sidelined.functions import dates, numbers, text, urls
from sidelined.session import settings
from tests.support.tables import make_df, parse_utc_timestamp

CASES = {
    "date": (
        dates.parse_date,
        "string",
        {
            "Jan 5, 2022": date(2022, 1, 5),
            "Dec 05, 0987": date(987, 12, 5),
            "Feb 29, 2020": date(2020, 2, 29),
            **dict.fromkeys(
                [
                    "Feb 29, 2021",
                    "jan 5, 2022",
                    "Jan 5, 2022\n",
                    "Jan 5,2022",
                    "Jan 0, 2022",
                    "-",
                    "",
                ]
            ),
        },
    ),
    "compact date": (
        dates.parse_compact_date,
        "string",
        {
            "Jan1,1990": date(1990, 1, 1),
            "Dec31,1999": date(1999, 12, 31),
            "Jan 1, 1990": None,
            "1990": None,
        },
    ),
    "age": (
        lambda birth_date: dates.age_in_years(birth_date, date(2023, 1, 1)),
        "date",
        {
            date(1990, 1, 1): 33,
            date(1990, 7, 1): 33,
            date(1990, 7, 4): 32,
            date(2024, 1, 1): -1,
        },
    ),
    "UTC day": (
        dates.utc_day,
        "timestamp",
        {
            parse_utc_timestamp("2022-12-27 23:59:59.999999"): date(2022, 12, 27),
            parse_utc_timestamp("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        },
    ),
    "week": (
        dates.week_start,
        "date",
        {date(2022, 8, 21): date(2022, 8, 15), date(2022, 8, 22): date(2022, 8, 22)},
    ),
    "count": (
        numbers.parse_count,
        "string",
        {
            "007": 7,
            "999999999": 999_999_999,
            **dict.fromkeys(["1000000000", "+1", " 1", "1\n", "1.0", "٣", ""]),
        },
    ),
    "days": (
        numbers.parse_days,
        "string",
        {
            "10 days": 10,
            "1 day": 1,
            "4": 4,
            "5 say ": 5,
            **dict.fromkeys(["? days", "3 weeks", " 1 day", "days"]),
        },
    ),
    "half-even": (
        numbers.round_half_even,
        "double",
        {2.5: 2.0, 3.5: 4.0, -2.5: -2.0, math.inf: math.inf},
    ),
    "rate without exposure": (
        lambda amount: numbers.rate(amount, lit(0)),
        "int",
        {4: math.inf, -4: -math.inf, 0: None},
    ),
    "NaN": (numbers.nan_to_null, "double", {math.nan: None, 1.5: 1.5}),
    "tenths": (numbers.from_tenths, "int", {55: 5.5}),
    "sentinels": (
        lambda value: text.null_if_in(value, "NA", "-"),
        "string",
        {"NA": None, "-": None, "na": "na"},
    ),
    "trim": (
        text.trim_white_space,
        "string",
        {" \xa0\n a  b\u2003\x85": "a  b", "\u3000": "", "\x1fa": "\x1fa"},
    ),
    "squeeze": (text.squeeze, "string", {" a\tb\n": "ab", "a\xa0b": "a\xa0b"}),
    "drop last": (
        lambda value: text.drop_last(value, 4),
        "string",
        {"Jan1,1990(33)": "Jan1,1990", "abc": ""},
    ),
    "rest of a name": (
        lambda value: text.split_part(value, " ", 1, limit=2),
        "string",
        {"Alba van Roe": "van Roe", "Solo": None},
    ),
    "full name": (
        lambda second_name: text.full_name(lit("Alba"), second_name),
        "string",
        {"Roe": "Alba Roe"},
    ),
    "lower": (text.ascii_lower, "string", {"ÉAR": "Éar"}),
    "vocabulary": (
        lambda value: text.map_values(value, {"22/23": "2022/23"}),
        "string",
        {"22/23": "2022/23", "99/00": None},
    ),
    "last segment": (urls.last_segment, "string", {"/a/7": "7", "a/": "", "a": None}),
    "drop segments": (
        lambda href: urls.drop_segments(href, 2),
        "string",
        {
            "/oak/verein/9/saison_id/2022": "/oak/verein/9",
            "a/b": "a",
            "#": "#",
            "a//": "a",
        },
    ),
    "section": (
        lambda href: urls.with_section(href, "verletzungen"),
        "string",
        {
            "/alba-roe/profil/spieler/77": "/alba-roe/verletzungen/spieler/77",
            "a/b/c/d": "a/verletzungen/d",
            "/a/b": None,
        },
    ),
    "resolve": (
        lambda href: urls.resolve(href, "site"),
        "string",
        {"/a#b#c": "site/a", "a": "a", "#": ""},
    ),
    "page number": (
        urls.without_page_number,
        "string",
        {"u/page/12": "u", "u/page/": "u/page/", "u/page/1\n": "u/page/1\n"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case, ansi):
    expression, data_type, expected = CASES[case]
    input_df = make_df(
        spark, f"value {data_type}", [(value,) for value in [*expected, None]]
    )
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        results = (
            input_df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        )
    assert results == [*expected.values(), None]


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(spark.range(1).select(numbers.round_half_even(lit(-0.4))).first()[0])
        == "0.0"
    )


def test_normalize_letters_lowercases_and_strips_accents_and_non_letters(spark):
    names_df = make_df(
        spark, "name string", [("Éva O'Dea-2",), ("Éva",), ("Øß",), (None,)]
    )
    assert [
        row[0] for row in names_df.select(text.normalize_letters(col("name"))).collect()
    ] == ["evaodea", "eva", "øß", ""]
