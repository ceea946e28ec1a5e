"""Test reports on small inputs against hand-calculated results. All players and clubs are fictional."""

from datetime import date

import pytest

from sidelined.queries import injury_reports, quality, warehouse
from tests.support.tables import assert_rows_equal, parse_utc_timestamp, write_sources


def injury(player: str, start: str = "NA", end: str = "NA", **more) -> dict:
    profile = {
        "site_id": player,
        "player": f"{player} Roe",
        "current_club": "Oak FC",
        "dob": "Jan1,1995",
    }
    episode = {
        "season": "22/23",
        "injury": "Knock",
        "date_from": start,
        "date_until": end,
    }
    return profile | episode | {"upload_time": parse_utc_timestamp("2022-12-20")} | more


def match(player: str, code: int, day: str = "2022-08-20", **more) -> dict:
    names = {
        "first_name": player,
        "second_name": "Roe",
        "web_name": f"{player} R.",
        "team": "Oak",
    }
    return (
        names
        | {
            "id": code,
            "code": code,
            "fixture": day,
            "date": date.fromisoformat(day),
            "minutes": 90,
        }
        | more
    )


@pytest.fixture
def sources(tmp_path):
    def write(injuries, matches=(), **extra_tables) -> str:
        tables = {
            "raw_injuries": [
                row | {"injury_id": injury_id}
                for injury_id, row in enumerate(injuries, start=1)
            ],
            "gameweeks": [
                row | {"row_seq": row_seq}
                for row_seq, row in enumerate(matches, start=1)
            ],
            "club_aliases": [{"site_name": "Oak FC", "short_name": "Oak"}],
        }
        return write_sources(tmp_path, tables | extra_tables)

    return write


def test_injury_risk_handles_age_eighteen_ties_duplicate_codes_and_overrides(
    spark, sources
):
    # The six rates are 0, 2, 2 (from 2.5), 4, 9 and infinity, so their average ranks are 1, 2.5, 2.5, 4, 5 and 6.
    injuries = [
        injury("Ada", games_missed="-"),
        injury("Bo", games_missed="12"),
        injury("Bo", games_missed="8"),
        injury("Cy", games_missed="25"),
        injury("Di", games_missed="40"),
        injury("Ed", games_missed="90"),
        injury("Fay", games_missed="1", dob="Jan1,2005"),
        injury("Gus", games_missed="0", dob="Jan1,2005"),
        injury("Hal", games_missed="5", dob="NA"),
    ]
    codes = {"Ada": 1, "Bo": 2, "Cy": 3, "Di": 4, "Ed": 4, "Fay": 6, "Gus": 7, "Hal": 8}
    data_dir = sources(
        injuries,
        map(match, codes, codes.values()),
        risk_overrides=[{"code": 3, "injury_risk": 9}],
    )
    assert_rows_equal(
        warehouse.player_bios_risk(spark, data_dir).select(
            "code", "first_name", "age", "injury_risk"
        ),
        [(1, "Ada", 28, 2), (2, "Bo", 28, 4), (3, "Cy", 28, 9), (4, "Di", 28, 7)]
        + [(6, "Fay", 18, 10), (7, "Gus", 18, None)],
    )


def test_form_averages_up_to_three_appearances_before_and_after_injury(spark, sources):
    points = {
        "09-01": 50,
        "09-08": 1,
        "09-15": None,
        "09-22": 8,
        "10-01": 70,
        "10-10": 70,
        "10-20": 4,
        "10-27": 7,
    }
    matches = [
        match("Ada", 1, f"2022-{day}", total_points=value)
        for day, value in points.items()
    ]
    matches.append(match("Ada", 1, "2022-10-15", minutes=0, total_points=70))
    injuries = [
        injury("Ada", "Oct 1, 2022", "Oct 10, 2022"),
        injury("Ada", "Nov 1, 2022", "Nov 9, 2022"),
    ]
    assert_rows_equal(
        injury_reports.form_after_return(spark, sources(injuries, matches)),
        [(1, date(2022, 10, 1), date(2022, 10, 10), date(2022, 10, 20), 10, 3.0, 5.5)],
    )


def test_overlapping_injuries_count_once_in_each_calendar_month(spark, sources):
    injuries = [
        injury("Ada", "Nov 28, 2022", "Dec 2, 2022"),
        injury("Ada", "Dec 1, 2022", "Dec 4, 2022", injury="Flu"),
        injury("Bo", "Dec 4, 2022", "Dec 5, 2022"),
        injury("Cy", "Dec 30, 2022", "-"),
        injury("Di", "Dec 9, 2022", "Dec 3, 2022"),
        injury("Ed", "Dec 4, 2022", "Dec 5, 2022", current_club="Unlisted"),
    ]
    days = [
        {"date_actual": date(2022, month, day)}
        for month in (11, 12)
        for day in range(1, month + 20)
    ]
    assert_rows_equal(
        injury_reports.monthly_injured_by_club(
            spark, sources(injuries, calendar_days=days)
        ),
        [("Oak", date(2022, 11, 1), 1, 3, 1), ("Oak", date(2022, 12, 1), 3, 8, 2)],
    )


def test_age_increments_on_birthday(spark, sources):
    injuries = [
        injury("Ada", "Jun 14, 2020", "Jun 24, 2020", dob="Jun15,2000"),
        injury("Ada", "Jun 15, 2020", "Jun 18, 2020", dob="Jun15,2000"),
        injury("Ada", "Jan 1, 2021", "-", dob="Jun15,2000"),
        injury("Bo", "Mar 1, 2015", "Mar 7, 2015"),
        injury("Bo", "Mar 1, 1990", "Mar 7, 1990"),
    ]
    assert_rows_equal(
        injury_reports.injuries_by_age(spark, sources(injuries)),
        [(19, 1, 1, 10.0), (20, 3, 2, 4.5)],
    )


def test_outlook_uses_median_duration_for_open_injuries_in_latest_scrape(
    spark, sources
):
    end_days = {2019: 3, 2020: 11, 2021: 31}
    injuries = [
        injury("Ada", f"Jan 1, {year}", f"Jan {day}, {year}")
        for year, day in end_days.items()
    ]
    injuries += [
        injury("Ada", "Dec 1, 2022", "-"),
        injury("Bo", "Dec 28, 2022", "-"),
        injury("Cy", "Dec 30, 2022", "-", injury="Flu"),
        injury("Di", "Dec 2, 2022", "-", upload_time=parse_utc_timestamp("2022-12-05")),
        injury("Di"),
    ]
    assert_rows_equal(
        injury_reports.injured_player_outlook(
            spark, sources(injuries, [match("Ada", 1)])
        ),
        [
            ("Ada", "Knock", date(2022, 12, 1), 1, 31, date(2022, 12, 11), True),
            ("Bo", "Knock", date(2022, 12, 28), None, 4, date(2023, 1, 7), False),
            ("Cy", "Flu", date(2022, 12, 30), None, 2, None, None),
        ],
    )


def test_implausible_injuries_reports_each_failed_check(spark, sources):
    injuries = [
        injury("Ada", "Oct 1, 2022", "Oct 11, 2022", days="11 days"),
        injury("Ada", "Oct 1, 2022", "Oct 11, 2022", days="12 days"),
        injury("Ada", "Oct 9, 2022", "Oct 1, 2022", days="8 days"),
        injury("Ada", "Jan 2, 2023", "-"),
        injury("Ada", "Dec 31, 1994", "-"),
    ]
    assert_rows_equal(
        quality.implausible_injuries(spark, sources(injuries)).select(
            "injury_id", "problem"
        ),
        [
            (2, "days_disagree_with_dates"),
            (3, "ends_before_start"),
            (4, "starts_in_future"),
            (5, "starts_before_birth"),
            (5, "starts_outside_season"),
        ],
    )


def test_override_audit_classifies_each_rule(spark, sources):
    codes = {"Ada": 1, "Bo": 2, "Cy": 3, "Di": 4}
    rules = [
        ("first_name", "Ada", 9),
        ("second_name", "Roe", 9),
        ("first_name", "Cy", 3),
        ("first_name", "Di", 8),
    ]
    rules.append(("first_name", "Nobody", 1))
    overrides = [
        dict(zip(("rule_id", "name_field", "name_value", "code"), (n, *rule)))
        for n, rule in enumerate(rules, 1)
    ]
    audit_df = quality.override_rule_audit(
        spark,
        sources(
            map(injury, codes),
            map(match, codes, codes.values()),
            code_overrides=overrides,
        ),
    )
    assert_rows_equal(
        audit_df.drop("name_field", "name_value", "code"),
        [
            (1, 1, 0, 0, "shadowed"),
            (2, 4, 2, 2, "too_broad"),
            (3, 1, 1, 0, "redundant"),
            (4, 1, 1, 1, "useful"),
            (5, 0, 0, 0, "unused"),
        ],
    )


def test_injury_onset_is_attributed_to_latest_appearance_in_preceding_week(
    spark, sources
):
    matches = [
        match("Ada", 1, "2022-09-01", position="MID"),
        match("Ada", 1, "2022-09-15", position="MID", minutes=60),
        match("Ada", 1, "2022-09-15", position="FWD", minutes=20, fixture="replay"),
        match("Ada", 1, "2022-09-30", position="MID", minutes=30),
        match("Bo", 2, "2022-09-01", position="MID"),
    ]
    injuries = [
        injury("Ada", start)
        for start in ("Sep 1, 2022", "Sep 22, 2022", "Sep 22, 2022", "Sep 23, 2022")
    ]
    assert_rows_equal(
        injury_reports.injury_rate_by_workload(spark, sources(injuries, matches)),
        [
            ("MID", 0, 2, 1, 120, 1, 500.0),
            ("MID", 90, 1, 1, 60, 0, 0.0),
            ("FWD", 90, 1, 1, 20, 1, 3000.0),
        ],
    )
