"""Generate small source tables with a high proportion of edge cases.

All names and pages are synthetic, and much of the text is deliberately malformed. Values come from small
pools, so keys collide. The data is skewed: one player, club and URL each account for about a third of the rows.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from sidelined.sources.schemas import SOURCE_COLUMNS
from tests.support.tables import parse_utc_timestamp

SITE = "https://squads.example"
OVERLONG_TEXT = "Lo" + "ñ" * 254

FIRST_NAMES = [
    "Alba",
    "Bea",
    "Dina",
    "Éva",
    "E\u0301va",
    "EVA",
    "Solo",
    "",
    "Ivo",
    "Ilse",
    "Noor",
    "𝒜da",
]
SECOND_NAMES = [
    "Roe",
    "Rowe",
    "van Roe",
    "Cruz",
    "Cruz Lima",
    "Moss",
    "Alba",
    "O'Dea",
    " Roe",
    None,
    OVERLONG_TEXT,
]
TEAMS = ["Oak", "Elm", "oak", "Fir Town", "Yew", "", None]
CLUBS = {
    "Oak FC": "Oak",
    "Oak Youth": "Oak",
    "Elm, SC": "Elm",
    "Fir": "Fir Town",
    "NA": "Yew",
    "Blank": "",
}
INJURIES = [
    *(
        "Knock",
        " knock ",
        "KNOCK",
        "Éar",
        "",
        "NA",
        None,
        OVERLONG_TEXT,
        "#1",
        '"',
        "\\",
    ),
    *(
        'Cut, "deep"',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines\r",
        "\ufeffmarked",
        "\ttabbed ",
    ),
]
BAD_DATES = [
    *(
        "-",
        "NA",
        None,
        "",
        "Feb 30, 2022",
        "sep 5, 2022",
        "Sep 5, 2022\n",
        "05.09.2022",
        "Sep 5, 22",
    ),
    *(
        "Sep 0, 2022",
        "Sept 5, 2022",
        "Sep ٥, 2022",
        "Sep 5, 0000",
        "Sep 005, 2022",
        "Sep5,2022",
    ),
]
DURATIONS = [
    "10 days",
    "1 day",
    "3 weeks",
    "? days",
    "12",
    "5 say ",
    " 5 days",
    "days",
    "NA",
    None,
]
NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "25",
    "007",
    "-",
    "?",
    "NA",
    None,
    "",
    " 4",
    "1.85",
    "٣",
    "9999999999",
    "-2",
]


def sources(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    codes = range(100, 150)
    days = [date(2022, 6, 1) + timedelta(offset) for offset in range(260)]
    return {
        "pages": [
            {
                "page_id": n,
                "url": None,
                "html": _generate_malformed_html(rng) if n % 9 else None,
            }
            for n in range(60)
        ],
        "crawl_pages": _generate_fetches(rng),
        "raw_injuries": _generate_raw_injuries(rng),
        "gameweeks": _generate_gameweeks(rng),
        "player_prices": [
            {"code": code, "now_cost": [None, 0, 40, 45, 80, 90][code % 6]}
            for code in rng.choices(codes, k=90)
        ],
        "point_predictions": [
            {
                "player_id": rng.randrange(50),
                "predicted_points": rng.choice([None, math.nan, -1.5, 2.0, 4.0, 4.5]),
            }
            for _ in range(110)
        ],
        "club_aliases": [
            {"site_name": name, "short_name": short_name}
            for name, short_name in CLUBS.items()
        ],
        "code_overrides": [
            {
                "rule_id": 1,
                "name_field": "first_name",
                "name_value": "Dina",
                "code": 900,
            },
            {
                "rule_id": 2,
                "name_field": "second_name",
                "name_value": "Moss",
                "code": 101,
            },
            {
                "rule_id": 3,
                "name_field": "first_name",
                "name_value": "Ivo",
                "code": 102,
            },
            {
                "rule_id": 4,
                "name_field": "first_name",
                "name_value": "Ivo",
                "code": 103,
            },
            {"rule_id": 5, "name_field": "web_name", "name_value": "Roe", "code": 104},
        ],
        "risk_overrides": [
            {"code": 101, "injury_risk": 0},
            {"code": 999, "injury_risk": 10},
        ],
        "match_reviews": [
            {
                "review_id": n,
                "site_id": str(rng.randrange(50)),
                "code": rng.choice(codes),
                "queued_at": parse_utc_timestamp(f"2022-12-{rng.randint(15, 28)}"),
                "same_player": rng.choice([True, False, None]),
            }
            for n in range(80)
        ],
        "calendar_days": [
            {"date_actual": day} for day in days if day.day != 13 and day.month != 11
        ],
    }


def _skewed_choice(rng: random.Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_player_identity(player_id: int) -> tuple[str, str | None, str | None]:
    """Return the first name, second name and site club used for most of this player's rows in both sources."""
    rng = random.Random(player_id)
    return (
        rng.choice(FIRST_NAMES),
        rng.choice(SECOND_NAMES),
        _skewed_choice(rng, [*CLUBS, "Unlisted", None]),
    )


def _generate_date_text(rng: random.Random, day: date) -> str | None:
    valid_dates = [f"{day:%b} {day.day}, {day.year}", f"{day:%b %d, %Y}"]
    return rng.choice(BAD_DATES if rng.random() < 0.12 else valid_dates)


def _generate_raw_injuries(rng: random.Random) -> list[dict]:
    birth_dates = [
        "Jan5,1990",
        "Jul02,1999",
        "Jan1,2005",
        "Mar9,2007",
        "Jul2,2000",
        "Feb29,1996",
        "Oct10,1582",
    ]
    rows = []
    for injury_id in rng.sample(range(-50, 3000), 900):
        player_id = _skewed_choice(rng, range(45))
        first_name, second_name, club = _make_player_identity(player_id)
        name = first_name if second_name is None else f"{first_name} {second_name}"
        start_date = date(2022, 8, 1) + timedelta(
            7 * rng.randrange(-3, 24) - rng.choice([0, 0, 0, 365, 730])
        )
        end_date_text = _generate_date_text(
            rng, start_date + timedelta(rng.choice([-3, 0, 5, 6, 7, 20, 70]))
        )
        row = {
            "injury_id": injury_id,
            "site_id": str(player_id),
            "player": rng.choice(
                [name] * 6
                + [f"\u00a0{name}\u2003\n", f"{name}\x1f", f"{name}x", "NA", None, " "]
            ),
            "dob": birth_dates[player_id % len(birth_dates)],
            "height": "180",
            "nationality": ["Norland", "NA", "Sud, Est", "", "all"][player_id % 5],
            "int_caps": NUMBERS[player_id % len(NUMBERS)],
            "int_goals": "NA",
            "current_club": club,
            "shirt_number": rng.choice(["NA", " \t\r\n", "\u00a0", "-", "?", "na"]),
            "season": rng.choice(
                ["22/23"] * 5
                + ["02/03", "21/22", "01/02", "21/23", "23/24", "NA", None]
            ),
            "injury": _skewed_choice(rng, INJURIES),
            "date_from": _generate_date_text(rng, start_date),
            "date_until": rng.choice([end_date_text] * 5 + ["-"]),
            "days": rng.choice(DURATIONS),
            "games_missed": rng.choice(NUMBERS),
            "upload_time": parse_utc_timestamp(
                rng.choice(["2022-12-04 01:02:03.000004", "2022-12-20", "2022-12-31"])
            ),
        }
        if rng.random() < 0.1:
            row[
                rng.choice(["site_id", "dob", "height", "int_goals", "current_club"])
            ] = rng.choice(["NA", None, "1"])
        rows.append(row)
    return rows


def _generate_gameweeks(rng: random.Random) -> list[dict]:
    clubs = ["Oak", "Elm", "oak", "Fir Town", "Yew", "Ash"]
    fixtures = [f"{home}-{away}" for home in clubs for away in clubs][1:]
    fixtures += ["Oak v Elm", "Oak-Elm-replay", "-Elm", "Oak-", "", "Lone-Pair\n", None]
    values_by_type = {
        "int": [0, 0, 1, 2, 3, 12, -1],
        "double": [0.0, -0.0, 0.25, 1.5, 33.5, math.nan],
        "boolean": [True, False],
    }
    rows = []
    for row_seq in rng.sample(range(-50, 5000), 1400):
        player_id = _skewed_choice(rng, range(48))
        first_name, second_name, club = _make_player_identity(player_id)
        kickoff = parse_utc_timestamp("2022-08-21 23:30") + timedelta(
            days=7 * rng.randrange(18), hours=rng.choice([0, 1])
        )
        row = {
            column: rng.choice(values_by_type[dtype])
            for column, dtype in SOURCE_COLUMNS["gameweeks"].items()
            if dtype in values_by_type
        }
        row |= {
            "id": player_id,
            "first_name": [
                first_name,
                first_name,
                f"{first_name} Maria",
                first_name.upper(),
            ][player_id % 4],
            "second_name": second_name,
            "web_name": [second_name, first_name, "Nick"][player_id % 3],
            "team": CLUBS.get(club) if rng.random() < 0.97 else rng.choice(TEAMS),
            "code": 100 + player_id + (rng.random() < 0.005),
            "position": ["GK", "GKP", "DEF", "MID"][player_id % 4],
            "fixture": _skewed_choice(rng, fixtures),
            "opponent_team": rng.choice(TEAMS),
            "kickoff_time": kickoff,
            "date": kickoff.date() if rng.random() < 0.97 else date(1970, 1, 1),
            "round": rng.randint(1, 18),
            "minutes": rng.choice([0, 45, 90, 90]),
            "value": rng.choice([50, 50, 51, 49]),
            "threat": rng.choice([0.0, 7.0, 21.0, math.inf]),
            "transfers_in": rng.choice([0, 5, 2**31 - 1]),
        }
        row |= {
            column: None for column in row if column != "id" and rng.random() < 0.02
        }
        if rows and rng.random() < 0.1:
            row = dict(rng.choice(rows))
        loaded_at = parse_utc_timestamp(
            rng.choice(
                [
                    "2022-09-01",
                    "2022-10-01",
                    "2022-10-31 23:59:59",
                    "2022-11-01",
                    "2022-12-01",
                ]
            )
        )
        rows.append(row | {"row_seq": row_seq, "loaded_at": loaded_at})
    rows[0] |= {
        "row_seq": -(2**63),
        "date": date.min,
        "kickoff_time": parse_utc_timestamp("1969-12-31 23:59:59.5"),
    }
    rows[1] |= {"row_seq": 2**63 - 1, "date": date.max}
    return rows


def _generate_malformed_html(rng: random.Random) -> str:
    fragments = [
        *(
            "<html lang=en>",
            "<HTML LANG='de'>",
            "<nav>",
            "</nav>",
            "<h1>",
            "</H1>",
            "<b>",
            "<br>",
            "<p/>",
            "</div>",
        ),
        *(
            '<div class="x ad">',
            '<div class="Ad">',
            "<title>T &amp; C</title>",
            "</a>",
            "<a name=top>",
            "<a href>",
        ),
        *(
            '<a title="a > b" href="/p/q?r=1&amp;s=2">',
            "<A HREF='end/'>",
            "<a\nhref = bare>",
            "<a data-href='#'>",
        ),
        *(
            "<!-- <a href='/gone'>x</a> -->",
            "<script>'<h1>no</h1>'</script>",
            "<style>a>b{}</style>",
            "</i>",
        ),
        *(" text ", "caf&eacute;", "1 < 2", "&#x1F600;", "\n"),
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(40)))


def _generate_league_page(rng: random.Random) -> str:
    def generate_link() -> str:
        team_id = rng.randrange(8)
        href = f"/t{team_id}/startseite/verein/{team_id}/saison_id/2022"
        edge_case_links = [
            *(
                f'<a href="{href}"><img src="crest.png"></a>',
                '<a href="#">12</a>',
                f"<a href='{href}'>{OVERLONG_TEXT}</a>",
            ),
            *(
                "<a>bare</a>",
                '<a href="one/slash">One</a>',
                '<a href="none">None</a>',
                '<a href="#/a/b">Hash</a>',
            ),
        ]
        return (
            rng.choice(edge_case_links)
            if rng.random() < 0.3
            else f'<a href="{href}"> Team &amp; {team_id}</a>'
        )

    classes = ["hauptlink no-border-links"] * 5 + [
        "no-border-links hauptlink",
        "hauptlink",
    ]
    return "<table>" + "".join(
        f'<tr><td class="{rng.choice(classes)}">{generate_link()}{generate_link()}</td></tr>'
        for _ in range(5)
    )


def _generate_squad_page(rng: random.Random) -> str:
    player_ids = [_skewed_choice(rng, range(30)) for _ in range(12)]
    hrefs = [f"/p{player_id}/profil/spieler/{player_id}" for player_id in player_ids]
    hrefs += [
        "/two/slashes",
        "a/b/c/d",
        "/p1/profil/spieler/1/more",
        f"/{OVERLONG_TEXT}/profil/spieler/1",
    ]
    rng.shuffle(hrefs)
    player_links = [
        f'<span class="c show-for-small"><b><A HREF="{href}">P. {href[-2:]} </A></span>'
        for href in hrefs
    ]
    return (
        "".join(player_links)
        + f'<a href="/p{player_ids[0]}/verletzungen/spieler/{player_ids[0]}#list">x</a>'
    )


def _generate_injury_page(
    rng: random.Random, player_id: int, n_page_links: int | None
) -> str:
    first_name, second_name, club = _make_player_identity(player_id)
    profile_fragments = [
        f'<h1 class="data-header__headline-wrapper">\n<span>#9</span>\n {first_name} <strong>{second_name or ""}</strong></h1>',
        f'<div class="data-header__badge-container"><a href="/p/erfolge/spieler/{player_id}">c</a><a href="/x"></a></div>',
        f'<span class="data-header__club"><a title="Old">o</a><a title="{club}">c</a></span>',
        '<span itemprop="birthDate" class="data-header__content">\n Mar 4, 1992 (30) </span>',
        '<span class="data-header__content"><img title="A"><img title="Sud, Est"/></span>',
        f'<span itemprop="height">{rng.choice(["1,80 m", "m"])}</span>',
        *['<a class="data-header__content--highlight data-header__content"> 1\n2 </a>']
        * rng.randrange(4),
    ]

    def generate_table_row() -> str:
        injury = rng.choice(["<i>Knock</i> ", "Cut &amp; bruise", "Flu", OVERLONG_TEXT])
        cells = ["22/23", injury, f"Sep {rng.randint(1, 30)}, 2022"]
        cells += [
            rng.choice(["-", "Oct 2, 2022"]),
            "9 days",
            f"<span>{rng.randrange(9)}",
            "extra",
        ]
        return (
            "<TR>"
            + "".join(
                f"<td>{cell}</td>" for cell in cells[: rng.choice([6] * 8 + [0, 5, 7])]
            )
            + "</tr>"
        )

    headers = "".join(
        f"<th>\u00a0H {n} </th>" for n in range(rng.choice([6] * 6 + [0, 5, 7]))
    )
    table = f"<table><tr>{headers}</tr>{''.join(generate_table_row() for _ in range(rng.randrange(5)))}</table>"
    pagination = (
        ""
        if n_page_links is None
        else f'<ul class="a tm-pagination">{"<li><a>n</a>" * n_page_links}</ul>' * 2
    )
    next_player_link = f'<a href="{SITE}/p{player_id + 1}/verletzungen/spieler/{player_id + 1}">next</a>'
    profile_html = "".join(
        fragment for fragment in profile_fragments if rng.random() < 0.9
    )
    return (
        profile_html
        + pagination
        + next_player_link
        + rng.choice([table, table, table[:-8], table + table, ""])
    )


def _generate_fetches(rng: random.Random) -> list[dict]:
    page_factories = {
        f"{SITE}/{name}/startseite/wettbewerb/L1": lambda: _generate_league_page(rng)
        for name in "bBéａ😀"
    }
    page_factories |= {
        f"{SITE}/t{team_id}/startseite/verein/{team_id}": lambda: _generate_squad_page(
            rng
        )
        for team_id in range(7)
    }
    page_factories[f"{SITE}/t0/startseite/verein/0/saison_id/2022"] = (
        lambda: _generate_squad_page(rng)
    )
    for player_id in range(28):
        url, n_page_links = (
            f"{SITE}/p{player_id}/verletzungen/spieler/{player_id}",
            [5, None, None, None, 2, 0][player_id % 6],
        )
        for suffix in ["", "/page/1", "/page/3", "/page/4"] if n_page_links else [""]:
            page_factories[url + suffix] = (
                lambda player_id=player_id, n_page_links=n_page_links: _generate_injury_page(
                    rng, player_id, n_page_links
                )
            )
    urls = [
        *page_factories,
        *page_factories,
        *[f"{SITE}/p1/verletzungen/spieler/1"] * len(page_factories),
    ]
    return [
        {
            "page_id": page_id,
            "url": url,
            "fetched_at": parse_utc_timestamp(
                rng.choice(
                    ["2022-12-27 23:59:59.999999", "2022-12-28", "2022-12-28 00:05"]
                )
            ),
            "http_status": rng.choice([200] * 7 + [404, 503, None]),
            "html": page_factories[url]() if rng.random() < 0.95 else None,
        }
        for page_id, url in zip(rng.sample(range(1000), len(urls)), urls)
    ]
