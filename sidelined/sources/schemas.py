"""The declared schema of every source, as a mapping of column names to SQL types."""

from __future__ import annotations

from collections.abc import Mapping

# The player profile fields on an injury page, and the cells in each row of its injury table.
PROFILE_FIELDS = (
    "site_id",
    "player",
    "dob",
    "height",
    "nationality",
    "int_caps",
    "int_goals",
    "current_club",
    "shirt_number",
)
INJURY_CELLS = ("season", "injury", "date_from", "date_until", "days", "games_missed")


def columns(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into an ordered mapping of column names to types."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


SOURCE_COLUMNS = {
    "pages": columns("page_id bigint, url string, html string"),
    "crawl_pages": columns(
        "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
    ),
    "raw_injuries": {
        "injury_id": "bigint",
        **dict.fromkeys(PROFILE_FIELDS + INJURY_CELLS, "string"),
        "upload_time": "timestamp",
    },
    "gameweeks": columns(
        """row_seq bigint, id bigint, first_name string, second_name string, web_name string, team string,
        code bigint, position string, fixture string, opponent_team string, was_home boolean,
        kickoff_time timestamp, date date, round int, team_h_score int, team_a_score int,
        total_points int, minutes int, goals_scored int, assists int, clean_sheets int, goals_conceded int,
        own_goals int, penalties_saved int, penalties_missed int, yellow_cards int, red_cards int, saves int,
        bonus int, bps int, influence double, creativity double, threat double, ict_index double, starts int,
        expected_goals double, expected_assists double, expected_goal_involvements double,
        expected_goals_conceded double, value int, transfers_balance int, selected double, transfers_in int,
        transfers_out int, loaded_at timestamp"""
    ),
    "player_prices": columns("code bigint, now_cost int"),
    "point_predictions": columns("player_id bigint, predicted_points double"),
    "club_aliases": columns("site_name string, short_name string"),
    "code_overrides": columns(
        "rule_id bigint, name_field string, name_value string, code bigint"
    ),
    "risk_overrides": columns("code bigint, injury_risk int"),
    "match_reviews": columns(
        "review_id bigint, site_id string, code bigint, queued_at timestamp, same_player boolean"
    ),
    "calendar_days": columns("date_actual date"),
}
