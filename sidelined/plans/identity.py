"""Entity resolution: match scraped players to the game's player codes by name and club."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from sidelined.functions.numbers import total
from sidelined.functions.text import normalize_letters, is_present
from sidelined.operators.fuzzy import match_within_two_edits
from sidelined.operators.graph import connected_components
from sidelined.operators.joins import lookup_join
from sidelined.operators.matching import (
    apply_overrides,
    cascade_match,
    prune_index,
    build_match_index,
    match_indexed,
    with_first_pass,
    with_winning_rule,
)
from sidelined.operators.rows import first_per_key
from sidelined.plans.cleaning import clean_injuries
from sidelined.storage import materialize

PLAYER_KEY = ["first_name", "second_name", "team"]

# Join keys for each match pass (scraped column -> roster column), from strictest to loosest.
MATCH_PASSES = (
    {"first_name": "first_name", "second_name": "second_name", "team": "team"},
    {"second_name": "web_name", "team": "team"},
    {"first_name": "web_name", "team": "team"},
)
# Columns that a manual override rule can match on.
OVERRIDE_FIELDS = ("first_name", "second_name")

_NAME_KEY = ["key_kind", "team", "name_1", "name_2"]


def build_roster(gameweeks: DataFrame) -> DataFrame:
    """Return the distinct name and team combinations for each player code."""
    coded_rows = gameweeks.dropna(subset="code")
    return coded_rows.select(
        "first_name", "second_name", "web_name", "team", "code"
    ).distinct()


def assign_codes(
    cleaned: DataFrame,
    game_roster: DataFrame,
    code_overrides: DataFrame,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add ``code`` and ``match_pass`` to cleaned injuries, returning one row per matching roster row.

    ``cleaned`` is scanned twice; the first scan reads only the name and club columns.
    """
    players = _with_team(cleaned)
    roster = materialize(game_roster)
    override_transform = _make_override_transform(code_overrides)
    return cascade_match(
        players,
        roster,
        MATCH_PASSES,
        ["code"],
        keep_unmatched=keep_unmatched,
        amend=override_transform,
    )


def build_roster_index(game_roster: DataFrame) -> DataFrame:
    """Index roster codes by the join keys of every match pass."""
    return build_match_index(game_roster, MATCH_PASSES, ["code"])


def assign_codes_to_batch(
    cleaned: DataFrame, index: DataFrame, code_overrides: DataFrame
) -> DataFrame:
    """Like ``assign_codes``, for a small persisted batch and a persisted roster index. Keeps unmatched rows."""
    players = _with_team(cleaned)
    pruned_index = materialize(prune_index(players, index, MATCH_PASSES))
    return match_indexed(
        players,
        pruned_index,
        MATCH_PASSES,
        keep_unmatched=True,
        amend=_make_override_transform(code_overrides),
    )


def _make_override_transform(
    code_overrides: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    return partial(
        apply_overrides, rules=code_overrides, target="code", fields=OVERRIDE_FIELDS
    )


def unmatched_players(cleaned: DataFrame, game_roster: DataFrame) -> DataFrame:
    """Return players with no roster match, with their row count, total games missed and the reason."""
    players = (
        _with_team(cleaned)
        .groupBy(*PLAYER_KEY)
        .agg(count("*").alias("row_count"), total("games_missed"))
    )
    match_results = with_first_pass(players, game_roster, MATCH_PASSES)
    reason = when(col("team").isNull(), "no_club").otherwise("no_name_match")
    return match_results.where(col("match_pass").isNull()).select(
        *players.columns, reason.alias("reason")
    )


def compute_match_rates(cleaned: DataFrame, game_roster: DataFrame) -> DataFrame:
    """Compute each club's match rate and the number of scraped players matched in each pass."""
    match_results = with_first_pass(
        _with_team(cleaned).select(*PLAYER_KEY).distinct(), game_roster, MATCH_PASSES
    )
    pass_counts = [
        count_if(col("match_pass") == n).alias(f"pass_{n}")
        for n in range(1, len(MATCH_PASSES) + 1)
    ]
    return match_results.groupBy("team").agg(
        count("*").alias("players"),
        *pass_counts,
        count_if(col("match_pass").isNull()).alias("unmatched"),
        (count("match_pass") / count("*")).alias("match_rate"),
    )


def find_ambiguous_keys(game_roster: DataFrame) -> DataFrame:
    """Return the name keys that would join one injury row to multiple roster rows."""
    key_stats = (
        _build_name_keys(game_roster, "code", display_names=["web_name"])
        .groupBy(*_NAME_KEY)
        .agg(
            count("*").alias("roster_rows"),
            count_distinct("code").alias("codes"),
            F.min("code").alias("min_code"),
            F.max("code").alias("max_code"),
        )
    )
    return key_stats.where(col("roster_rows") > 1)


def audit_overrides(
    cleaned: DataFrame, game_roster: DataFrame, code_overrides: DataFrame
) -> DataFrame:
    """Count the matched players each override rule applies to, decides and recodes, and add a ``verdict``.

    A rule is ``unused`` if it applies to no player, ``shadowed`` if later rules always take precedence, ``redundant``
    if matching already yields its code, ``too_broad`` if it assigns one code to multiple players, otherwise ``useful``.
    """
    matches = cascade_match(
        _with_team(cleaned).select(*PLAYER_KEY).distinct(),
        game_roster,
        MATCH_PASSES,
        ["code"],
    )
    unique_code = when(F.min("code") == F.max("code"), F.min("code"))
    players = matches.groupBy(*PLAYER_KEY).agg(unique_code.alias("only_code"))
    players_with_rule = materialize(
        with_winning_rule(players, code_overrides, "code", OVERRIDE_FIELDS).dropna(
            subset="rule"
        )
    )

    rule_key = ["name_field", "name_value"]
    hit_counts = (
        players_with_rule.unpivot([], list(OVERRIDE_FIELDS), *rule_key)
        .groupBy(*rule_key)
        .agg(count("*").alias("players_hit"))
    )
    decided_counts = players_with_rule.groupBy(
        col("rule.rule_id").alias("rule_id")
    ).agg(
        count("*").alias("players_decided"),
        count_if(~col("only_code").eqNullSafe(col("rule.code"))).alias(
            "players_recoded"
        ),
    )
    verdict = (
        when(col("players_hit") == 0, "unused")
        .when(col("players_decided") == 0, "shadowed")
        .when(col("players_recoded") == 0, "redundant")
        .when(col("players_decided") > 1, "too_broad")
        .otherwise("useful")
    )
    return (
        lookup_join(
            lookup_join(code_overrides, hit_counts, rule_key),
            decided_counts,
            ["rule_id"],
        )
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def suggest_fuzzy_matches(cleaned: DataFrame, game_roster: DataFrame) -> DataFrame:
    """Suggest a code for each unmatched player from the closest name on the same team, within edit distance 2.

    The comparison ignores case, accents, spaces and punctuation. ``game_roster`` is scanned twice.
    """

    def with_normalized_name(df: DataFrame, output_column: str) -> DataFrame:
        normalized = df.withColumn(
            output_column, normalize_letters(concat_ws("", "first_name", "second_name"))
        )
        return materialize(normalized.where(col(output_column) != ""))

    unmatched = with_normalized_name(
        unmatched_players(cleaned, game_roster)
        .select(*PLAYER_KEY)
        .dropna(subset="team"),
        "written",
    )
    candidates = with_normalized_name(
        game_roster.select(*PLAYER_KEY, "code").dropna(subset="team"), "listed"
    )
    fuzzy_matches = match_within_two_edits(
        unmatched, candidates, "written", "listed", ["team"]
    )
    by_distance = (
        lookup_join(
            candidates.select("team", "listed", "code"),
            fuzzy_matches,
            ["team", "listed"],
            "inner",
        )
        .groupBy("team", "written", "distance")
        .agg(F.min("code").alias("code"), count_distinct("code").alias("tied_codes"))
    )
    nearest = first_per_key(by_distance, ["team", "written"], ["distance"])
    return lookup_join(unmatched, nearest, ["team", "written"], "inner").select(
        *PLAYER_KEY, "code", "distance", "tied_codes"
    )


def build_identity_clusters(
    raw: DataFrame, club_aliases: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """Assign each code to a cluster of codes and site ids connected by shared names or game ids.

    Codes that share a key are linked to their minimum code rather than pairwise, so a common name
    adds only one edge per player.
    """
    game_players = materialize(
        gameweeks.dropna(subset="code")
        .select("id", "code", "web_name", *PLAYER_KEY)
        .distinct()
    )
    scraped = clean_injuries(
        raw.where(is_present(col("site_id"))), club_aliases, keep=["site_id"]
    )
    site_players = _with_team(scraped).select("site_id", *PLAYER_KEY).distinct()

    code_names = _drop_incomplete_keys(
        _build_name_keys(game_players, "code", display_names=["web_name"])
    )
    site_names = _drop_incomplete_keys(
        _build_name_keys(
            site_players, "site_id", display_names=["first_name", "second_name"]
        )
    )
    min_code_per_name = code_names.groupBy(*_NAME_KEY).agg(F.min("code").alias("code"))
    site_links = materialize(
        lookup_join(site_names, min_code_per_name, _NAME_KEY, "inner", null_safe=True)
    )

    # Codes that share a name are linked only if a scraped player also has that name.
    matched_names = site_links.select(*_NAME_KEY, col("code").alias("dst")).distinct()
    name_edges = lookup_join(
        code_names, matched_names, _NAME_KEY, "inner", null_safe=True
    ).selectExpr("code AS src", "dst")
    edges = name_edges.union(_build_edges_to_min_code(game_players, ["id"])).union(
        _build_edges_to_min_code(site_links, ["site_id"])
    )
    components = connected_components(edges)

    site_codes = site_links.groupBy("site_id").agg(F.min("code").alias("code"))
    grouped_by_code = (
        game_players.select("code")
        .unionByName(site_codes, allowMissingColumns=True)
        .groupBy("code")
    )
    assignments = lookup_join(
        grouped_by_code.agg(count("site_id").alias("site_ids")),
        components,
        {"code": "node"},
    )
    assignments = materialize(
        assignments.withColumn("component", coalesce("component", "code"))
    )
    clusters = assignments.groupBy("component").agg(
        F.min("code").alias("cluster_code"),
        count("*").alias("codes"),
        total("site_ids"),
    )
    return lookup_join(assignments.drop("site_ids"), clusters, ["component"]).drop(
        "component"
    )


def _with_team(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumnRenamed("current_club", "team")


def _build_name_keys(
    players: DataFrame, id_column: str, display_names: Sequence[str]
) -> DataFrame:
    """Explode each player into a full-name key plus one key per ``display_names`` column."""

    def build_key(kind: str, name_1: Column, name_2: Column) -> Column:
        return struct(
            lit(kind).alias("key_kind"), name_1.alias("name_1"), name_2.alias("name_2")
        )

    keys = [
        build_key("web_name", col(name), lit(None).cast("string"))
        for name in display_names
    ]
    keys.append(build_key("full_name", col("first_name"), col("second_name")))
    return players.select(id_column, "team", inline(array(*keys)))


def _drop_incomplete_keys(name_keys: DataFrame) -> DataFrame:
    is_complete = (col("key_kind") == "web_name") | col("name_2").isNotNull()
    return name_keys.dropna(subset=["team", "name_1"]).where(is_complete)


def _build_edges_to_min_code(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build an edge from each code to the minimum code with the same ``group_keys`` values."""
    min_codes = df.groupBy(*group_keys).agg(F.min("code").alias("dst"))
    return lookup_join(df, min_codes, group_keys, null_safe=True).select(
        col("code").alias("src"), "dst"
    )
