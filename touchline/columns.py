"""Groups of column names used in the football tables."""

from collections.abc import Iterable

SIDES = ("home", "away")
SLOTS = range(1, 12)

# The seven tactical attributes in a team snapshot.
TACTIC_COLUMNS = (
    "buildupplayspeed",
    "buildupplaypassing",
    "chancecreationpassing",
    "chancecreationshooting",
    "defencepressure",
    "defenceaggression",
    "defenceteamwidth",
)

# The 22 ratings in a player snapshot.
RATING_COLUMNS = (
    "overall_rating",
    "potential",
    "acceleration",
    "sprint_speed",
    "finishing",
    "crossing",
    "heading_accuracy",
    "dribbling",
    "stamina",
    "strength",
    "interceptions",
    "standing_tackle",
    "sliding_tackle",
    "long_passing",
    "short_passing",
    "ball_control",
    "long_shots",
    "shot_power",
    "curve",
    "free_kick_accuracy",
    "volleys",
    "penalties",
)

# All bookmakers in schema order, and those with enough odds coverage to use as model features.
BOOKMAKERS = ("b365", "bw", "iw", "lb", "ps", "wh", "sj", "vc", "gb", "bs")
SELECTED_BOOKMAKERS = ("b365", "bw", "iw", "lb", "wh", "vc")

# Reports that are only available after the match.
MATCH_REPORT_COLUMNS = (
    "goal",
    "shoton",
    "shotoff",
    "foulcommit",
    "card",
    "crosses",
    "corner",
    "possession",
)

# Core match attributes, excluding line-ups, reports and odds.
CORE_MATCH_COLUMNS = (
    "match_api_id",
    "league_id",
    "season",
    "stage",
    "match_date",
    "home_team_api_id",
    "away_team_api_id",
    "home_team_goal",
    "away_team_goal",
)


def prefix_with_sides(names: Iterable[str]) -> tuple[str, ...]:
    """Return all names prefixed with ``home_``, followed by all names prefixed with ``away_``."""
    names = tuple(names)
    return tuple(f"{side}_{name}" for side in SIDES for name in names)


def get_odds_columns(*bookmakers: str) -> tuple[str, ...]:
    """Return the home-win, draw and away-win odds column names for each bookmaker."""
    return tuple(
        f"{bookmaker}{outcome}" for bookmaker in bookmakers for outcome in "hda"
    )


PLAYER_SLOT_COLUMNS = prefix_with_sides(f"player_{slot}" for slot in SLOTS)
PLAYER_POSITION_COLUMNS = tuple(
    name
    for axis in "xy"
    for name in prefix_with_sides(f"player_{axis}{slot}" for slot in SLOTS)
)
ODDS_COLUMNS = get_odds_columns(*BOOKMAKERS)
SELECTED_ODDS_COLUMNS = get_odds_columns(*SELECTED_BOOKMAKERS)
