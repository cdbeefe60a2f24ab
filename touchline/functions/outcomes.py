"""Match outcome expressions, from the home team's perspective."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted

# Each outcome's index is its class label.
OUTCOMES = ("Loss", "Draw", "Win")
LABELS = tuple(range(len(OUTCOMES)))
LOSS, DRAW, WIN = LABELS
PROBABILITY_COLUMNS = ("p_loss", "p_draw", "p_win")


def label_from_goals() -> Column:
    """Derive the class label from the score. A match with a null goal count is labelled a loss."""
    return F.expr(f"""tinyint(CASE WHEN home_team_goal > away_team_goal THEN {WIN}
                         WHEN home_team_goal = away_team_goal THEN {DRAW}
                         ELSE {LOSS} END)""")


def outcome_from_goals() -> Column:
    """Return the match outcome as a string."""
    return F.get(F.lit(list(OUTCOMES)), label_from_goals())


def label_from_outcome() -> Column:
    """Encode ``outcome`` as a class label. An unknown or null value fails the job."""
    cases = " ".join(
        f"WHEN '{outcome}' THEN {label}" for label, outcome in enumerate(OUTCOMES)
    )
    error_sql = "raise_error(concat('unknown outcome: ', coalesce(outcome, 'null')))"
    return F.expr(f"tinyint(CASE outcome {cases} ELSE {error_sql} END)")


def outcome_flags(label_col: str = "label") -> dict[str, Column]:
    """One-hot encode the label as ``is_loss``, ``is_draw`` and ``is_win``."""
    return {
        f"is_{outcome.lower()}": F.expr(f"int({quoted(label_col)} = {label})")
        for label, outcome in enumerate(OUTCOMES)
    }


def win_flag(goals_for_col: str, goals_against_col: str) -> Column:
    """Return 1 for a win and 0 otherwise, including when either goal count is null."""
    return F.expr(f"IF({quoted(goals_for_col)} > {quoted(goals_against_col)}, 1, 0)")


def has_result() -> Column:
    """Check whether both goal counts are non-null."""
    return F.expr("home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL")
