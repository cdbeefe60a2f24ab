"""Date and season expressions, and the season-based train/validation/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted

FIRST_MONTH_OF_SEASON = 7
DAYS_PER_YEAR = 365

# Seasons in each split. Later seasons are held out to prevent temporal leakage.
SPLIT_SEASONS = {
    "train": (
        "2008/2009",
        "2009/2010",
        "2010/2011",
        "2011/2012",
        "2012/2013",
        "2013/2014",
    ),
    "val": ("2014/2015",),
    "test": ("2015/2016",),
}
SPLITS = tuple(SPLIT_SEASONS)


def season_start_year(date_col: str) -> Column:
    """Return the start year of the July-to-June season containing the date."""
    date_col = quoted(date_col)
    return F.expr(
        f"year({date_col}) - IF(month({date_col}) < {FIRST_MONTH_OF_SEASON}, 1, 0)"
    )


def season_from_date(date_col: str) -> Column:
    """Return the season containing the date, formatted like ``2012/2013``."""
    start_year = season_start_year(date_col)
    return _format_season(start_year, start_year + 1)


def previous_season(season_col: str) -> Column:
    """Decrement both years of a season; return null unless it is formatted like ``2012/2013``."""
    start_year, end_year = (
        F.substring(season_col, pos, 4).try_cast("int") - 1 for pos in (1, 6)
    )
    return F.when(
        F.col(season_col).rlike(r"\A[0-9]{4}/[0-9]{4}\z"),
        _format_season(start_year, end_year),
    )


def _format_season(start_year: Column, end_year: Column) -> Column:
    return F.concat(start_year.cast("string"), F.lit("/"), end_year.cast("string"))


def in_splits(*splits: str) -> Column:
    """Check whether ``season`` belongs to any of the splits. Supports predicate pushdown."""
    return F.col("season").isin(
        [season for split in splits for season in SPLIT_SEASONS[split]]
    )


def split_from_season() -> Column:
    """Return the split that ``season`` belongs to, or null if there is none."""
    return F.coalesce(*(F.when(in_splits(split), split) for split in SPLITS))


def age_in_years(birthday_col: str, date_col: str) -> Column:
    """Compute age as elapsed days divided by 365, flooring both the days and the result."""
    interval = f"({quoted(date_col)} - {quoted(birthday_col)})"
    truncated_days = f"extract(DAY FROM {interval})"
    days = (
        f"{truncated_days} - IF({interval} < INTERVAL '1' DAY * {truncated_days}, 1, 0)"
    )
    return F.expr(f"floor(({days}) / {DAYS_PER_YEAR})")


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp, regardless of the session time zone."""
    day = F.col(timestamp_col).cast("date")
    return F.date_sub(day, F.weekday(day))
