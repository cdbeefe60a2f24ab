"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from touchline.columns import (
    ODDS_COLUMNS,
    PLAYER_POSITION_COLUMNS,
    PLAYER_SLOT_COLUMNS,
    RATING_COLUMNS,
    MATCH_REPORT_COLUMNS,
    TACTIC_COLUMNS,
)

ID_TYPE = LongType()
COUNT_TYPE = IntegerType()
NUMBER_TYPE = DoubleType()
TEXT = StringType()
TIME_TYPE = TimestampNTZType()


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "countries": _schema(id=ID_TYPE, country_name=TEXT),
    "leagues": _schema(id=ID_TYPE, country_id=ID_TYPE, league_name=TEXT),
    "teams": _schema(
        id=ID_TYPE, team_api_id=ID_TYPE, team_long_name=TEXT, team_short_name=TEXT
    ),
    "team_attributes": _schema(
        id=ID_TYPE,
        team_api_id=ID_TYPE,
        attr_date=TIME_TYPE,
        **dict.fromkeys(TACTIC_COLUMNS, NUMBER_TYPE),
    ),
    "players": _schema(
        id=ID_TYPE,
        player_api_id=ID_TYPE,
        player_name=TEXT,
        birthday=TIME_TYPE,
        height=NUMBER_TYPE,
        weight=NUMBER_TYPE,
    ),
    "player_attributes": _schema(
        id=ID_TYPE,
        player_api_id=ID_TYPE,
        attr_date=TIME_TYPE,
        preferred_foot=TEXT,
        work_rate=TEXT,
        **dict.fromkeys(RATING_COLUMNS, NUMBER_TYPE),
    ),
    "league_matches": _schema(
        id=ID_TYPE,
        country_id=ID_TYPE,
        league_id=ID_TYPE,
        season=TEXT,
        stage=COUNT_TYPE,
        match_date=TIME_TYPE,
        match_api_id=ID_TYPE,
        home_team_api_id=ID_TYPE,
        away_team_api_id=ID_TYPE,
        home_team_goal=COUNT_TYPE,
        away_team_goal=COUNT_TYPE,
        **dict.fromkeys(PLAYER_POSITION_COLUMNS, NUMBER_TYPE),
        **dict.fromkeys(PLAYER_SLOT_COLUMNS, ID_TYPE),
        **dict.fromkeys(MATCH_REPORT_COLUMNS, TEXT),
        **dict.fromkeys(ODDS_COLUMNS, NUMBER_TYPE),
    ),
    "match_updates": _schema(
        update_id=ID_TYPE,
        changed_at=TIME_TYPE,
        match_api_id=ID_TYPE,
        league_id=ID_TYPE,
        season=TEXT,
        stage=COUNT_TYPE,
        match_date=TIME_TYPE,
        home_team_api_id=ID_TYPE,
        away_team_api_id=ID_TYPE,
        home_team_goal=COUNT_TYPE,
        away_team_goal=COUNT_TYPE,
    ),
    "player_lines": _schema(
        line_id=ID_TYPE, file_name=TEXT, line_no=COUNT_TYPE, line_text=TEXT
    ),
    "forecasts": _schema(
        forecast_id=ID_TYPE,
        model_name=TEXT,
        match_api_id=ID_TYPE,
        scored_at=TIME_TYPE,
        pick=COUNT_TYPE,
        p_loss=NUMBER_TYPE,
        p_draw=NUMBER_TYPE,
        p_win=NUMBER_TYPE,
    ),
    "search_trials": _schema(
        trial_id=ID_TYPE,
        search_id=ID_TYPE,
        model_name=TEXT,
        config_no=COUNT_TYPE,
        fold=COUNT_TYPE,
        params=TEXT,
        score=NUMBER_TYPE,
    ),
    "events": _schema(
        event_id=ID_TYPE,
        ts=TIME_TYPE,
        user_id=ID_TYPE,
        event_type=TEXT,
        value=NUMBER_TYPE,
        props=TEXT,
    ),
}

# Tables from the source database. The remaining schemas describe feeds and logs.
SOURCE_TABLES = (
    "countries",
    "leagues",
    "teams",
    "team_attributes",
    "players",
    "player_attributes",
    "league_matches",
)
