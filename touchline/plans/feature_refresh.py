"""Refresh the stored feature table with new, corrected, rescheduled and voided match results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import CORE_MATCH_COLUMNS
from touchline.functions.outcomes import label_from_outcome
from touchline.functions.sql_text import format_identifiers, text_literal
from touchline.operators.lookup import materialize_lookup, broadcast_if_small
from touchline.plans.features import (
    AUDIT_TOLERANCE,
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    UNUSED_COLUMNS,
    RawTables,
    feature_rows,
    build_team_features,
)
from touchline.plans.lineups import (
    LINEUP_FEATURES,
    lineup_averages,
    with_lineup_features,
)
from touchline.plans.maintenance import MATCH_KEY, get_latest_versions
from touchline.sources.keyed_table import IS_REMOVED, KeyedTable
from touchline.sources.storage import materialize, materialize_columns, new_output_path
from touchline.sources.tables import read_table

STORED_COLUMNS = (*MATCH_KEY, *FEATURE_TABLE_COLUMNS)
COMPARED_COLUMNS = (*FEATURES, "outcome")


def recompute_feature_rows(
    stored: DataFrame, raw: RawTables, updates: DataFrame
) -> DataFrame:
    """Recompute the feature table after applying ``updates`` to the matches.

    One result can affect many rows through form, match eligibility and phase boundaries, so team
    features are fully recomputed. Line-up features are much more expensive but depend only on their
    own match; they are reused from ``stored`` unless the match is updated or new to the table.
    """
    latest_updates = materialize(
        get_latest_versions(updates).select(*CORE_MATCH_COLUMNS)
    )
    updated_keys = broadcast_if_small(latest_updates.select(*MATCH_KEY))
    source_matches = raw.league_matches.drop(*UNUSED_COLUMNS)
    details = source_matches.join(updated_keys, MATCH_KEY, "left_semi").drop(
        *set(CORE_MATCH_COLUMNS) - set(MATCH_KEY)
    )
    unchanged = source_matches.join(updated_keys, MATCH_KEY, "left_anti")
    matches = materialize_columns(
        unchanged.unionByName(latest_updates.join(details, MATCH_KEY, "left"))
    )

    reused_lineups = stored.select(*MATCH_KEY, *LINEUP_FEATURES).join(
        updated_keys, MATCH_KEY, "left_anti"
    )
    team_features = build_team_features(matches, raw.team_attributes)
    missing_keys = materialize_lookup(
        team_features.select(*MATCH_KEY).join(reused_lineups, MATCH_KEY, "left_anti")
    )
    to_recompute = materialize_columns(
        matches.join(missing_keys, MATCH_KEY, "left_semi")
    )
    new_lineups = lineup_averages(
        to_recompute, raw.players, raw.player_attributes
    ).select(*reused_lineups.columns)
    return with_lineup_features(
        team_features, reused_lineups.union(new_lineups)
    ).selectExpr(*STORED_COLUMNS)


def refresh_features(
    table: KeyedTable, raw: RawTables, updates: DataFrame
) -> DataFrame:
    """Apply inserts, updates and deletes to ``table`` in a single upsert and return the changes."""
    row_struct = f"struct({format_identifiers(FEATURE_TABLE_COLUMNS)})"
    stored = table.read()
    old = stored.selectExpr(*MATCH_KEY, f"{row_struct} AS old")
    new = recompute_feature_rows(stored, raw, updates).selectExpr(
        *MATCH_KEY, f"{row_struct} AS new"
    )
    changes = materialize(old.join(new, MATCH_KEY, "full").filter("NOT old <=> new"))
    table.upsert(
        changes.selectExpr(*MATCH_KEY, "new.*", f"new IS NULL AS {IS_REMOVED}")
    )
    return _explode_value_changes(changes)


def _explode_value_changes(changes: DataFrame) -> DataFrame:
    for version in ("old", "new"):
        features = F.expr(
            f"array({', '.join(f'double({version}.{name})' for name in FEATURES)})"
        )
        values = F.array_append(features, label_from_outcome().cast("double"))
        with_outcome = changes.withColumn("outcome", F.col(f"{version}.outcome"))
        changes = with_outcome.withColumn(version, F.when(F.isnotnull(version), values))

    name_literals = ", ".join(map(text_literal, COMPARED_COLUMNS))
    change_kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    is_unchanged = f"coalesce(abs(old_value - new_value) <= {AUDIT_TOLERANCE}, old_value <=> new_value)"
    return (
        changes.selectExpr(
            "*", f"posexplode(array({name_literals})) AS (place, column_name)"
        )
        .selectExpr(
            *MATCH_KEY,
            "column_name",
            f"{change_kind} AS change_kind",
            "old[place] AS old_value",
            "new[place] AS new_value",
        )
        .filter(f"change_kind <> 'changed' OR NOT {is_unchanged}")
    )


def refresh_feature_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature table from the update feed and return the changed values.

    Returns one row per feature or encoded outcome whose match was added or removed, or whose value
    changed beyond rounding error. The first run in ``out_dir`` initializes the table from the
    source matches.
    """
    raw = RawTables.read(spark, source_dir)
    table = KeyedTable(
        spark, f"{out_dir or new_output_path(spark, 'refresh')}/features", MATCH_KEY
    )
    if table.latest_version() is None:
        table.replace(feature_rows(raw, STORED_COLUMNS))
    return refresh_features(table, raw, read_table(spark, source_dir, "match_updates"))
