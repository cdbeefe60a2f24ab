"""Table maintenance: match upserts, incremental form refreshes and yearly form backfills."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import CORE_MATCH_COLUMNS
from touchline.concurrency import run_concurrently
from touchline.functions.seasons import season_start_year
from touchline.functions.sql_text import format_identifiers
from touchline.operators.latest import latest_rows
from touchline.operators.lookup import materialize_lookup, broadcast_if_small
from touchline.operators.reshape import union_all
from touchline.operators.windows import lead_in_rows
from touchline.plans.form import (
    APPEARANCE_ORDER,
    FORM_COLUMNS,
    FORM_WINDOW_SIZE,
    FORM_KEY,
    to_team_appearances,
    with_form,
)
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.reports import create_report_df
from touchline.sources.storage import list_names, materialize, new_output_path
from touchline.sources.tables import read_table, store_table

MATCH_KEY = ["match_api_id"]
VERSION_ORDER = ("changed_at", "update_id")
VERSIONED_MATCH_COLUMNS = (*CORE_MATCH_COLUMNS, "update_id", "changed_at")
FORM_VALUE_COLUMNS = tuple(column for column in FORM_COLUMNS if column not in FORM_KEY)
PERIOD_COLUMN = "period_year"
FORM_BY_YEAR_SCHEMA = """
    match_api_id bigint, side string, period_year int, team_id bigint, match_date timestamp_ntz,
    wins_last5 double, avg_gs_last5 double, avg_gc_last5 double
"""


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each match. Handles late and duplicate rows, batch or streaming."""
    return latest_rows(
        updates.select(*VERSIONED_MATCH_COLUMNS), MATCH_KEY, VERSION_ORDER
    )


def to_initial_versions(matches: DataFrame) -> DataFrame:
    """Convert source matches to the versioned table schema, marked as not yet updated."""
    return matches.selectExpr(
        *CORE_MATCH_COLUMNS,
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "'untouched' AS origin",
    )


def merge_match_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert the latest update for each match, unless the stored version is the same or newer."""
    version_expr = f"struct({format_identifiers(VERSION_ORDER)})"
    stored_versions = table.read().selectExpr(
        *MATCH_KEY, f"{version_expr} AS stored_version", "origin"
    )
    is_source_match = "origin IN ('untouched', 'updated')"
    table.upsert(
        get_latest_versions(updates)
        .join(stored_versions, MATCH_KEY, "left")
        .filter(f"stored_version.changed_at IS NULL OR {version_expr} > stored_version")
        .selectExpr(
            *VERSIONED_MATCH_COLUMNS,
            f"IF({is_source_match}, 'updated', 'inserted') AS origin",
        )
    )


def get_affected_appearances(
    stored_form: DataFrame, matches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return all current appearances of teams in the old or new version of an updated match."""
    latest_updates = materialize(
        get_latest_versions(updates).select(*CORE_MATCH_COLUMNS)
    )
    updated_keys = broadcast_if_small(latest_updates.select(*MATCH_KEY))
    current = union_all(
        [
            matches.select(*CORE_MATCH_COLUMNS).join(
                updated_keys, MATCH_KEY, "left_anti"
            ),
            latest_updates,
        ]
    )
    before_and_after = stored_form.join(
        updated_keys, MATCH_KEY, "left_semi"
    ), to_team_appearances(latest_updates)
    affected_teams = union_all(
        df.select("team_id") for df in before_and_after
    ).distinct()
    return to_team_appearances(current).join(
        materialize_lookup(affected_teams), "team_id", "left_semi"
    )


def compute_form_changes(
    stored_form: DataFrame, matches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the form rows added or changed by the updates, with their ``change_kind``.

    Form is recomputed only for the affected teams.
    """
    appearances = materialize(get_affected_appearances(stored_form, matches, updates))
    values_expr = f"struct({format_identifiers(FORM_VALUE_COLUMNS)})"
    return (
        with_form(appearances)
        .join(
            stored_form.selectExpr(*FORM_KEY, f"{values_expr} AS stored"),
            list(FORM_KEY),
            "left",
        )
        .filter(f"NOT {values_expr} <=> stored")
        .selectExpr(
            *FORM_COLUMNS, "IF(stored IS NULL, 'added', 'changed') AS change_kind"
        )
    )


def refresh_form(
    table: KeyedTable, matches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally refresh the form table from match updates and return the upserted rows."""
    changes = materialize(compute_form_changes(table.read(), matches, updates))
    table.upsert(changes.drop("change_kind"))
    return changes


class FormBackfill:
    """Resumable backfill of a form table with one partition per July-to-June period.

    A partition counts as finished only once it is fully written. While it is being rebuilt,
    its previous version remains readable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def finished_periods(self) -> list[int]:
        """Return the fully written periods in ascending order."""
        prefix = f"{PERIOD_COLUMN}_"
        dir_names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        periods = sorted(int(name.removeprefix(prefix)) for name in dir_names)
        return [
            period
            for period in periods
            if self._part(period).latest_version() is not None
        ]

    def run(self, matches: DataFrame, redo: Collection[int] = ()) -> list[int]:
        """Backfill unfinished periods and those in ``redo``, oldest first; return those periods.

        Appearances are first staged by period, along with a lookback of each team's previous five
        appearances. Each period then reads only its own partition instead of all earlier history.
        """
        appearances = to_team_appearances(matches).withColumn(
            PERIOD_COLUMN, season_start_year("match_date")
        )
        periods = {
            row[PERIOD_COLUMN]
            for row in appearances.select(PERIOD_COLUMN).distinct().collect()
        }
        pending = sorted(periods - set(self.finished_periods()).difference(redo))
        if pending:
            staged = self._stage(appearances, pending)
            for period in pending:
                self.store_period(period, staged.filter(F.col(PERIOD_COLUMN) == period))
        return pending

    def store_period(self, period: int, appearances: DataFrame) -> None:
        """Compute and write one period's form. ``appearances`` must include the lookback rows."""
        form = with_form(appearances).filter(season_start_year("match_date") == period)
        self._part(period).replace(
            form.select(*FORM_KEY, PERIOD_COLUMN, *FORM_VALUE_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the rows of all finished periods."""
        partitions = [self._part(period) for period in self.finished_periods()]
        if not partitions:
            return create_report_df(self.spark, [], FORM_BY_YEAR_SCHEMA)
        return union_all(run_concurrently(self.spark, KeyedTable.read, partitions))

    def _stage(self, appearances: DataFrame, periods: Sequence[int]) -> DataFrame:
        lookback = lead_in_rows(
            appearances, ["team_id"], PERIOD_COLUMN, APPEARANCE_ORDER, FORM_WINDOW_SIZE
        )
        staging_df = union_all([appearances, lookback]).filter(
            F.col(PERIOD_COLUMN).isin(list(periods))
        )
        return store_table(
            staging_df,
            new_output_path(self.spark, "backfill"),
            "appearances",
            [PERIOD_COLUMN],
        )

    def _part(self, period: int) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{PERIOD_COLUMN}_{period}", FORM_KEY)


def upsert_match_updates(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert results, corrections and new matches into the match table and return it.

    The first run in ``out_dir`` initialises the table from the source matches.
    """
    table = KeyedTable(
        spark, f"{out_dir or new_output_path(spark, 'upsert')}/matches", MATCH_KEY
    )
    if table.latest_version() is None:
        table.replace(
            to_initial_versions(read_table(spark, source_dir, "league_matches"))
        )
    merge_match_updates(table, read_table(spark, source_dir, "match_updates"))
    return table.read()


def refresh_form_after_updates(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the form table from the update feed and return the added or changed rows.

    The first run in ``out_dir`` initialises the table with form computed from the source matches.
    """
    matches = read_table(spark, source_dir, "league_matches")
    table = KeyedTable(
        spark, f"{out_dir or new_output_path(spark, 'refresh')}/form", FORM_KEY
    )
    if table.latest_version() is None:
        table.replace(with_form(to_team_appearances(matches)).select(*FORM_COLUMNS))
    return refresh_form(table, matches, read_table(spark, source_dir, "match_updates"))


def backfill_form_by_year(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    redo: Collection[int] = (),
) -> DataFrame:
    """Backfill the form table by July-to-June period, resuming any interrupted run in ``out_dir``.

    ``redo`` lists the start years of finished periods to rebuild.
    """
    backfill = FormBackfill(
        spark, f"{out_dir or new_output_path(spark, 'backfill')}/form_by_year"
    )
    backfill.run(read_table(spark, source_dir, "league_matches"), redo)
    return backfill.read()
