"""Incrementally update team form and head-to-head records from results that may arrive out of order.

Both need the last N matches per key, which no built-in streaming aggregate tracks with bounded
state. Each stored row therefore holds its own ``recent`` matches, and every micro-batch is
aggregated to the same schema and merged with the stored rows for its keys.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numeric import weighted_mean
from touchline.functions.outcomes import has_result
from touchline.functions.sql_text import format_identifiers
from touchline.operators.latest import last_n_rows
from touchline.operators.reshape import union_all
from touchline.plans.form import (
    APPEARANCE_ORDER,
    FORM_WINDOW_SIZE,
    FORM_INPUTS,
    FORM_WEIGHTS,
    HEAD_TO_HEAD_WINDOW_SIZE,
    MEETING_ORDER,
    TEAM_PAIR_KEY,
    to_meetings,
    to_team_appearances,
    with_head_to_head_rate,
)
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.reports import create_report_df
from touchline.sources.storage import new_output_path
from touchline.streaming.feeds import (
    FILES_PER_BATCH,
    catch_up,
    checkpoint_of,
    read_feed,
)


class RecentHistory(NamedTuple):
    """Tracks each key's row count and the ``values`` of its latest ``depth`` rows, newest first."""

    count_name: str
    order: Sequence[str]
    values: Sequence[str]
    depth: int

    def merge(self, table: KeyedTable, batch: DataFrame) -> DataFrame:
        """Return the count and ``recent`` array for each key in ``batch``, merged with stored history."""
        keys = table.keys
        entry_expr = f"array(struct({format_identifiers([*self.order, *self.values])})) AS recent"
        counts = batch.groupBy(*keys).agg(F.count("*").alias(self.count_name))
        partials = [
            counts,
            last_n_rows(batch, keys, self.order, self.depth).selectExpr(
                *keys, entry_expr
            ),
        ]
        if table.latest_version() is not None:
            stored = table.read_near(batch).select(*keys, self.count_name, "recent")
            partials.append(stored.join(counts, keys, "left_semi"))
        recent_expr = (
            f"slice(sort_array(flatten(collect_list(recent)), false), 1, {self.depth})"
        )
        return (
            union_all(partials)
            .groupBy(*keys)
            .agg(
                F.sum(self.count_name).alias(self.count_name),
                F.expr(recent_expr).alias("recent"),
            )
        )

    def track(
        self,
        stream: DataFrame,
        table: KeyedTable,
        compute_metrics: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert the merged history and the columns derived by ``compute_metrics`` into ``table``."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            table.upsert(compute_metrics(self.merge(table, batch)), batch_id)

        catch_up(
            stream.writeStream.foreachBatch(write_batch), checkpoint_of(table.path)
        )
        if table.latest_version() is None:
            empty_batch = create_report_df(table.spark, [], stream.schema)
            return compute_metrics(self.merge(table, empty_batch)).drop("recent")
        return table.read().drop("recent")


TEAM_HISTORY = RecentHistory(
    "appearances", APPEARANCE_ORDER, tuple(FORM_INPUTS.values()), FORM_WINDOW_SIZE
)
PAIR_HISTORY = RecentHistory(
    "meetings", MEETING_ORDER, ("home_win",), HEAD_TO_HEAD_WINDOW_SIZE
)


def _compute_current_form(teams: DataFrame) -> DataFrame:
    oldest_first = [
        F.get("recent", index) for index in reversed(range(FORM_WINDOW_SIZE))
    ]
    form_columns = {
        name: weighted_mean(
            [match[input_column] for match in oldest_first], FORM_WEIGHTS
        )
        for name, input_column in FORM_INPUTS.items()
    }
    return teams.withColumns(
        {"last_match_date": F.expr("recent[0].match_date"), **form_columns}
    )


def _compute_current_head_to_head(pairs: DataFrame) -> DataFrame:
    wins = F.expr("size(array_remove(recent.home_win, 0))")
    counts = pairs.withColumns({"h2h_wins_last3": wins, "h2h_nobs": F.size("recent")})
    return with_head_to_head_rate(counts)


def stream_team_form(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each team's form ahead of its next match, ignoring matches without a result."""
    results = read_feed(spark, source_dir, "league_matches", files_per_batch).filter(
        has_result()
    )
    table = KeyedTable(
        spark, f"{out_dir or new_output_path(spark, 'stream')}/team_form", ["team_id"]
    )
    return TEAM_HISTORY.track(
        to_team_appearances(results), table, _compute_current_form
    )


def stream_head_to_head(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each team pair's record ahead of its next meeting, ignoring matches without a result."""
    results = read_feed(spark, source_dir, "league_matches", files_per_batch).filter(
        has_result()
    )
    meetings = to_meetings(results).select(*TEAM_PAIR_KEY, *MEETING_ORDER, "home_win")
    table = KeyedTable(
        spark,
        f"{out_dir or new_output_path(spark, 'stream')}/head_to_head",
        TEAM_PAIR_KEY,
    )
    return PAIR_HISTORY.track(meetings, table, _compute_current_head_to_head)
