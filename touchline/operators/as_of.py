"""Point-in-time (as-of) joins."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from touchline.functions.sql_text import quoted
from touchline.operators.reshape import union_all
from touchline.operators.windows import forward_fill


def as_of_join(
    events: DataFrame,
    snapshots: DataFrame,
    join_key: str,
    event_order: tuple[str, str],
    snapshot_order: tuple[str, str],
    columns: Sequence[str],
    packable_cols: Collection[str] = (),
    keep_packed: bool = False,
) -> DataFrame:
    """Join each event to the latest known values for its key, resolving each column independently.

    Both orders are (time, ID) column pairs. A snapshot is effective from its timestamp, inclusive.
    Ties are broken by highest ID, and a snapshot with a null timestamp precedes all events. The
    event ID is only used to distribute events with the same timestamp across tasks.
    ``packable_cols`` and ``keep_packed`` are passed to ``forward_fill``.

    Snapshots and events are unioned and forward-filled, which costs one shuffle of the combined
    rows. A range join would instead pair every event with every earlier snapshot.
    """

    def add_sort_keys(
        df: DataFrame, cols: Sequence[str], order: tuple[str, str], is_event: bool
    ):
        time, tiebreaker = map(quoted, order)
        return df.selectExpr(
            *map(quoted, cols),
            f"{time} AS _time",
            f"{is_event} AS _is_event",
            f"{tiebreaker} AS _tie",
        )

    history = union_all(
        [
            add_sort_keys(events, events.columns, event_order, is_event=True),
            add_sort_keys(
                snapshots, [join_key, *columns], snapshot_order, is_event=False
            ),
        ]
    )
    order = ["_time", "_is_event", "_tie"]
    # Avoid shuffling the event time or ID twice when a sort key already holds an exact copy.
    dtypes = dict(history.dtypes)
    aliases = {
        name: sort_key
        for name, sort_key in zip(event_order, ("_time", "_tie"))
        if dtypes.get(name) == dtypes[sort_key] and name not in (join_key, *columns)
    }
    filled = forward_fill(
        history.drop(*aliases), [join_key], order, columns, packable_cols, keep_packed
    )
    names = (
        n for n in dict.fromkeys([*history.columns, *filled.columns]) if n not in order
    )
    return filled.filter("_is_event").selectExpr(
        *(
            f"{aliases[name]} AS {quoted(name)}" if name in aliases else quoted(name)
            for name in names
        )
    )
