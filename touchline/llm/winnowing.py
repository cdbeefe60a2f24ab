"""Document fingerprinting by winnowing, using only Spark built-in functions.

Each k-gram of tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is
selected with its position, taking the rightmost on ties. Two texts that share ``k + window - 1``
consecutive tokens therefore share a selected hash, whose positions locate the match. See Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).

A fingerprint is a column expression over a single text, so it is computed in the scan stage.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.array_expressions import let

# Token patterns. Chinese and Japanese don't use spaces, so each character counts as a word.
WORD_PATTERN = r"[^\s\u2E80-\u9FFF]+|\S"
CHARACTER_PATTERN = r"\S"

_HASH_BITS = 64
# Appending to an array copies it, so restart the rolling hash after this many steps.
_STEPS_PER_ROLL = 16


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters: the noise threshold ``k``, the window size and the token pattern.

    Matches shorter than ``k`` tokens are noise; those of at least ``guarantee`` are always found.
    """

    k: int = 5
    window: int = 6
    token_pattern: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not (0 < self.k < _HASH_BITS and self.window > 0):
            raise ValueError(
                f"k must be from 1 to {_HASH_BITS - 1}, and the window at least 1"
            )

    @property
    def guarantee(self) -> int:
        """The number of consecutive shared tokens that guarantees a shared hash."""
        return self.k + self.window - 1

    def hashes(self, text: Column) -> Column:
        """Return the hash of each k-gram in a text, in order, ignoring case and whitespace."""
        tokens = F.regexp_extract_all(F.lower(text), F.lit(self.token_pattern), 0)
        token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
        return let(token_hashes, lambda values: rolling_hashes(values, self.k))

    def fingerprint(self, text: Column) -> Column:
        """Return each selected ``hash`` of a text with the ``position`` of its first token."""
        return let(self.hashes(text), lambda hashes: window_minima(hashes, self.window))


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, _HASH_BITS - bits)
    )


def rolling_hashes(values: Column, k: int) -> Column:
    """Return the cyclic polynomial hash of every ``k`` consecutive values.

    Each hash is derived from the previous one by rotating it one bit and XORing the outgoing and
    incoming values. A non-empty array shorter than ``k`` gets a single hash of all its values.
    """

    def update_hash(previous_hash: Column, delta: Column) -> Column:
        return _rotated(previous_hash, 1).bitwiseXOR(delta)

    def append_next_hash(hashes: Column, start: Column) -> Column:
        delta = _rotated(values[start - 1], k).bitwiseXOR(values[start + (k - 1)])
        return F.concat(hashes, F.array(update_hash(F.element_at(hashes, -1), delta)))

    def hash_segment(segment_start: Column) -> Column:
        seed_indices = F.sequence(
            segment_start, F.least(segment_start + k, F.size(values)) - 1
        )
        seed = F.aggregate(
            seed_indices,
            F.lit(0).cast("long"),
            lambda acc, i: update_hash(acc, values[i]),
        )
        starts = F.sequence(
            segment_start, F.least(segment_start + (_STEPS_PER_ROLL - 1), last_start)
        )
        return F.aggregate(
            F.slice(starts, 2, _STEPS_PER_ROLL), F.array(seed), append_next_hash
        )

    last_start = F.greatest(F.size(values) - k, F.lit(0))
    segment_hashes = F.transform(
        F.sequence(F.lit(0), last_start, F.lit(_STEPS_PER_ROLL)), hash_segment
    )
    return F.when(F.size(values) > 0, F.flatten(segment_hashes)).otherwise(
        F.array().cast("array<bigint>")
    )


def window_minima(hashes: Column, window_size: int) -> Column:
    """Return each window's rightmost minimum ``hash`` and its ``position``, once per position.

    A hash is selected if a full window fits between the nearest smaller hash on its left and the
    nearest smaller or equal one on its right. Fewer than ``window_size`` hashes form one window.
    """

    def count_steps_until(stop_condition: Callable[[int], Column]) -> Column:
        steps = F.when(F.coalesce(stop_condition(1), F.lit(True)), 0)
        for step in range(2, window_size):
            steps = steps.when(F.coalesce(stop_condition(step), F.lit(True)), step - 1)
        return steps.otherwise(window_size - 1)

    def select_if_minimum(value: Column, position: Column) -> Column:
        left_span = count_steps_until(
            lambda step: F.get(hashes, position - step) < value
        )
        right_span = count_steps_until(
            lambda step: F.get(hashes, position + step) <= value
        )
        entry = F.struct(value.alias("hash"), position.alias("position"))
        return F.when(
            left_span + right_span + 1 >= F.least(F.size(hashes), F.lit(window_size)),
            entry,
        )

    return F.array_compact(F.transform(hashes, select_if_minimum))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(first["hash"], second["hash"]))
    union_size = F.size(F.array_union(first["hash"], second["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(first: Column, second: Column) -> Column:
    """Return each ``hash`` shared by two fingerprints with its earliest position in each text."""

    def get_earliest_positions(fingerprint: Column) -> Column:
        def deduplicate_by_hash(entries: Column) -> Column:
            return F.filter(
                entries, lambda e, i: ~e["hash"].eqNullSafe(F.get(entries, i - 1).hash)
            )

        return F.map_from_entries(let(F.sort_array(fingerprint), deduplicate_by_hash))

    def build_match(
        hash_value: Column, first_pos: Column, second_pos: Column
    ) -> Column:
        entry = F.struct(
            first_pos.alias("in_first"),
            second_pos.alias("in_second"),
            hash_value.alias("hash"),
        )
        return F.when(first_pos.isNotNull() & second_pos.isNotNull(), entry)

    matches = F.map_values(
        F.map_zip_with(
            get_earliest_positions(first), get_earliest_positions(second), build_match
        )
    )
    return F.sort_array(F.array_compact(matches))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries, with hashes in hex."""
    entries = F.transform(
        fingerprint, lambda e: F.concat_ws(":", e["position"], F.hex(e["hash"]))
    )
    return F.array_join(entries, ",")


def with_fingerprint(
    docs_df: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, overwriting it if it exists.

    A null text or one without tokens gets an empty fingerprint; one with fewer than ``k`` tokens
    gets a single hash. Rows are processed independently, so identical texts get identical
    fingerprints regardless of other columns. Empty input gives empty output.
    """
    return docs_df.withColumn(output_col, settings.fingerprint(F.col(text_col)))
