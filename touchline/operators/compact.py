"""Reduce shuffle size by byte-packing doubles that are mostly small integers, such as ratings."""

from collections.abc import Callable, Collection, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.functions.sql_text import format_identifiers, quoted

UNPACKED_COLUMN = "_unpacked"
_BYTES_PER_WORD = 8


class Packing(NamedTuple):
    """Packs each of the ``columns`` into one byte that encodes null or an integer from 1 to 255.

    Any other value makes its word null, and the row's values fall back to ``UNPACKED_COLUMN``.
    """

    columns: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, packable_cols: Collection[str]) -> "Packing":
        """Create a packing for the double columns in ``packable_cols``."""
        return cls(
            sorted(
                name
                for name, dtype in df.dtypes
                if name in packable_cols and dtype == "double"
            )
        )

    @property
    def words(self) -> dict[str, Sequence[str]]:
        """Mapping from each word column to its source columns, least significant byte first."""
        return {
            f"_word{n}": cols
            for n, cols in enumerate(batched(self.columns, _BYTES_PER_WORD))
        }

    @property
    def carriers(self) -> list[str]:
        """Names of the word and fallback columns that replace the source columns."""
        return [*self.words, UNPACKED_COLUMN]

    def with_carriers(self, df: DataFrame) -> DataFrame:
        """Add the word and fallback columns, unless an earlier step already added them."""
        if UNPACKED_COLUMN in df.columns:
            return df
        # Repeating a word's expression triggers subexpression elimination, which computes it once
        # in its own generated method. One method for all words would be too large for the JVM to
        # compile.
        packed = [f"{_word(names)} AS {word}" for word, names in self.words.items()]
        needs_fallback = " OR ".join(
            f"({_word(names)}) IS NULL" for names in self.words.values()
        )
        fallback = f"IF({needs_fallback}, array({format_identifiers(self.columns)}), NULL) AS {UNPACKED_COLUMN}"
        return df.selectExpr("*", *packed, fallback)

    def unpacked(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Select ``output_cols``, decoding packed values from the word and fallback columns."""
        exprs = {name: quoted(name) for name in output_cols}
        codes = []
        for index, name in enumerate(self.columns):
            (word, byte_offset), code = divmod(index, _BYTES_PER_WORD), f"_code{index}"
            codes.append(f"shiftright(_word{word}, {8 * byte_offset}) & 255 AS {code}")
            exprs[name] = (
                f"IF({code} > 0, {code}, get({UNPACKED_COLUMN}, {index})) AS {quoted(name)}"
            )
        return df.selectExpr("*", *codes).selectExpr(*exprs.values())


def apply_packed(
    df: DataFrame,
    packable_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack the doubles in ``packable_cols``, apply ``transform``, and unpack the result.

    ``transform`` may shuffle, filter and duplicate rows, but must not read ``packable_cols``. Each
    packed double takes one byte instead of eight, encoding null or an integer from 1 to 255. Rows
    with any other value are carried unpacked.
    """
    packing = Packing.of(df, packable_cols)
    if not packing.columns:
        return transform(df)
    result_df = transform(packing.with_carriers(df).drop(*packing.columns))
    names = dict.fromkeys([*df.columns, *result_df.columns])
    return packing.unpacked(
        result_df, [name for name in names if name not in packing.carriers]
    )


def _word(columns: Sequence[str]) -> str:
    """Build SQL that packs one byte per column into a bigint, or null if a value does not fit."""
    codes = (
        f"CASE WHEN {c} IS NULL THEN 0L "
        f"WHEN {c} >= 1 AND {c} <= 255 AND {c} = rint({c}) THEN floor({c}) END"
        for c in map(quoted, columns)
    )
    return " | ".join(
        f"shiftleft({code}, {8 * offset})" for offset, code in enumerate(codes)
    )
