"""Expanding-window folds: each trains on a prefix of the rows and holds out the next range.

MLlib's cross-validator cannot produce these, as it trains on all other folds, including later ones.
"""

from typing import NamedTuple

from pyspark.ml.param.shared import HasValidationIndicatorCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.windows import with_global_row_number

FOLDS = (1, 2, 3)
ROW_NO = "row_no"


class Fold(NamedTuple):
    """A fold that trains on rows 1 to ``fit_rows`` and holds out the next ``holdout_rows``."""

    number: int
    fit_rows: int
    holdout_rows: int

    @property
    def last_row(self) -> int:
        """The number of the last row in the fold."""
        return self.fit_rows + self.holdout_rows

    def fit_part(self, numbered_df: DataFrame) -> DataFrame:
        """Return the fold's training rows."""
        return numbered_df.filter(f"{ROW_NO} <= {self.fit_rows}")

    def holdout_part(self, numbered_df: DataFrame) -> DataFrame:
        """Return the fold's holdout rows."""
        return numbered_df.filter(
            f"{ROW_NO} > {self.fit_rows} AND {ROW_NO} <= {self.last_row}"
        )


def is_validation(stage: HasValidationIndicatorCol) -> Column:
    """Return the validation indicator, treating an unset column or a null value as false."""
    if not stage.isDefined(stage.validationIndicatorCol):
        return F.lit(False)
    return F.col(stage.getValidationIndicatorCol()).eqNullSafe(True)


def make_expanding_folds(df: DataFrame) -> tuple[DataFrame, list[Fold]]:
    """Number rows by ``id`` and build three folds whose equal-size holdouts end at the last row."""
    numbered_df, total = with_global_row_number(df, "id", ROW_NO)
    parts = len(FOLDS) + 1
    holdout_size = total // parts
    if holdout_size == 0:
        raise ValueError(
            f"{len(FOLDS)} expanding folds need at least {parts} rows, not {total}"
        )
    return numbered_df, [
        Fold(fold, total - (parts - fold) * holdout_size, holdout_size)
        for fold in FOLDS
    ]


def fold_membership(df: DataFrame) -> DataFrame:
    """Return one row per ``fold`` and member ``id``, with its ``row_no`` and ``fold_role``."""
    numbered_df, folds = make_expanding_folds(df.select("id"))
    bounds = ", ".join(
        f"{fold.number}, {fold.fit_rows}L, {fold.last_row}L" for fold in folds
    )
    return (
        numbered_df.selectExpr(
            "*", f"stack({len(folds)}, {bounds}) AS (fold, fit_rows, last_row)"
        )
        .filter(f"{ROW_NO} <= last_row")
        .withColumn("fold_role", F.expr(f"IF({ROW_NO} <= fit_rows, 'fit', 'holdout')"))
        .select("fold", "id", ROW_NO, "fold_role")
    )
