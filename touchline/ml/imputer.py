"""Impute nulls with exact medians from the training rows and add missing-value indicators.

MLlib's ``Imputer`` supports neither grouping nor indicators, and its medians are approximate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasValidationIndicatorCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql_text import double_literal, quoted, text_literal
from touchline.ml.folds import is_validation
from touchline.ml.persistence import FittedStage
from touchline.operators.lookup import fits_broadcast
from touchline.operators.quantiles import exact_medians
from touchline.operators.reshape import spread
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize, read_json, write_json
from touchline.sources.tables import read_table, store_table

IMPUTATION_TIERS = ("present", "from_group", "from_overall", "still_null")
_EMPTY_MEDIANS_SCHEMA = (
    "is_overall boolean, column_name string, value_count bigint, median double"
)


class ImputationRule(NamedTuple):
    """Columns to impute with the group median, if any, falling back to the overall median."""

    columns: Sequence[str]
    flag_suffix: str
    group_by: Sequence[str] = ()

    @property
    def flags(self) -> list[str]:
        """The names of the 0/1 missing-value indicator columns."""
        return [column + self.flag_suffix for column in self.columns]


def tier_count_aggregates() -> list[Column]:
    """Return aggregates that count ``filled_cells`` rows in each of the ``IMPUTATION_TIERS``."""
    return [
        F.expr(f"count_if(tier = {index}) AS {name}")
        for index, name in enumerate(IMPUTATION_TIERS)
    ]


def _to_string_lists(value: Sequence[Sequence[str]]) -> list[list[str]]:
    return [TypeConverters.toListString(names) for names in value]


class MedianImputer(
    Estimator, HasValidationIndicatorCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the medians for any number of rules in a single fit, excluding validation rows.

    Each param has one entry per rule, so a fit can override one param independently of the others:
    ``imputer.fit(train, {imputer.groupBy: [["league_id"], []]})``.
    """

    columns = Param(
        Params._dummy(), "columns", "the columns that each rule fills", _to_string_lists
    )
    groupBy = Param(
        Params._dummy(), "groupBy", "the keys of each rule's groups", _to_string_lists
    )
    flagSuffixes = Param(
        Params._dummy(),
        "flagSuffixes",
        "how each rule's flags end",
        TypeConverters.toListString,
    )

    def __init__(self, *rules: ImputationRule, **params: str) -> None:
        super().__init__()
        self._set(
            columns=[rule.columns for rule in rules],
            flagSuffixes=[rule.flag_suffix for rule in rules],
            groupBy=[rule.group_by for rule in rules],
            **params,
        )

    @property
    def rules(self) -> list[ImputationRule]:
        """The rules defined by the params, excluding rules with no columns."""
        param_values = [
            self.getOrDefault(p)
            for p in (self.columns, self.flagSuffixes, self.groupBy)
        ]
        if len(set(map(len, param_values))) > 1:
            raise ValueError(
                "columns, flagSuffixes and groupBy need one entry per rule"
            )
        return [ImputationRule(*rule) for rule in zip(*param_values) if rule[0]]

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        groupings = {
            column: rule.group_by for rule in self.rules for column in rule.columns
        }
        if not groupings:
            return MedianImputerModel(
                [], create_report_df(dataset.sparkSession, [], _EMPTY_MEDIANS_SCHEMA)
            )
        train_df = dataset.filter(~is_validation(self))
        return MedianImputerModel(
            self.rules, materialize(exact_medians(train_df, groupings))
        )


class MedianImputerModel(FittedStage):
    """Fitted imputer. ``transform`` fills and flags nulls in batch or streaming DataFrames.

    ``medians`` has the output schema of ``exact_medians``. Group medians grow with the data, so
    they stay in a DataFrame and are joined; only each column's overall median is collected.
    """

    def __init__(self, rules: Sequence[ImputationRule], medians: DataFrame) -> None:
        super().__init__()
        self.rules = tuple(rules)
        self.medians = medians
        column_stats = (
            medians.groupBy("column_name")
            .agg(
                F.expr("max(IF(is_overall, median, NULL)) AS median"),
                F.count("*").alias("cells"),
            )
            .collect()
        )
        self.overall = {row.column_name: row.median for row in column_stats}
        self._is_small = fits_broadcast(
            medians.sparkSession, sum(row.cells for row in column_stats)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_exprs = {column: quoted(column) for column in dataset.columns}
        for rule in self.rules:
            for column, flag in zip(rule.columns, rule.flags, strict=True):
                output_exprs[column] = (
                    f"coalesce({', '.join(self._candidates(rule, column))})"
                )
                output_exprs[flag] = f"int({quoted(column)} IS NULL)"
        return self._with_group_medians(dataset).selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
        )

    def tier_counts(self, dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the values in each of the ``IMPUTATION_TIERS`` by ``keys`` and ``column_name``."""
        grouped = self.filled_cells(dataset, keys).groupBy(*keys, "column_name")
        return grouped.agg(F.count("*").alias("row_count"), *tier_count_aggregates())

    def filled_cells(self, dataset: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per cell, with its ``column_name``, ``tier`` and imputed ``value``."""

        def build_tier_sql(candidates: Sequence[str]) -> str:
            cases = (
                f"WHEN {expr} IS NOT NULL THEN {i}" for i, expr in enumerate(candidates)
            )
            return f"CASE {' '.join(cases)} ELSE {len(candidates)} END"

        names_sql = ", ".join(
            text_literal(column) for rule in self.rules for column in rule.columns
        )
        candidate_lists = [
            self._candidates(rule, column)
            for rule in self.rules
            for column in rule.columns
        ]
        values_sql = ", ".join(
            f"coalesce({', '.join(candidates)})" for candidates in candidate_lists
        )
        key_columns = [quoted(key) for key in keys]
        # As in ``melt``, build the arrays first to avoid interpreted evaluation of the generator.
        arrays_df = self._with_group_medians(dataset).selectExpr(
            *key_columns,
            f"CAST(array({', '.join(map(build_tier_sql, candidate_lists))}) AS array<int>) AS _tiers",
            f"CAST(array({values_sql}) AS array<double>) AS _values",
        )
        explode_fn = "posexplode_outer" if candidate_lists else "posexplode"
        return arrays_df.selectExpr(
            "*", f"{explode_fn}(_tiers) AS (_place, tier)"
        ).selectExpr(
            *key_columns,
            f"CAST(array({names_sql}) AS array<string>)[_place] AS column_name",
            "tier",
            "_values[_place] AS value",
        )

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save the rules and the medians table."""
        store_table(self.medians, path, "medians")
        write_json(spark, f"{path}/rules.json", [rule._asdict() for rule in self.rules])

    @classmethod
    def load_learned(cls, spark: SparkSession, path: str) -> "MedianImputerModel":
        """Load the model saved by ``save_learned``."""
        rules = [
            ImputationRule(**rule) for rule in read_json(spark, f"{path}/rules.json")
        ]
        return cls(rules, read_table(spark, path, "medians"))

    def _candidates(self, rule: ImputationRule, column: str) -> list[str]:
        """Return SQL for the original value, group median and overall median, in priority order."""
        group_median = (
            quoted(f"{column}_median") if rule.group_by else double_literal(None)
        )
        return [quoted(column), group_median, double_literal(self.overall.get(column))]

    def _with_group_medians(self, dataset: DataFrame) -> DataFrame:
        for rule in self.rules:
            if rule.group_by:
                rule_filter = ~F.col("is_overall") & F.col("column_name").isin(
                    list(rule.columns)
                )
                lookup_df = spread(
                    self.medians.filter(rule_filter),
                    rule.group_by,
                    "column_name",
                    rule.columns,
                    ["median"],
                )
                lookup_df = (
                    F.broadcast(lookup_df) if self._is_small else materialize(lookup_df)
                )
                dataset = dataset.join(lookup_df, list(rule.group_by), "left")
        return dataset
