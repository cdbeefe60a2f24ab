"""Build model matrices from the feature table: split by season, impute missing values and scale.

All statistics are fitted on the training seasons only and then applied to all three splits,
which prevents data leakage from the held-out seasons.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import (
    SELECTED_BOOKMAKERS,
    SELECTED_ODDS_COLUMNS,
    SIDES,
    prefix_with_sides,
)
from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import label_from_goals, label_from_outcome
from touchline.functions.seasons import SPLITS, in_splits, split_from_season
from touchline.functions.sql_text import quoted
from touchline.ml.folds import fold_membership
from touchline.ml.imputer import ImputationRule, MedianImputer, MedianImputerModel
from touchline.ml.persistence import save_stage
from touchline.ml.roles import with_feature_metadata
from touchline.ml.scaler import FeatureScaler, feature_role
from touchline.ml.stages import DifferenceTransformer
from touchline.ml.weights import (
    balanced_weights,
    lookup_by_label,
    label_counts,
    label_proportions,
)
from touchline.operators.quantiles import approx_medians
from touchline.operators.reshape import drop_columns_strict, melt, require_columns
from touchline.plans.features import (
    CONTEXT_COLUMNS,
    FEATURE_TABLE,
    FEATURES,
    write_feature_table,
)
from touchline.plans.lineups import (
    DEMOGRAPHIC_METRICS,
    LINEUP_FEATURES,
    MODEL_SKILLS,
    lineup_averages,
    with_lineup_features,
)
from touchline.plans.tactics import (
    SIDE_TACTICS,
    TACTIC_DIFFERENCES,
    with_previous_tactics,
)
from touchline.sources.csv_files import write_csv
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize, new_output_path
from touchline.sources.tables import read_table, store_table

MATRICES_TABLE = "matrices"
IMPUTER_FOLDER = "imputer"
SCALER_FOLDER = "scaler"

# Grouping keys used to compute the imputation medians for each feature category.
IMPUTATION_GROUP_KEYS = {
    "odds": ("league_id", "season"),
    "tactics": ("league_id", "prev_season"),
    "player_attr": (),
}


def get_fill_rule_name(column: str) -> str:
    """Infer a column's imputation rule from its name; ``none`` means it is not imputed."""
    name = column.lower()
    if feature_role(name) == "flag":
        return "none"
    if name.startswith(SELECTED_BOOKMAKERS):
        return "odds"
    if name in SIDE_TACTICS:
        return "tactics"
    return "player_attr" if name.startswith(prefix_with_sides(["avg_"])) else "none"


def fill_rules(columns: Collection[str]) -> tuple[ImputationRule, ...]:
    """Build one imputation rule per feature category, covering the matching ``columns``."""
    return tuple(
        ImputationRule(
            tuple(c for c in columns if get_fill_rule_name(c) == category),
            f"_{category}_missing",
            keys,
        )
        for category, keys in IMPUTATION_GROUP_KEYS.items()
    )


FILL_RULES = ODDS_RULE, TACTICS_RULE, AVERAGES_RULE = fill_rules(FEATURES)
MISSING_FLAGS = tuple(flag for rule in FILL_RULES for flag in rule.flags)
MODEL_FEATURES = (*FEATURES, *MISSING_FLAGS)


def with_split(rows: DataFrame) -> DataFrame:
    """Add a ``split`` column based on season, dropping seasons not assigned to a split."""
    return rows.filter(in_splits(*SPLITS)).withColumn("split", split_from_season())


def build_differences_stage(columns: Collection[str]) -> DifferenceTransformer:
    """Build the stage that recomputes the tactic differences in ``columns`` after imputation."""
    operands = {
        name: prefix_with_sides([tactic]) for name, tactic in TACTIC_DIFFERENCES.items()
    }
    return DifferenceTransformer(
        {n: pair for n, pair in operands.items() if {n, *pair} <= set(columns)}
    )


def fit_imputer(train_features: DataFrame) -> MedianImputerModel:
    """Fit a median imputer on the feature columns that have an imputation rule."""
    return MedianImputer(*fill_rules(train_features.columns)).fit(train_features)


def to_stored_matrices(
    rows: DataFrame, non_feature_columns: Sequence[str] = ("id", "label")
) -> DataFrame:
    """Order columns for storage (non-features, features, ``split``) and attach feature metadata."""
    feature_columns = [
        name for name in rows.columns if name not in (*non_feature_columns, "split")
    ]
    reordered = rows.selectExpr(
        *map(quoted, [*non_feature_columns, *feature_columns, "split"])
    )
    return with_feature_metadata(
        reordered, {name: get_fill_rule_name(name) for name in feature_columns}
    )


def build_labelled_matrix(
    features: DataFrame,
    imputer: MedianImputerModel,
    drop: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Return imputed model input with a ``label``, excluding ``outcome`` and the ``drop`` columns."""
    imputed = imputer.transform(features.withColumn("label", label_from_outcome()))
    return drop_columns_strict(
        build_differences_stage(imputed.columns).transform(imputed), [*drop, "outcome"]
    )


def write_matrices(
    spark: SparkSession,
    features_dir: str,
    out_dir: str,
    csv: bool = False,
    drop: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Build matrices from the table in ``features_dir``, write them to ``out_dir`` and return them.

    Every column except ``id``, ``outcome`` and those in ``drop`` is tagged as a feature. The output
    is partitioned by split, with labels and features in the same row. The fitted imputer is also
    saved so that new matches can be preprocessed in the same way. With ``csv``, each split's
    features and labels are also written as two CSV datasets, with ``id`` as the join key.
    """
    features = read_table(spark, features_dir, FEATURE_TABLE)
    require_columns(features, ["id", "outcome", *drop])
    rules = fill_rules([name for name in features.columns if name not in drop])
    imputer = MedianImputer(*rules).fit(features.filter(in_splits("train")))
    matrices = to_stored_matrices(
        build_labelled_matrix(with_split(features), imputer, drop)
    )
    write_tasks = (
        partial(store_table, matrices, out_dir, MATRICES_TABLE, ["split"], len(SPLITS)),
        partial(save_stage, spark, imputer, f"{out_dir}/{IMPUTER_FOLDER}"),
    )
    stored, _ = run_concurrently(spark, lambda task: task(), write_tasks)
    if csv:
        run_concurrently(
            spark, lambda split: _write_split_csv(stored, split, out_dir), SPLITS
        )
    return stored


def filter_splits(matrices: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return matrices.filter(F.col("split").isin(*splits))


def prepare_matrices(
    spark: SparkSession, source_dir: str, out_dir: str, csv: bool = False
) -> DataFrame:
    """Write the feature table and the matrices to ``out_dir``; return the matrices."""
    write_feature_table(spark, source_dir, out_dir)
    return write_matrices(spark, out_dir, out_dir, csv)


def _write_split_csv(matrices: DataFrame, split: str, out_dir: str) -> None:
    split_df = filter_splits(matrices, split)
    write_csv(split_df.drop("label", "split"), out_dir, f"{split}_features.csv")
    write_csv(split_df.select("id", "label"), out_dir, f"{split}_labels.csv")


def _unpivot_features(matrices: DataFrame) -> DataFrame:
    id_columns = ["id", "split", "label"]
    unpivoted = melt(
        matrices, id_columns, MODEL_FEATURES, "feature_name", "feature_value"
    )
    return unpivoted.select("id", "feature_name", "split", "label", "feature_value")


def _read_train_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "league_matches").filter(in_splits("train"))


def _impute_with_train_medians(rows: DataFrame, rule: ImputationRule) -> DataFrame:
    return MedianImputer(rule).fit(rows.filter(in_splits("train"))).transform(rows)


def _join_overall_medians(
    group_medians: DataFrame, overall_medians: DataFrame
) -> DataFrame:
    """Join per-group counts and medians to the overall ones, which have one row per column."""
    overall = overall_medians.selectExpr(
        "column_name", "value_count AS overall_count", "median AS overall_median"
    )
    return group_medians.join(F.broadcast(overall), "column_name").selectExpr(
        *ODDS_RULE.group_by,
        "column_name",
        "value_count AS group_count",
        "median AS group_median",
        "overall_count",
        "overall_median",
    )


def _compute_lineup_averages(matches: DataFrame, source_dir: str) -> DataFrame:
    spark = matches.sparkSession
    players = read_table(spark, source_dir, "players")
    return lineup_averages(
        matches, players, read_table(spark, source_dir, "player_attributes")
    )


def season_split(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled matches partitioned by split and return them."""
    labelled = with_split(read_table(spark, source_dir, "league_matches")).select(
        "id", "match_api_id", "season", "split", label_from_goals().alias("label")
    )
    return store_table(
        labelled, out_dir or new_output_path(spark, "split"), "season_split", ["split"]
    )


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each training match with its class proportion and balanced class weight."""
    train = _read_train_matches(spark, source_dir)
    labelled = train.select("match_api_id", label_from_goals().alias("label"))
    counts = label_counts(labelled)
    return labelled.withColumns(
        {
            "label_share": lookup_by_label(label_proportions(counts)),
            "class_weight": lookup_by_label(balanced_weights(counts)),
        }
    )


def expanding_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign training matches to the fit and holdout sets of three expanding-window folds."""
    return fold_membership(_read_train_matches(spark, source_dir))


def fit_odds_medians(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the exact odds medians, both per league and season and overall."""
    imputer = MedianImputer(ODDS_RULE).fit(_read_train_matches(spark, source_dir))
    save_stage(
        spark,
        imputer,
        f"{out_dir or new_output_path(spark, 'medians')}/odds_{IMPUTER_FOLDER}",
    )
    medians = imputer.medians
    return _join_overall_medians(
        medians.filter("NOT is_overall"), medians.filter("is_overall")
    )


def approx_odds_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the odds medians using quantile sketches, with a rank error of at most 0.01%."""
    train = _read_train_matches(spark, source_dir)
    return _join_overall_medians(
        approx_medians(train, ODDS_RULE.group_by, SELECTED_ODDS_COLUMNS),
        approx_medians(train, [], SELECTED_ODDS_COLUMNS),
    )


def approx_lineup_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate overall medians of the line-up averages, with exact counts."""
    averages = _compute_lineup_averages(
        _read_train_matches(spark, source_dir), source_dir
    )
    medians = approx_medians(averages, [], LINEUP_FEATURES)
    return medians.withColumnRenamed("median", "approx_median")


def impute_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute the selected odds for all splits and add missing-value indicators."""
    matches = read_table(spark, source_dir, "league_matches")
    odds = with_split(
        matches.select("match_api_id", *ODDS_RULE.group_by, *SELECTED_ODDS_COLUMNS)
    )
    imputed = _impute_with_train_medians(odds, ODDS_RULE)
    return imputed.select(
        "match_api_id", "split", *SELECTED_ODDS_COLUMNS, *ODDS_RULE.flags
    )


def impute_tactics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute previous-season tactics for all splits; add missing-value indicators and differences."""
    matches = with_split(read_table(spark, source_dir, "league_matches"))
    tactics = with_previous_tactics(
        matches, read_table(spark, source_dir, "team_attributes")
    )
    input_columns = [
        "match_api_id",
        "season",
        "split",
        *TACTICS_RULE.group_by,
        *SIDE_TACTICS,
    ]
    imputed = _impute_with_train_medians(
        materialize(tactics.select(*input_columns)), TACTICS_RULE
    )
    return (
        build_differences_stage([*SIDE_TACTICS, *TACTIC_DIFFERENCES])
        .transform(imputed)
        .select(
            "match_api_id",
            "split",
            *SIDE_TACTICS,
            *TACTICS_RULE.flags,
            *TACTIC_DIFFERENCES,
        )
    )


def impute_lineup_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute line-up averages for all splits, with missing-value indicators and one row per side."""
    matches = with_split(read_table(spark, source_dir, "league_matches"))
    averages = with_lineup_features(
        matches.select("match_api_id", "season", "split"),
        _compute_lineup_averages(matches, source_dir),
    )
    rule = AVERAGES_RULE._replace(columns=LINEUP_FEATURES)
    imputed = _impute_with_train_medians(materialize(averages), rule)

    value_columns = [
        f"avg_{metric}" for metric in (*DEMOGRAPHIC_METRICS, *MODEL_SKILLS)
    ]
    output_columns = [
        *value_columns,
        *(column + rule.flag_suffix for column in value_columns),
    ]
    side_structs = ", ".join(
        f"struct('{side}' AS side, split, {', '.join(f'{side}_{c} AS {c}' for c in output_columns)})"
        for side in SIDES
    )
    return imputed.selectExpr("match_api_id", f"inline(array({side_structs}))")


def imputation_tier_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count present, imputed (by group or overall median) and still-null values per split and column.

    Groups are keyed by season, so held-out rows can only be imputed with overall medians. The
    report shows how often that happens.
    """
    features = write_feature_table(
        spark, source_dir, out_dir or new_output_path(spark, "features")
    )
    imputer = fit_imputer(features.filter(in_splits("train")))
    return imputer.tier_counts(with_split(features), ["split"])


def build_model_matrices(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, csv: bool = False
) -> DataFrame:
    """Write the model matrices and return them in long format, one row per match and feature."""
    out_dir = out_dir or new_output_path(spark, "matrices")
    return _unpivot_features(prepare_matrices(spark, source_dir, out_dir, csv))


def fit_feature_scaler(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler; return each model feature's role, centre and spread."""
    out_dir = out_dir or new_output_path(spark, "scaler")
    matrices = prepare_matrices(spark, source_dir, out_dir)
    scaler = FeatureScaler(MODEL_FEATURES).fit(filter_splits(matrices, "train"))
    save_stage(spark, scaler, f"{out_dir}/{SCALER_FOLDER}")
    schema = "feature_name string, feature_role string, centre double, spread double"
    return create_report_df(spark, scaler.scales, schema)


def standardize_features(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return standardised linear model input in long format, with flags and ordinals unchanged."""
    matrices = prepare_matrices(
        spark, source_dir, out_dir or new_output_path(spark, "matrices")
    )
    scaler = FeatureScaler(MODEL_FEATURES).fit(filter_splits(matrices, "train"))
    return _unpivot_features(scaler.transform(matrices))
