"""Run a pipeline stage from CSV: a feature table, or separate feature and label datasets.

Single-machine tools exchange model input as six datasets, ``X_train`` to ``y_test``, in which
labels are aligned with features by row position only.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.concurrency import run_concurrently
from touchline.functions.seasons import SPLITS, in_splits
from touchline.functions.sql_text import quoted, text_literal
from touchline.operators.lookup import fits_broadcast
from touchline.operators.reshape import melt, union_all
from touchline.operators.slicing import repartition_by_keys
from touchline.plans.features import (
    CONTEXT_COLUMNS,
    FEATURE_CSV,
    FEATURE_TABLE,
    FEATURE_TABLE_SCHEMA,
    write_feature_table,
)
from touchline.plans.preprocessing import (
    MATRICES_TABLE,
    MODEL_FEATURES,
    fit_imputer,
    build_labelled_matrix,
    to_stored_matrices,
    prepare_matrices,
    filter_splits,
    with_split,
)
from touchline.sources.csv_files import (
    RECORD_NO,
    read_by_header,
    read_header,
    read_with_record_numbers,
    write_csv,
)
from touchline.sources.schemas import NUMBER_TYPE, TEXT
from touchline.sources.storage import materialize_columns, new_output_path
from touchline.sources.tables import store_table

LABELS_SCHEMA = StructType().add("outcome", "byte")
SEASON_COLUMNS = ("season", "prev_season")
NON_FEATURE_COLUMNS = ("id", "outcome", *CONTEXT_COLUMNS)
# Target number of cells (rows x columns) per task, chosen so that the sort fits in memory.
CELLS_PER_TASK = 8_000_000
_MIN_CELLS_PER_TASK = 500_000


def write_split_csv(
    matrices: DataFrame, columns: Sequence[str], csv_dir: str
) -> dict[str, StructType]:
    """Write each split's ``columns`` and labels sorted by ``id``, and return their schemas."""
    spark = matrices.sparkSession
    row_counts = dict(matrices.groupBy("split").count().collect())

    def sort_split(split: str, select_exprs: Sequence[str]) -> DataFrame:
        cell_count = row_counts.get(split, 0) * (len(select_exprs) + 1)
        min_partitions = min(
            cell_count // _MIN_CELLS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        num_partitions = max(min_partitions, cell_count // CELLS_PER_TASK + 1)
        partitioned = filter_splits(matrices, split).repartitionByRange(
            num_partitions, "id"
        )
        return partitioned.sortWithinPartitions("id").selectExpr(*select_exprs)

    datasets = {
        f"{prefix}_{split}": sort_split(split, select_exprs)
        for prefix, select_exprs in (("X", columns), ("y", ["label AS outcome"]))
        for split in SPLITS
    }
    run_concurrently(
        spark, lambda name: write_csv(datasets[name], csv_dir, name), datasets
    )
    return {name: df.schema for name, df in datasets.items()}


def import_split_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Join each split's features and labels by row position, and store them as the model matrices.

    ``row_no`` is a record's position in its split. The ``id`` derived from it increases with it, so
    folds follow file order. Feature columns are taken from the ``X_train`` header. Fails if a
    split's feature and label row counts differ.
    """
    canonical_names = {name.lower(): name for name in MODEL_FEATURES}
    header = [
        canonical_names.get(name.lower(), name)
        for name in read_header(spark, csv_dir, "X_train")
    ]
    schema = StructType(
        [
            StructField(name, NUMBER_TYPE)
            for name in header
            if name not in NON_FEATURE_COLUMNS
        ]
    )

    def read_split(split: str) -> DataFrame:
        features, feature_count = read_with_record_numbers(
            spark, csv_dir, f"X_{split}", schema
        )
        labels, label_count = read_with_record_numbers(
            spark, csv_dir, f"y_{split}", LABELS_SCHEMA
        )
        if feature_count != label_count:
            raise ValueError(
                f"X_{split} has {feature_count} records, but y_{split} {label_count}"
            )
        return _join_labels(features, labels, label_count).selectExpr(
            f"{RECORD_NO} * {len(SPLITS)} + {SPLITS.index(split)} AS id",
            f"{RECORD_NO} AS row_no",
            "outcome AS label",
            *map(quoted, schema.names),
            f"{text_literal(split)} AS split",
        )

    all_splits = union_all(run_concurrently(spark, read_split, SPLITS))
    matrices = to_stored_matrices(all_splits, ["id", "row_no", "label"])
    return store_table(matrices, out_dir, MATRICES_TABLE, ["split"], len(SPLITS))


def _join_labels(features: DataFrame, labels: DataFrame, row_count: int) -> DataFrame:
    """Hash join with the narrow labels as the build side, to avoid sorting the wide features."""
    if fits_broadcast(labels.sparkSession, row_count * len(labels.columns)):
        return features.join(F.broadcast(labels), RECORD_NO)
    features, labels = (
        repartition_by_keys(df, [RECORD_NO], row_count) for df in (features, labels)
    )
    return features.join(labels.hint("shuffle_hash"), RECORD_NO)


def import_feature_csv(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    texts: Collection[str] = (),
    name: str = FEATURE_CSV,
) -> DataFrame:
    """Store a feature CSV as the typed feature table, keeping all of its columns.

    Columns in ``FEATURE_TABLE_SCHEMA`` get their declared names and types. Any other column must be
    numeric unless listed in ``texts``. NaN is treated as missing and converted to null.
    """
    declared_fields = {field.name: field for field in FEATURE_TABLE_SCHEMA}
    fields = [
        declared_fields.get(
            column.lower(),
            StructField(column, TEXT if column in texts else NUMBER_TYPE),
        )
        for column in read_header(spark, csv_dir, name)
    ]
    nan_to_null_exprs = (
        (
            f"nanvl({column}, NULL) AS {column}"
            if field.dataType == NUMBER_TYPE
            else column
        )
        for field in fields
        for column in [quoted(field.name)]
    )
    parsed = read_by_header(spark, csv_dir, name, StructType(fields)).selectExpr(
        *nan_to_null_exprs
    )
    return store_table(parsed, out_dir, FEATURE_TABLE)


def split_feature_csv(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    drop: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Impute the feature CSV and split it into the six datasets, excluding the ``drop`` columns.

    Returns a profile of every column, computed from the written files.
    """
    features = import_feature_csv(
        spark, csv_dir, new_output_path(spark, "features"), drop
    )
    imputer = fit_imputer(features.filter(in_splits("train")))
    imputed = build_labelled_matrix(
        with_split(features), imputer, [name for name in drop if name != "id"]
    )
    columns = [
        name for name in imputed.columns if name not in (*drop, "split", "label")
    ]
    return _profile_columns(
        spark, out_dir, write_split_csv(materialize_columns(imputed), columns, out_dir)
    )


def _profile_columns(
    spark: SparkSession, csv_dir: str, schemas: dict[str, StructType]
) -> DataFrame:
    def melt_dataset(name: str, schema: StructType) -> DataFrame:
        # Read as strings and cast after melting, which needs one cast instead of one per column.
        string_schema = StructType(
            [StructField(column, TEXT) for column in schema.names]
        )
        df = read_by_header(spark, csv_dir, name, string_schema)
        # Map strings to NaN so they count as non-null without affecting the numeric statistics.
        # An uncounted placeholder row keeps an empty dataset's columns in the profile.
        string_columns = [field.name for field in schema if field.dataType == TEXT]
        nan_exprs = {
            column: F.when(F.col(column).isNotNull(), "NaN")
            for column in string_columns
        }
        counted = df.withColumns({**nan_exprs, "_records": F.lit(1)})
        padded = union_all([counted, spark.range(1).selectExpr("0 AS _records")])
        melted = melt(padded, ["_records"], df.columns, kind="string")
        return melted.withColumns(
            {"data_set": F.lit(name), "value": F.expr("double(value)")}
        )

    value = F.nanvl("value", F.lit(None))
    return (
        union_all(melt_dataset(name, schema) for name, schema in schemas.items())
        .groupBy("data_set", "column_name")
        .agg(
            F.sum("_records").alias("row_count"),
            (F.sum("_records") - F.count("value")).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("value_sum"),
        )
    )


def preprocess_feature_csv(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    drop: Sequence[str] = SEASON_COLUMNS,
) -> DataFrame:
    """Export the feature table as CSV, preprocess using only that CSV, and profile the output."""
    out_dir = out_dir or new_output_path(spark, "split-files")
    write_feature_table(spark, source_dir, out_dir, csv=True)
    return split_feature_csv(spark, out_dir, out_dir, drop)


def load_split_csv(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the matrices without ids, reload them by position, and return them in long format."""
    out_dir = out_dir or new_output_path(spark, "split-files")
    matrices = prepare_matrices(spark, source_dir, new_output_path(spark, "matrices"))
    write_split_csv(matrices, MODEL_FEATURES, out_dir)
    loaded = import_split_csv(spark, out_dir, out_dir)
    id_columns = ["split", "row_no", "label"]
    melted = melt(loaded, id_columns, MODEL_FEATURES, "feature_name", "feature_value")
    return melted.select("split", "row_no", "feature_name", "label", "feature_value")
