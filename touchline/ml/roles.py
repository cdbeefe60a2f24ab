"""Tag feature columns in the schema so that downstream stages need no explicit feature list.

Each feature's role and imputation rule name are stored as column metadata, which Parquet preserves.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from touchline.functions.sql_text import quoted
from touchline.ml.scaler import feature_role

ROLE_KEY, RULE_KEY = "feature_role", "fill_rule"


def with_feature_metadata(df: DataFrame, fill_rules: Mapping[str, str]) -> DataFrame:
    """Add feature metadata to the columns in ``fill_rules``. Raise if any is not numeric."""

    def tag_column(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        if field.name not in fill_rules:
            return column
        if not isinstance(field.dataType, NumericType):
            raise ValueError(f"the feature {field.name} is not numeric")
        metadata = {
            ROLE_KEY: feature_role(field.name),
            RULE_KEY: fill_rules[field.name],
        }
        return column.alias(field.name, metadata=metadata)

    return df.select(*map(tag_column, df.schema))


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged by ``with_feature_metadata``."""
    features = [field.name for field in df.schema if ROLE_KEY in field.metadata]
    if not features:
        raise ValueError("no column is marked as a feature")
    return features
