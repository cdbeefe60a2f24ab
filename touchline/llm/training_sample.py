"""Size-limited sampling of labeled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookup import materialize_lookup
from touchline.sources.storage import materialize_columns


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and text bytes to collect to the driver for training."""

    max_rows: int = 12_000
    max_bytes: int = 64 << 20


class TrainingSample(NamedTuple):
    """Full texts, their labels, and weights that restore the class distribution and sum to 1."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_balanced_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> TrainingSample:
    """Sample documents evenly across the classes of ``labels_df[label_col]``, as class sizes allow.

    Sampling is based on a hash of ``doc_id``, so it is independent of partitioning and row order.
    Rows missing an id, label or document are excluded. Duplicate ids are deduplicated by taking
    the maximum label and text. A null text is treated as empty.
    """
    labeled_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts_df = materialize_lookup(
        labeled_df.groupBy("label").agg(F.count("*").alias("total"))
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double") * F.col(
        "total"
    )
    ordered_df = (
        labeled_df.join(class_counts_df, "label")
        .withColumn("turn", sort_key)
        .orderBy("turn", "doc_id")
    )
    candidates_df = materialize_columns(
        docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .filter(F.octet_length("text") <= limits.max_bytes)
        .join(F.broadcast(ordered_df.limit(limits.max_rows)), "doc_id")
        .groupBy("turn", "doc_id", "label", "total")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", F.octet_length("text"))
    )

    sizes = candidates_df.select("turn", "bytes").toArrow().sort_by("turn")
    over_limit_keys = sizes["turn"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > limits.max_bytes
    ]
    sample = candidates_df.filter(
        F.col("turn") < float(over_limit_keys.min(initial=np.inf))
    ).toArrow()
    sample = sample.sort_by("doc_id")
    labels = sample["label"].to_numpy()
    _, class_idx, sampled_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = sample["total"].to_numpy() / sampled_counts[class_idx]
    return TrainingSample(
        sample["text"].combine_chunks(), labels, weights / (weights.sum() or 1)
    )
