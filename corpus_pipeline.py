"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages but the last preserve their input columns. Every stage accepts an empty table, processes
very long texts in full, and allows extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import limit_arrow_batch_size
from touchline.llm.chunked_encoding import resolve_tokenizer_path
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.jobs import (
    MIN_ACCEPTABLE_GRADE,
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
)
from touchline.llm.packing import pack_pieces
from touchline.llm.personal_data import mask_personal_data
from touchline.llm.pieces import cut_into_pieces
from touchline.llm.quality import fit_quality_model, with_quality_scores
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.sources.storage import new_output_path
from touchline.sources.tables import read_table, store_table


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in a struct to avoid clashes with operator output."""
    extra_columns = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", extra_columns.alias("others"))


def _unnest_extra_columns(docs: DataFrame) -> DataFrame:
    row = F.col("others").withField("text", F.col("text"))
    return docs.select(row.alias("row")).select("row.*")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and wordless texts, using a model fit on the labeled source documents.

    Scores depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(training_docs, labels, "quality")
    scored_df = with_quality_scores(
        _nest_extra_columns(limit_arrow_batch_size(docs)), model, MIN_ACCEPTABLE_GRADE
    )
    return _unnest_extra_columns(scored_df.filter("keep"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked when the Jaccard similarity of their 5-word shingles is at least 0.8.
    Duplicate rows are kept once. Null and empty texts match nothing and are kept.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs), n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows that also occur in a document with a smaller id.

    Documents that lose every word are dropped. Null and empty texts, and rows with a null id, are
    left unchanged.
    """
    deduped_df = remove_repeated_passages(
        _nest_extra_columns(limit_arrow_batch_size(docs)), window=50
    )
    return _recompute_n_chars(
        _unnest_extra_columns(deduped_df.filter("n_removed = 0 OR n_removed < n_words"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with a type placeholder such as ``<EMAIL>``. Keeps all rows, including null texts."""
    return _recompute_n_chars(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and its position in a 1,024-token sequence.

    Every row is packed. A null or empty text is encoded as just the EOS token.
    """
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    pieces = cut_into_pieces(
        limit_arrow_batch_size(docs), tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as a Parquet table.

    Tables are written to ``out_dir``, which defaults to a new path in the session's shared directory.
    """
    out_dir = out_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), out_dir, name)
    return docs
