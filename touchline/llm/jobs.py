"""Jobs that run each corpus operator on a full table with production settings.

Each job returns one row per document, piece or neighbour. Outputs as large as the corpus are
replaced with digests, which are sufficient to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import read_ranks, with_decoded, with_token_ids
from touchline.llm.chunked_encoding import TOKEN_DTYPE, resolve_tokenizer_path
from touchline.llm.exact_search import exact_top_k
from touchline.llm.jaccard_join import jaccard_components
from touchline.llm.licenses import with_licenses
from touchline.llm.packing import pack_pieces
from touchline.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, with_personal_data
from touchline.llm.pieces import cut_into_pieces
from touchline.llm.projected_search import approximate_top_k
from touchline.llm.quality import fit_quality_model, with_quality_scores
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.token_alignment import TokenizerPair, with_alignment, with_notation
from touchline.llm.token_links import link_counts, with_link_scores
from touchline.llm.toxicity import fit_toxicity, with_toxicity
from touchline.session import clone_session
from touchline.sources.storage import scratch_tables, write_scratch_table
from touchline.sources.tables import read_table

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
MIN_ACCEPTABLE_GRADE = 1
TOXICITY_THRESHOLD = 0.3
# An alignment is three times the size of its text, and a task holds several copies of a batch.
ALIGNMENT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def pack_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    docs = read_table(spark, source_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = cut_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a classifier on the training split and predict each document's toxicity probability."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out())
    )
    scored = with_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def grade_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it passes the quality filter."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out())
    scored = with_quality_scores(
        docs, fit_quality_model(docs, labels, "quality"), MIN_ACCEPTABLE_GRADE
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", "keep", "expected_grade", "tail_probability", held_out
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    annotated = with_personal_data(read_table(spark, source_dir, "documents"))
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return annotated.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def search_exactly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run exact top-10 search over all vectors for each id divisible by 100."""
    vectors = read_table(spark, source_dir, "embeddings")
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def search_approximately(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours among all vectors for each id divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return approximate_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(
        read_table(spark, source_dir, "documents"), n=3, threshold=0.9
    )


def trim_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and a text digest."""
    deduped = remove_repeated_passages(
        read_table(spark, source_dir, "documents"), window=50
    )
    text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


def encode_and_decode(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = with_token_ids(read_table(spark, source_dir, "documents"), vocabulary)
    return with_decoded(encoded, vocabulary).select(
        "doc_id",
        F.expr(f"octet_length(ids) div {TOKEN_DTYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licences, most restrictive category and matching sentence ids."""
    return with_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def align_tokenizers(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by corpus frequency."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, SENTENCE_PIECE_FILE)
    )
    session = clone_session(spark, ALIGNMENT_BATCH_SETTINGS)
    docs = read_table(session, source_dir, "documents").select("doc_id", "text")
    with scratch_tables(session) as store:
        aligned = store(with_alignment(docs, TokenizerPair.read(*paths)).drop("text"))
        report = with_notation(with_link_scores(aligned, link_counts(aligned))).select(
            *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
            F.expr("IF(n_groups = 0, '', sha2(notation, 256)) AS groups_sha256"),
        )
        return spark.read.schema(report.schema).parquet(write_scratch_table(report))
