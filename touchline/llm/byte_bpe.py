"""Byte-level BPE encoding and decoding as relational queries, run by DuckDB in each partition."""

import base64
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    BatchFunction,
    build_binary_array,
    get_data_and_offsets,
    counts_to_offsets,
    counts_to_segment_ids,
    with_batch_results,
)
from touchline.llm.chunked_encoding import TOKEN_DTYPE, ChunkedEncoder, joined
from touchline.llm.words import to_bytes_array

# Pre-tokenization pattern used by byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_WORD_BYTES = 256
_ROWS_PER_QUERY = 1 << 17

# Enumerate every token pair that merges into another token. Ids are ranks; lower ranks merge first.
# A token is out of order if it is part of a lower-ranked token.
CREATE_MERGE_TABLES_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS next_token, whole.token AS merged
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = left(whole.hex, cut)
JOIN vocabulary AS tail ON tail.hex = substr(whole.hex, cut + 1);

CREATE TABLE out_of_order AS
SELECT DISTINCT part AS merged
FROM (SELECT merged AS whole, unnest([token, next_token]) AS part FROM merges) WHERE whole < part
"""

# Byte pairs that are adjacent within at least one token.
INNER_PAIRS_SQL = """
SELECT DISTINCT ('0x' || substr(hex, place, 4))::INT AS pair
FROM (SELECT hex, unnest(range(1, length(hex) - 2, 2)) AS place FROM vocabulary)
"""

# Each row pairs a token with its successor. Merging a pair deletes its row and updates both
# adjacent rows with the merged token. A word is done when no mergeable pairs remain.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state(word, place, token, next_place, next_token, merged, done) AS (
    SELECT word, place, token, place + 1, next_token, merged, false
    FROM letters LEFT JOIN merges USING (token, next_token)
    UNION ALL (
        WITH chosen AS (
            SELECT word, min(merged) AS merged,
                   arg_min(place, merged::BIGINT << 32 | place) AS place,
                   arg_min(next_place, merged::BIGINT << 32 | place) AS next_place
            FROM state WHERE merged IS NOT NULL GROUP BY word
        ), contracted AS (
            SELECT word, chosen.merged IS NULL AS done, state.next_place,
                   if(state.place = chosen.next_place, chosen.place, state.place) AS place,
                   if(state.place = chosen.next_place, chosen.merged, token) AS token,
                   if(state.next_place = chosen.place, chosen.merged, next_token) AS next_token
            FROM state LEFT JOIN chosen USING (word)
            WHERE NOT state.done AND state.place IS DISTINCT FROM chosen.place
        )
        SELECT word, place, token, next_place, next_token, merged, done
        FROM contracted LEFT JOIN merges USING (token, next_token)
    )
)
SELECT word, token FROM state WHERE done ORDER BY place
"""

# With one merge per iteration, a long word needs as many iterations as it has bytes. An in-order
# token only forms higher-ranked pairs, so its remaining occurrences are always merged next, left to
# right. This query merges them in one iteration and produces the same ids for any vocabulary.
MERGE_WITH_REPEATS_SQL = """
WITH RECURSIVE state(word, place, token, done) AS (
    SELECT word, place, token, false FROM letters
    UNION ALL (
        WITH paired AS (
            SELECT word, place, token, lead(token) OVER along AS next_token,
                   row_number() OVER along AS number
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ), ranked AS MATERIALIZED (
            SELECT word, place, token, number, merged,
                   min(merged) OVER (PARTITION BY word) AS least
            FROM paired LEFT JOIN merges USING (token, next_token)
        ), occurrences AS (
            SELECT word, number, merged NOT IN (FROM out_of_order) AS is_in_order,
                   number - row_number() OVER (PARTITION BY word ORDER BY number) AS run
            FROM ranked WHERE merged = least
        ), chosen AS MATERIALIZED (
            SELECT word, number FROM occurrences
            QUALIFY (number - min(number) OVER (PARTITION BY word, run)) % 2 = 0
                AND (is_in_order OR number = min(number) OVER (PARTITION BY word))
        )
        SELECT word, place, if(chosen.number IS NULL, token, merged), least IS NULL
        FROM ranked LEFT JOIN chosen USING (word, number)
        ANTI JOIN (SELECT word, number + 1 AS number FROM chosen) USING (word, number)
    )
)
SELECT word, token FROM state WHERE done ORDER BY place
"""

# Sequences containing an out-of-vocabulary id are omitted from the result.
DECODE_SQL = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY place)) AS content
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY sequence HAVING count(hex) = count(*)
"""


def read_ranks(path: str) -> pa.Table:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return build_vocabulary_table(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_vocabulary_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of ids and hex-encoded tokens. All 256 single-byte tokens are required."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    ids = pa.array(ranks.values(), pa.uint32())
    return pa.table({"token": ids, "hex": [token.hex() for token in ranks]})


class RelationalBpe:
    """A per-task BPE tokenizer backed by in-process DuckDB vocabulary and merge tables."""

    def __init__(self, vocabulary: pa.Table) -> None:
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(CREATE_MERGE_TABLES_SQL)
        # A recursive CTE's cardinality cannot be estimated, so keep the join order as written.
        self._database.execute(
            "SET disabled_optimizers = 'join_order, build_side_probe_side'"
        )
        byte_tokens_sql = (
            "SELECT token FROM vocabulary WHERE length(hex) = 2 ORDER BY hex"
        )
        self._byte_tokens = self._run(byte_tokens_sql)["token"].to_numpy()
        self._can_join = np.zeros((256, 256), bool)
        self._can_join.flat[self._run(INNER_PAIRS_SQL)["pair"].to_numpy()] = True

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each text chunk as the concatenated token ids of its words."""
        words = [
            SPLIT_PATTERN.findall(chunk.decode()) for chunk in to_bytes_array(chunks)
        ]
        dict_encoded = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        ids = pa.concat_arrays(list(self._encode_words(dict_encoded.dictionary)))
        return joined(
            ids.take(dict_encoded.indices),
            counts_to_offsets(np.fromiter(map(len, words), int)),
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each token id sequence to bytes, or to null if it contains an unknown id."""
        data, offsets = get_data_and_offsets(sequences)
        tokens = data.view(TOKEN_DTYPE)
        counts = np.diff(offsets) // TOKEN_DTYPE.itemsize
        positions = np.arange(len(tokens), dtype=np.int32)
        ids = {
            "sequence": counts_to_segment_ids(counts).astype(np.int32),
            "place": positions,
            "token": tokens,
        }
        decoded = self._run(DECODE_SQL, ids=pa.table(ids))
        contents = np.where(counts == 0, np.array(b"", object), None)
        contents[decoded["sequence"].to_numpy()] = decoded["content"].to_numpy()
        return pa.array(contents, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        _, offsets = get_data_and_offsets(words)
        boundaries = np.flatnonzero(
            np.diff(offsets[:-1] // _ROWS_PER_QUERY, prepend=-1, append=-1)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield self._contract(words[start:end])

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = get_data_and_offsets(words)
        # Merges cannot span a byte pair that occurs in no token, so treat each side as its own word.
        is_boundary = np.concatenate(
            [[True], ~self._can_join[data[:-1], data[1:]], [True]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        tokens = self._byte_tokens[data]
        word_ids = counts_to_segment_ids(lengths).astype(np.int32)
        initial_tokens = pa.table(
            {
                "word": word_ids,
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
                "next_token": pa.array(
                    np.roll(tokens, -1), mask=np.diff(word_ids, append=-1) != 0
                ),
            }
        )
        is_long = lengths[word_ids] > LONG_WORD_BYTES
        merged_tokens = pa.concat_tables(
            self._run(query, letters=initial_tokens.filter(row_mask))
            for query, row_mask in (
                (MERGE_LEFTMOST_SQL, ~is_long),
                (MERGE_WITH_REPEATS_SQL, is_long),
            )
            if row_mask.any()
        ).sort_by("word")
        token_offsets = counts_to_offsets(
            np.bincount(merged_tokens["word"].to_numpy())
        )[np.searchsorted(boundaries, offsets)]
        return build_binary_array(
            merged_tokens["token"].to_numpy().astype(TOKEN_DTYPE), token_offsets
        )

    def _run(self, query: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return pa.table(self._database.sql(query))


def with_token_ids(docs_df: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column of packed little-endian uint32 values.

    Each ``SPLIT_PATTERN`` match is encoded independently, with no special tokens. Null text is
    treated as empty and produces no ids. The same rules apply regardless of text or word length.
    Rows are independent, so duplicates get identical ids and empty input gives empty output. An
    existing ``ids`` column is overwritten.
    """

    def create_batch_fn() -> BatchFunction:
        encoder = ChunkedEncoder(RelationalBpe(vocabulary).encode_chunks)
        return lambda texts: [encoder(texts)]

    return with_batch_results(
        docs_df, [F.make_valid_utf8("text")], "ids binary", create_batch_fn
    )


def with_decoded(encoded_df: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column.

    Null or empty ids decode to empty bytes. Rows with an out-of-vocabulary id decode to null.
    """

    def create_batch_fn() -> BatchFunction:
        tokenizer = RelationalBpe(vocabulary)
        return lambda ids: [tokenizer.decode(ids)]

    return with_batch_results(encoded_df, ["ids"], "decoded binary", create_batch_fn)
