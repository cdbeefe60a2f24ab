"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two words  ",
    "tabs\tand\nline\r\nbreaks \n\n  in   runs ",
    "it's we'll I'M 'tis '' 12.5% a1b2",
    "no break  wide 　 space \x85 \x1c\x1f ​ end  ",
    "Ünïcödé İı ß 文字 🙂🙂 é \x00 ﻿",
    "<|endoftext|> is only text",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose value is the column name."""
    return docs.withColumns({name: F.lit(name) for name in names})


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words that are unlikely to repeat."""
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` in which each edit replaces a word with zero to two new ones."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_random_words(rng, rng.randint(0, 2))
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def build_shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(rows: Sequence[Row], n: int, threshold: str) -> list[tuple]:
    """Return each row's id, shingle count and the smallest id in its connected component."""
    shingles = [build_shingles(text, n) for _, text in rows]
    labels, min_similarity = list(range(len(rows))), Fraction(threshold)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap >= min_similarity * len(shingles[a] | shingles[b])
            and labels[a] != labels[b]
        ):
            labels = [labels[a] if g == labels[b] else g for g in labels]
    ids = {
        g: [i for (i, _), h in zip(rows, labels) if h == g and i is not None]
        for g in set(labels)
    }
    return [
        (i, len(s), min(ids[g], default=None))
        for (i, _), s, g in zip(rows, shingles, labels)
    ]


def brute_force_substring_dedup(rows: Sequence[Row], length: int) -> list[tuple]:
    """Return each row's id, word count, removed word count and remaining words."""

    def iter_windows(words: list[str]) -> Iterable[tuple[int, tuple[str, ...]]]:
        return (
            (i, tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        )

    min_id_by_window: dict[tuple[str, ...], int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(split_words(text)):
            min_id_by_window.setdefault(window, doc_id)

    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, w in iter_windows(words)
            if doc_id is not None and min_id_by_window[w] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + length)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results
