"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans, a checksum or range check validates them, and surrounding context
words raise or lower each span's score. The patterns use possessive quantifiers and begin only at
valid match boundaries, so runtime and stack usage stay linear on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.array_expressions import let, prefix_scan

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.25
# Words which suggest that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = "version|release|build|order|invoice|serial|tracking|isbn|sku"
_SPANS_TYPE = """array<struct<
    kind: string, start: int, end: int, byte_start: int, byte_end: int, score: double
>>"""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits passes the Luhn checksum."""
    values = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    total = F.aggregate(
        values, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Return whether an account number passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digit_count_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(min_len, max_len)


def _card_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_len, max_len)(match) & passes_luhn(
        _extract_digits(match)
    )


def _is_ip(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is the base score of a validated match.

    ``hint`` is a literal that every match contains; the regex is skipped for texts without it.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: str
    hint: str = ""


_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex|payment"
_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|cell|fax"

# These kinds are distinctive enough to score above the default threshold in any context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _match: F.lit(True),
        0.9,
        "e-?mail|mail|contact|write",
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.8,
        "ip|address|host|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _card_validator(16, 19),
        0.85,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.8,
        _PHONE_CONTEXT_WORDS,
        "+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        _is_iban,
        0.85,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _card_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.4,
        "ssn|social security|taxpayer",
        hint="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda match: match.rlike(r"^\(?[2-9]"),
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return spans for the pattern's leftmost, non-overlapping matches that pass validation.

    Spark does not return match offsets, so they are derived from the lengths of the matches and of
    the gaps produced by splitting on the same pattern.
    """

    def end_offsets(segments: Column, length_fn: Callable[[Column], Column]) -> Column:
        lengths = F.transform(
            segments["matches"],
            lambda m, i: length_fn(segments["gaps"][i]) + length_fn(m),
        )
        return prefix_scan(lengths, lambda a, b: a + b)

    def compute_score(context: Column) -> Column:
        def contains_any(words: str) -> Column:
            return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

        adjustment = SUPPORT * contains_any(
            recognizer.supporting_words
        ) - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)

    def build_spans(segments: Column, offsets: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            end = offsets["characters"][i + 1]
            byte_end = offsets["bytes"][i + 1]
            before = F.right(segments["gaps"][i], F.lit(CONTEXT_CHARACTERS))
            after = F.left(segments["gaps"][i + 1], F.lit(CONTEXT_CHARACTERS))
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                (byte_end - F.octet_length(match)).alias("byte_start"),
                byte_end.alias("byte_end"),
                let(F.concat_ws(" ", before, after), compute_score).alias("score"),
            )
            return F.when(recognizer.confirms(match), fields)

        return F.array_compact(F.transform(segments["matches"], build_span))

    def locate_spans(segments: Column) -> Column:
        offsets = F.struct(
            end_offsets(segments, F.length).alias("characters"),
            end_offsets(segments, F.octet_length).alias("bytes"),
        )
        return let(offsets, lambda bound: build_spans(segments, bound))

    def matches_to_spans(matches: Column) -> Column:
        segments = F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        )
        return F.when(F.size(matches) > 0, let(segments, locate_spans))

    spans = let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )
    return F.coalesce(
        F.when(text.contains(recognizer.hint), spans), F.array().cast(_SPANS_TYPE)
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the PII spans scoring at least ``threshold``, ordered by recognizer, then by start.

    ``start`` and ``end`` are code point offsets, with ``end`` exclusive. Spans of different kinds
    may overlap. A text that is null or contains neither a digit nor an ``@`` has no spans.
    """
    spans = F.concat(
        *(_find_recognizer_spans(text, recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(spans, lambda span: span["score"] >= threshold)
    return F.when(text.rlike("[0-9@]"), accepted).otherwise(F.array().cast(_SPANS_TYPE))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<EMAIL>``, merging overlaps."""

    def replace_spans(
        content: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = F.substr(
                content, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            ).cast("string")
            segment = F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["byte_start"] >= max_ends[i], segment)

        suffix = F.substr(content, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def apply_mask(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["byte_end"], lambda a, b: F.greatest(a, b))
        bindings = F.struct(
            text.cast("binary").alias("content"), max_ends.alias("covered")
        )
        masked = let(
            bindings,
            lambda bound: replace_spans(
                bound["content"], sorted_spans, bound["covered"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (
            span[name].alias(name) for name in ("byte_start", "byte_end", "kind")
        )
        return F.struct(start, (-span["byte_end"]).alias("longest_first"), end, kind)

    return let(F.sort_array(F.transform(spans, to_sort_key)), apply_mask)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column by applying ``find_pii_spans`` to each document's full text.

    Rows are processed independently, including duplicates and those with null ids. A null or empty
    text has no spans. Empty input gives empty output, and an existing ``spans`` column is replaced.
    """
    return docs.withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers, threshold)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask PII in the ``text`` column. Null texts and texts without PII are unchanged."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, threshold))
    )
