"""Tests for PII detection and masking, using Python regular expressions as the reference.

All addresses and numbers in this file are synthetic or published example values.
"""

import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_extra_columns
from touchline.llm.personal_data import mask_personal_data, with_personal_data


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan_pii_spans(spark, texts: list[str | None]) -> list[list]:
    spans_df = with_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", "spans"
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_high_confidence_pii_matches_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        *".-_+@ ()\n0",
        "a",
        "é",
        "🙂",
        "x@y.org",
        "10.0.0.1",
        "256",
        "00255",
        "version ",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "9" * 25,
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts.append("a@b.cc_d@e.ff+g@h.ii.@j.kk")

    detected = scan_pii_spans(spark, texts)

    high_confidence = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in detected
    ]
    assert high_confidence == list(map(plain_spans, texts))
    assert {span[0] for spans in high_confidence for span in spans} == set(
        REFERENCE_RULES
    )


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    adversarial_texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "+1" + " " * 300_000,
    ]
    dense_text = "é 10.0.0.1 x@y.org " * 5000

    *adversarial_spans, long_domain_spans, dense_spans = scan_pii_spans(
        spark, [*adversarial_texts, "a@b" + ".c" * 100_000, dense_text]
    )

    assert adversarial_spans == [[]] * len(adversarial_texts)
    assert [span[:3] for span in long_domain_spans] == [("email", 0, 200_003)]
    assert [span[:3] for span in dense_spans] == plain_spans(dense_text)


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 soon": [("iban", 0.85)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "Amex 3782 822463 10005": [("short_card", 0.75)],
        "Amex 3782 822463 10006": [],
        "about 3782 822463 10005": [],
        "my SSN is 219-09-9999": [("ssn", 0.75)],
        "my SSN is 666-09-9999": [],
        "part 219-09-9999": [],
        "(202) 555-0100 is my phone": [("local_phone", 0.7)],
        f"phone {'far ' * 12} (202) 555-0100": [],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "at 192.0.2.1": [("ip", 0.8)],
        "version 192.0.2.1": [("ip", 0.55)],
    }

    detected = scan_pii_spans(spark, list(cases))

    assert (
        dict(zip(cases, ([(s.kind, s.score) for s in spans] for spans in detected)))
        == cases
    )


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "🙂 é jo@example.org, then 192.0.2.1.\n": "🙂 é <EMAIL>, then <IP>.\n",
        "4111111111111111@example.org+1 202 555 0100": "<EMAIL><PHONE>",
        "x@192.0.2.1.org!": "<EMAIL>!",
        "a 10.0.0.1 " * 600: "a <IP> " * 600,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = list(enumerate(cases))
    docs = with_extra_columns(documents(spark, 2 * rows), "spans")

    masked = mask_personal_data(docs).orderBy("doc_id").collect()

    assert masked == [
        (doc_id, cases[text], "spans") for doc_id, text in rows for _ in range(2)
    ]


@pytest.mark.parametrize("operator", [with_personal_data, mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(with_extra_columns(documents(spark, []), "spans")).collect() == []
