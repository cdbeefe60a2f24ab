"""Sentence-based licence detection using only built-in Spark functions.

Text is split into sentences, each sentence is normalised and mapped to the tags of known licence
sentences, and the tag sequence is matched against ordered rules. Based on
German, Manabe and Inoue, "A sentence-matching method for automatic license identification" (2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.array_expressions import let
from touchline.llm.batches import with_struct_fields
from touchline.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    FALLBACK_RULES,
    GRANT_PATTERNS,
    NAME_PATTERNS,
    NORMALIZATION_RULES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_RULE,
    LicenseRule,
)

# Split on terminal punctuation followed by whitespace (except "v." for "version"), or on a line with
# no alphanumerics. A single newline is not a boundary because notices are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_UNKNOWN_LICENSE_TAGS = ("OtherGrant", "OtherName")


def normalize_sentence(sentence: Column) -> Column:
    """Normalise comment markers, newlines, punctuation and UK spelling in a lowercased sentence."""
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def sentence_ids(text: Column) -> Column:
    """Return the tags of the known licence sentences in ``text``, in order.

    A heading or list that combines several known sentences yields all of their tags. A sentence
    containing a grant yields every licence named after the grant, up to the next denial.
    """

    def drop_ungranted_names(clause: Column) -> Column:
        without_names = F.regexp_replace(clause, f"<(?:{'|'.join(NAME_PATTERNS)})>", "")
        return F.when(
            clause.rlike(f"^<(?:{'|'.join(GRANT_PATTERNS)})>"), clause
        ).otherwise(without_names)

    def tag_sentence(sentence: Column) -> Column:
        for tag, pattern in SENTENCE_PATTERNS.items():
            sentence = F.regexp_replace(
                sentence, f"(?<![^ ])(?:{pattern})(?![^ ])", f"<{tag}>"
            )
        clauses = F.split(sentence, f"(?=<(?:Denial|{'|'.join(GRANT_PATTERNS)})>)")
        filtered_sentence = F.array_join(F.transform(clauses, drop_ungranted_names), "")
        return F.regexp_extract_all(filtered_sentence, F.lit(r"<(?!Grant>)(\w+)>"), 1)

    def has_keyword(passage: Column) -> Column:
        return F.exists(
            F.lit(list(LICENSE_KEYWORDS)), lambda keyword: passage.contains(keyword)
        )

    def extract_tags(lower_text: Column) -> Column:
        sentences = F.filter(F.split(lower_text, _SENTENCE_END), has_keyword)
        tags = F.transform(
            sentences, lambda sentence: tag_sentence(normalize_sentence(sentence))
        )
        return F.when(has_keyword(lower_text), F.flatten(tags))

    return F.coalesce(let(F.lower(text), extract_tags), F.array().cast("array<string>"))


def _format_tag_sequence(tags: Column) -> Column:
    return F.array_join(
        F.transform(tags, lambda tag: F.concat(F.lit("<"), tag, F.lit(">"))), ""
    )


def _apply_rules(tag_sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply rules in order, consuming tags. Return the ``matched`` rules and the tags ``left``."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        tag_patterns = (
            f"(?:<(?:{tag.rstrip('?')})>){'?' * tag.endswith('?')}"
            for tag in rule.sentences.split()
        )
        fields = rule._replace(sentences="".join(tag_patterns))._asdict()
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["left"], rule["sentences"], F.lit("<>"))
        updated = make_state(remaining, F.concat(acc["matched"], F.array(rule)))
        return F.when(F.regexp_like(acc["left"], rule["sentences"]), updated).otherwise(
            acc
        )

    rule_array = F.array(*map(rule_to_struct, rules))
    candidates = F.slice(
        rule_array, 1, F.when(tag_sequence != "", len(rules)).otherwise(0)
    )
    return F.aggregate(
        candidates, make_state(tag_sequence, F.slice(rule_array, 1, 0)), apply_rule
    )


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses``, the most restrictive ``license_category`` and the matched ``sentence_ids``.

    Reports every licence listed in a grant, excluding those that are denied or only mentioned.
    Unrecognised licences are reported as ``Unknown``, even alongside known ones. Text that is null,
    empty or has no notice gets empty arrays and the category ``none``. Long text is not truncated.
    Rows are processed independently, so null ids and duplicates get no special handling and empty
    input produces empty output. Existing columns with the output names are overwritten.
    """

    def detect_licenses(tags: Column) -> Column:
        def apply_fallbacks(rule_result: Column) -> Column:
            unknown_tags = _format_tag_sequence(
                F.filter(tags, lambda tag: tag.isin(*_UNKNOWN_LICENSE_TAGS))
            )
            matched = rule_result["matched"]
            remaining = F.concat(rule_result["left"], unknown_tags)
            unknown = _apply_rules(remaining, [UNKNOWN_RULE])["matched"]
            fallback = F.slice(_apply_rules(remaining, FALLBACK_RULES)["matched"], 1, 1)
            return F.when(F.size(matched) > 0, F.concat(matched, unknown)).otherwise(
                fallback
            )

        def build_output(matched: Column) -> Column:
            strictest = F.get(
                F.array_intersect(F.lit(list(CATEGORIES)), matched["category"]), 0
            )
            return F.struct(
                F.array_distinct(matched["license"]).alias("licenses"),
                F.coalesce(strictest, F.lit("none")).alias("license_category"),
                tags.alias("sentence_ids"),
            )

        known_tags = F.filter(tags, lambda tag: ~tag.isin(*_UNKNOWN_LICENSE_TAGS))
        rule_result = _apply_rules(_format_tag_sequence(known_tags), RULES)
        return let(let(rule_result, apply_fallbacks), build_output)

    return with_struct_fields(docs, let(sentence_ids(F.col("text")), detect_licenses))
