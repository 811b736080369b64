"""Rule-based licence detection using sentence matching.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). Text is split into sentences. Those with a legal term
are normalised and mapped to the ids of known licence sentences. Rules are then matched in order
against the id sequence. Each rule consumes the ids it matches, so a three-clause BSD licence is
not also reported as two-clause BSD. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.llm import license_catalog
from tripclock.llm.columns import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)

UNKNOWN = "Unknown"

# Sentence-ending punctuation (except the dot in "v. 2"), or a line with no letters or digits.
_SENTENCE_END = r"[.!?](?<! [vV]\.)\s++|\n[^\p{L}\p{N}\n]*+\n"


@dataclass(frozen=True)
class Catalog:
    """Licence detection patterns and rules. See ``license_catalog`` for details and defaults."""

    legal_terms: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str, str]]
    categories: Sequence[str]


DEFAULT_CATALOG = Catalog(
    license_catalog.LEGAL_TERMS,
    license_catalog.SENTENCE_PATTERNS,
    license_catalog.RULES,
    license_catalog.CATEGORIES,
)


def scan_licenses(
    documents: DataFrame, catalog: Catalog = DEFAULT_CATALOG, text_col: str = "text"
) -> DataFrame:
    """Detect licences in each document's full text, adding or replacing these columns:

    - ``sentence_ids``: the ids of the legal sentences in order; ``Unknown`` if unrecognised.
    - ``licenses``: the distinct matching licences, in rule order.
    - ``license_category``: the most restrictive matching category. If no rule matches, this is
      ``unknown`` when the text has a legal sentence and ``none`` otherwise.

    Null or empty text has no sentences. If two rules match the same sentences, the earlier takes
    precedence. Rows are independent: duplicate rows, other columns and empty inputs pass through.
    """
    df = stash_columns(documents, text=F.col(text_col))
    df = with_columns_evaluated_once(df, ids=_sentence_ids(F.col("text"), catalog))
    df = with_columns_evaluated_once(df, matched=_match_rules(F.col("ids"), catalog))

    categories = F.array(*map(F.lit, catalog.categories))
    strictest_category = F.get(
        F.array_intersect(categories, F.col("matched")["category"]), 0
    )
    fallback_category = F.when(F.size("ids") > 0, "unknown").otherwise("none")
    output_columns = {
        "sentence_ids": F.col("ids"),
        "licenses": F.array_distinct(F.col("matched")["license"]),
        "license_category": F.coalesce(strictest_category, fallback_category),
    }
    return restore_columns(df, documents, output_columns)


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case a sentence, standardise spelling and versions, and surround tokens with spaces."""
    sentence = F.lower(sentence)
    for pattern, replacement in license_catalog.SPELLING_REPLACEMENTS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.concat(F.lit(" "), F.trim(sentence), F.lit(" "))


def _sentence_ids(text: Column, catalog: Catalog) -> Column:
    legal_pattern = "(?i)" + "|".join(catalog.legal_terms)

    def classify_sentence(sentence: Column) -> Column:
        """Return matching ids by position. Unpunctuated clauses merge, so there may be several."""
        matches = [
            F.struct(
                F.regexp_instr(sentence, F.lit(f" (?:{pattern}) ")).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in catalog.sentences.items()
        ]
        return F.sort_array(
            F.filter(F.array(*matches), lambda match: match["place"] > 0)
        )["name"]

    sentences = F.filter(F.split(text, _SENTENCE_END), lambda s: s.rlike(legal_pattern))
    matched_ids = F.transform(
        F.transform(sentences, lambda s: normalise_sentence(s)), classify_sentence
    )
    ids_per_sentence = F.transform(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
    )
    return F.when(text.rlike(legal_pattern), F.flatten(ids_per_sentence)).otherwise(
        F.array().cast("array<string>")
    )


def _match_rules(sentence_ids: Column, catalog: Catalog) -> Column:
    """Return the matching rules, applying each in order to the ids not yet consumed."""

    def build_rule(license: str, category: str, sequence: str) -> Column:
        fields = {
            "license": license,
            "category": category,
            "pattern": _sequence_to_regex(sequence),
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def build_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["left"], rule["pattern"], F.lit("<>"))
        updated = build_state(remaining, F.array_append(acc["matched"], rule))
        return F.when(F.regexp_like(acc["left"], rule["pattern"]), updated).otherwise(
            acc
        )

    rules = F.array(*(build_rule(*rule) for rule in catalog.rules))
    no_matches = F.array().cast(
        "array<struct<license: string, category: string, pattern: string>>"
    )
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    matched = F.aggregate(rules, build_state(sequence, no_matches), apply_rule)[
        "matched"
    ]
    return F.when(F.size(sentence_ids) > 0, matched).otherwise(no_matches)


def _sequence_to_regex(sequence: str) -> str:
    """Convert a rule sequence such as ``"A B? C"`` to a regex that matches ``"<A><B><C>"``."""
    tokens = sequence.split()
    return "".join(
        f"(?:<{token[:-1]}>)?" if token[-1] == "?" else f"<{token}>" for token in tokens
    )
