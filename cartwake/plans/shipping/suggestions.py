"""Suggest categories for failure reasons that match no rule, to help maintain the rule table.

A known failure code maps to its category even if it is lowercase, attached to a word, or preceded by another code.
A fuzzy match on a keyword or category name anywhere in the reason also maps to a known category.

The remaining reasons are clustered into new groups. Two texts are equivalent if they have the same words after
normalizing case, punctuation and spelling. Each reason is assigned to the most frequent normalized reason that
matches either its full text or one of its clauses.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    concat,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    struct,
    transform,
    upper,
)

from cartwake.functions.lookups import collection_literal
from cartwake.functions.text import ColumnOrName, collapse_whitespace
from cartwake.operators.columns import aliased_columns
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.skew import skew_join
from cartwake.operators.spellings import count_spellings, canonicalize_spellings
from cartwake.plans.shipping.cells import categorize_reasons
from cartwake.rules import RuleBook, RuleSet
from cartwake.session import materialize
from cartwake.sources.catalog import read_rules, read_table

# A fuzzy match allows at most one edit per this many characters of the phrase.
CHARACTERS_PER_EDIT = 5
# Minimum similarity (0 to 100) for treating a word as a misspelling of a more frequent one.
WORD_SIMILARITY = 80

_CLAUSE_END = r"[:;!?()\n؛؟]|\.\s|\s[-–—]\s"
_PHRASES_SCHEMA = "array<struct<phrase: string, suggestion: string, text: string, edits: int, pieces: array<string>>>"


def _normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and space-pad the text, collapsing runs of punctuation and whitespace to a single space."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " "
    )


def _find_known_code(reason_col: str, code_rules: RuleSet) -> Column:
    """Return the first known code found anywhere in the reason, or null."""
    extracted_codes = regexp_extract_all(upper(reason_col), lit(r"[AU]\d\d(?!\d)"), 0)
    return get(
        F.filter(extracted_codes, lambda code: code_rules.label(code).isNotNull()), 0
    )


def _build_known_phrases(spark: SparkSession, rules: RuleBook) -> list[dict]:
    """Build the phrases to match from keywords and category names, splitting each into `max_edits + 1` segments."""
    keywords = rules.rule_set("problem_word").keeping_labels(
        rules.rule_set("problem_code")
    )
    labels = {rule.term: rule.label for rule in reversed(keywords.rules)}
    (normalized_terms,) = (
        spark.range(1)
        .select(
            transform(
                collection_literal(list(labels), "array<string>"), _normalize_text
            )
        )
        .first()
    )
    phrases = []
    for (term, label), text in zip(labels.items(), normalized_terms, strict=True):
        max_edits = len(text) // CHARACTERS_PER_EDIT
        offsets = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
        segments = [text[start:end] for start, end in pairwise(offsets)]
        phrases.append(
            {
                "phrase": term,
                "suggestion": label,
                "text": text,
                "edits": max_edits,
                "pieces": segments,
            }
        )
    return [phrase for phrase in phrases if phrase["text"].strip()]


def _fuzzy_match_phrases(unmatched: DataFrame, phrases: list[dict]) -> DataFrame:
    """Return the best fuzzy match, if any, for each reason_id: `phrase`, `suggestion` and `similarity`.

    Candidate substrings start at every word. A match within the edit limit leaves at least one phrase segment
    intact, so edit distance is only computed for candidates that contain a segment.
    """
    max_length = max(
        (len(phrase["text"]) + phrase["edits"] for phrase in phrases), default=1
    )
    candidates_sql = "inline(filter(phrases, it -> exists(it.pieces, piece -> contains(wording, piece))))"
    distances_sql = "transform(sequence(-edits, edits), slack -> levenshtein(left(passage, length(text) + slack), text))"
    matches = (
        unmatched.withColumn("phrases", collection_literal(phrases, _PHRASES_SCHEMA))
        .selectExpr("reason_id", "wording", candidates_sql)
        .withColumn(
            "passage",
            explode(
                regexp_extract_all("wording", lit(f"(?=( .{{1,{max_length}}}))"), 1)
            ),
        )
        .filter(
            "exists(pieces, piece -> contains(left(passage, length(text) + edits), piece))"
        )
        .withColumn("distance", expr(f"array_min({distances_sql})"))
        .filter("distance <= edits")
        .selectExpr(
            "reason_id",
            "phrase",
            "suggestion",
            "1 - distance / length(text) AS similarity",
        )
    )
    return deduplicate_by_key(
        matches, ["reason_id"], ["similarity", "phrase"], keep="last"
    )


def _cluster_unmatched_reasons(unmatched: DataFrame) -> DataFrame:
    """Assign each reason_id with at least one word to a `group`, named after its text's most frequent spelling."""
    clauses = transform(split("reason", _CLAUSE_END), _normalize_text)
    parts = posexplode(array_union(array("wording"), clauses)).alias("part", "text")
    tokens = unmatched.select("reason_id", "row_count", parts).selectExpr(
        "reason_id",
        "row_count",
        "part",
        "posexplode(regexp_extract_all(text, '[^ ]+', 0)) AS (place, word)",
    )
    tokens = materialize(tokens, "reason-words")
    token_counts = count_spellings(
        tokens.filter("part = 0"), "word", weight="row_count"
    )
    fingerprints = (
        canonicalize_spellings(
            tokens, "word", token_counts, WORD_SIMILARITY, ["reason_id", "place"]
        )
        .groupBy("reason_id", "part")
        .agg(*aliased_columns(evened="bit_xor(xxhash64(place, word))"))
    )
    fingerprints = materialize(fingerprints, "wordings")
    canonical_spelling = max_by(
        collapse_whitespace("reason"), struct("row_count", "reason")
    ).alias("group")
    groups = (
        fingerprints.filter("part = 0")
        .join(unmatched, "reason_id")
        .groupBy("evened")
        .agg(canonical_spelling, *aliased_columns(rows="sum(row_count)"))
    )
    candidates = skew_join(
        fingerprints, groups, ["evened"], spread_by=["reason_id"], how="inner"
    )
    best_matches = deduplicate_by_key(
        candidates, ["reason_id"], [desc("rows"), length("group"), "group"]
    )
    return best_matches.select("reason_id", "group")


def suggest_categories(carrier_rows: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per unmatched reason with its `suggestion` and `kind` (known category or new group).

    For a known category, `phrase` holds the matched code or phrase and `similarity` holds the match score.
    """
    code_rules = rules.rule_set("problem_code")
    reasons = (
        categorize_reasons(carrier_rows, rules)
        .filter("matched_by = 'unmatched'")
        .select("reason", "row_count")
    )
    derived_columns = {
        "reason_id": sha1("reason"),
        "wording": _normalize_text("reason"),
        "code": _find_known_code("reason", code_rules),
    }
    unmatched = materialize(reasons.withColumns(derived_columns), "uncovered-reasons")
    without_code = unmatched.filter("code IS NULL")
    fuzzy_matches = materialize(
        _fuzzy_match_phrases(
            without_code, _build_known_phrases(carrier_rows.sparkSession, rules)
        ),
        "near-copies",
    )
    groups = _cluster_unmatched_reasons(
        without_code.join(fuzzy_matches, "reason_id", "left_anti")
    )
    return (
        unmatched.join(fuzzy_matches, "reason_id", "left")
        .join(groups, "reason_id", "left")
        .select(
            "reason",
            "row_count",
            coalesce(
                code_rules.label("code"),
                "suggestion",
                "group",
                collapse_whitespace("reason"),
            ).alias("suggestion"),
            *aliased_columns(
                kind="IF(coalesce(code, phrase) IS NULL, 'new_group', 'known_category')",
                phrase="coalesce(code, phrase)",
                similarity="IF(code IS NULL, similarity, 1)",
            ),
        )
    )


def suggest_problem_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known category or a new group for each failure reason that matches no code or keyword rule."""
    return suggest_categories(
        read_table(spark, data_dir, "carrier_rows"), read_rules(spark, data_dir)
    )
