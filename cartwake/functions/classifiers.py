"""Free-text classification driven by the rule table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    transform,
)

from cartwake.functions.text import (
    ColumnOrName,
    blank_to_null,
    to_column,
    empty_to_null,
    fold,
    split_comma_list,
    strip,
)
from cartwake.rules import RuleBook

# Carrier failure code: an uppercase A or U followed by two digits, matched as a whole word.
_PROBLEM_CODE = r"(?<![\p{L}\p{N}_])[AU]\p{Nd}{2}(?![\p{L}\p{N}_])"


def map_carrier_status(
    raw_status: ColumnOrName, carrier: str, rules: RuleBook
) -> Column:
    """Map a carrier's trimmed status text to the canonical status, or null if no rule matches."""
    return rules.rule_set("status", carrier).keeping_labels().label(raw_status)


def classify_problem_by_code(reason: ColumnOrName, rules: RuleBook) -> Column:
    """Return the category of the first failure code in `reason`. Later codes are ignored."""
    return rules.rule_set("problem_code").label(
        regexp_extract(reason, _PROBLEM_CODE, 0)
    )


def classify_problem_by_keyword(reason: ColumnOrName, rules: RuleBook) -> Column:
    return rules.rule_set("problem_word").label(lower(reason))


def problem_category(reason: ColumnOrName, rules: RuleBook) -> Column:
    """Classify a trimmed failure reason by code, then by keyword, falling back to the reason itself."""
    return coalesce(
        classify_problem_by_code(reason, rules),
        classify_problem_by_keyword(reason, rules),
        reason,
    )


def payment_class(gateway: ColumnOrName, rules: RuleBook) -> Column:
    """Classify a payment gateway as `COD` or `Paid - <method>`. A null gateway means cash on delivery."""
    return coalesce(
        rules.rule_set("payment").label(lower(gateway)),
        concat(lit("Paid - "), gateway),
        lit("COD"),
    )


def split_tags(text: ColumnOrName) -> Column:
    """Split comma-separated tags into an array of trimmed, non-empty values, preserving order."""
    return array_remove(split_comma_list(text), "")


def clean_tags(tags: ColumnOrName) -> Column:
    """Drop null and empty tags from an array, then trim and lowercase the rest. Never returns null."""
    non_empty_tags = F.filter(coalesce(tags, array()), lambda tag: tag != "")
    return transform(non_empty_tags, lambda tag: lower(strip(tag)))


def classify_confirmation_status(tags: ColumnOrName, rules: RuleBook) -> Column:
    """Return the confirmation call outcome from the first rule matching any cleaned tag, else the first tag."""
    return coalesce(
        rules.rule_set("confirmation").label_of_any(tags), get(tags, 0), lit("No Tag")
    )


def get_courier_from_tags(tags: ColumnOrName, rules: RuleBook) -> Column:
    """Return the courier for the first cleaned tag that matches a courier rule, or `Unknown`."""
    couriers = array_compact(transform(tags, rules.rule_set("courier").label))
    return coalesce(get(couriers, 0), lit("Unknown"))


def lookup_catalogue_name(
    sku: ColumnOrName, fallback: ColumnOrName, rules: RuleBook
) -> Column:
    """Look up the catalogue name for the trimmed SKU, returning `fallback` if it is not found."""
    return coalesce(rules.rule_set("sku").label(strip(sku)), fallback)


def product_by_alias(name: ColumnOrName, rules: RuleBook) -> Column:
    """Resolve a product alias to its catalogue name, matching the full string with case and whitespace normalized.

    Unmatched names are returned unchanged and blank names become null.
    """
    name = blank_to_null(name)
    aliases = rules.rule_set("product_alias").with_terms(
        lambda term: " ".join(term.lower().split())
    )
    return coalesce(aliases.label(fold(name)), name)


def product_list(description: ColumnOrName, rules: RuleBook) -> Column:
    """Resolve product aliases in a comma-separated description, deduplicate, and join with ` , `."""
    aliases = rules.rule_set("product_alias")
    raw_names = array_remove(
        split_comma_list(blank_to_null(to_column(description))), ""
    )
    names = transform(
        raw_names, lambda raw_name: coalesce(aliases.label(lower(raw_name)), raw_name)
    )
    return empty_to_null(array_join(array_distinct(names), " , "))
