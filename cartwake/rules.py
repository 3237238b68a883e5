"""Compile the rule table's value mappings and catalogue entries into column expressions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, get, least

from cartwake.errors import InputError
from cartwake.functions.lookups import collection_literal, lookup
from cartwake.functions.text import ColumnOrName, to_column

# Rules are embedded in the query plan as literals and serialized to every task. They are maintained manually
# and do not grow with order volume, so a table above this size is assumed to be a mistake and rejected.
MAX_RULES = 100_000


@dataclass(frozen=True)
class Rule:
    """Assigns `label` to text that equals or contains `term`, contains `and_term` and does not contain `not_term`."""

    term: str
    label: str
    match_kind: str = "equals"
    and_term: str | None = None
    not_term: str | None = None
    rule_set: str = ""
    feed: str = "any"

    def allows(self, text: str) -> bool:
        """Return whether `text` satisfies the `and_term` and `not_term` conditions."""
        return (self.and_term is None or self.and_term in text) and (
            self.not_term is None or self.not_term not in text
        )

    def occurs_in(self, text: Column) -> Column:
        condition = text.contains(self.term)
        if self.and_term is not None:
            condition &= text.contains(self.and_term)
        if self.not_term is not None:
            condition &= ~text.contains(self.not_term)
        return condition


class RuleSet:
    """Rules in priority order: the first matching rule determines the label."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)

    def terms(self, label: str | None = None) -> list[str]:
        """Return the sorted distinct terms, optionally filtered by `label`."""
        return sorted({rule.term for rule in self.rules if label in (None, rule.label)})

    def keeping_labels(self, *others: "RuleSet") -> "RuleSet":
        """Return these rules followed by an identity rule for each label in this set and in `others`."""
        labels = dict.fromkeys(
            rule.label for rule_set in (self, *others) for rule in rule_set.rules
        )
        return RuleSet([*self.rules, *(Rule(label, label) for label in labels)])

    def with_terms(self, transform: Callable[[str], str]) -> "RuleSet":
        return RuleSet(replace(rule, term=transform(rule.term)) for rule in self.rules)

    def label(self, text: ColumnOrName) -> Column:
        """Return the label of the first rule that matches `text`, or null."""
        return self._label_at(self._priority(to_column(text)))

    def label_of_any(self, texts: ColumnOrName) -> Column:
        """Return the label of the first rule that matches any single element of the array `texts`, or null."""
        return self._label_at(array_min(F.transform(texts, self._priority)))

    def _label_at(self, priority: Column) -> Column:
        return get(
            collection_literal([rule.label for rule in self.rules], "array<string>"),
            priority,
        )

    def _priority(self, text: Column) -> Column:
        """Return the first matching rule's index, using one lookup for exact rules and CASE WHEN for substring rules."""
        exact_indexes: dict[str, int] = {}
        case_expr = None
        for index, rule in enumerate(self.rules):
            if rule.match_kind == "contains":
                case_expr = (F if case_expr is None else case_expr).when(
                    rule.occurs_in(text), index
                )
            elif rule.allows(rule.term):
                exact_indexes.setdefault(rule.term, index)
        if case_expr is None:
            return lookup(text, exact_indexes, "int")
        return (
            least(lookup(text, exact_indexes, "int"), case_expr)
            if exact_indexes
            else case_expr
        )


class RuleBook:
    """All rules in priority order, selectable by rule set and feed."""

    def __init__(self, rules: Iterable[Rule]):
        self._rules = tuple(rules)

    @classmethod
    def from_table(cls, table: DataFrame, max_rules: int = MAX_RULES) -> "RuleBook":
        """Read the rule table, where a lower `rule_id` means a higher priority."""
        fields = (
            "term",
            "label",
            "match_kind",
            "and_term",
            "not_term",
            "rule_set",
            "feed",
        )
        rows = table.select("rule_id", *fields).take(max_rules + 1)
        if len(rows) > max_rules:
            raise InputError(f"the rule table has more than {max_rules} rows")
        return cls(Rule(*row[1:]) for row in sorted(rows, key=lambda row: row.rule_id))

    def rule_set(self, name: str, feed: str | None = None) -> RuleSet:
        return RuleSet(
            rule
            for rule in self._rules
            if rule.rule_set == name and feed in (None, rule.feed)
        )
