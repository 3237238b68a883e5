"""DuckDB equivalents of the shared text functions, used in the reference SQL that tests compare against."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

_SPACE = r"[\s\v\x{85}\p{Z}]"


def columns(schema: StructType) -> str:
    return ", ".join(schema.names)


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def replace_whitespace(text: str, replacement: str) -> str:
    return f"regexp_replace({text}, '{_SPACE}+', '{replacement}', 'g')"


def is_not_blank(text: str) -> str:
    return f"(NOT regexp_full_match({text}, '(?i){_SPACE}*(nan|none|null)?{_SPACE}*'))"


def null_if_blank(text: str) -> str:
    return f"(CASE WHEN {is_not_blank(text)} THEN {text} END)"


def tidied(text: str) -> str:
    return trim_whitespace(null_if_blank(text))


def collapsed(text: str) -> str:
    """Build an expression that trims and collapses whitespace, returning null for blank text."""
    return replace_whitespace(tidied(text), " ")


def normalize_stored_key(text: str) -> str:
    return null_if_blank(rf"regexp_replace({trim_whitespace(text)}, '\.0$', '')")


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(nullif(regexp_extract({trim_whitespace(text)}, '^{pattern}$'), '') AS DECIMAL(24, 10))"


def plain(decimal_expr: str) -> str:
    """Build an expression that formats a decimal without trailing zeros. The input must have decimal places."""
    return f"rtrim(rtrim({decimal_expr}::VARCHAR, '0'), '.')"


def members(text: str) -> str:
    return f"list_sort(list_distinct([{tidied('piece')} FOR piece IN string_split({text}, ',')]))"


def phone(text: str) -> str:
    digits = rf"regexp_replace({text}, '\P{{Nd}}', '', 'g')"
    return f"""CASE
        WHEN length({digits}) = 12 AND {digits} LIKE '20%' THEN '0' || right({digits}, 10)
        WHEN length({digits}) = 11 AND {digits} LIKE '0%' THEN {digits}
        WHEN length({digits}) = 10 THEN '0' || {digits}
        WHEN length({digits}) = 9 THEN '01' || {digits}
    END"""


def try_parse_timestamp(text: str, pattern: str, timestamp_format: str) -> str:
    text = trim_whitespace(text)
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{timestamp_format}') END)"


def parse_report_date(text: str) -> str:
    iso_date = try_parse_timestamp(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
    us_date = try_parse_timestamp(text, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")
    return f"coalesce({iso_date}, {us_date})"


def matches_rule(text: str) -> str:
    """Build a predicate that checks whether `text` matches the rule table row aliased as `rule`."""
    return f"""(
        IF(rule.match_kind = 'equals', {text} = rule.term, contains({text}, rule.term))
        AND coalesce(contains({text}, rule.and_term), true) AND NOT coalesce(contains({text}, rule.not_term), false)
    )"""


def label(rule_set: str, condition: str) -> str:
    """Build a subquery for the label of the first rule in `rule_set` that satisfies `condition`."""
    return f"(SELECT arg_min(label, rule_id) FROM lookup_rules rule WHERE rule_set = '{rule_set}' AND {condition})"


def distinct_in_order(values: str) -> str:
    """Build an expression that deduplicates a list and drops nulls, preserving order."""
    return f"list_filter({values}, lambda value, place: value IS NOT NULL AND list_position({values}, value) = place)"


def string_agg_distinct(value: str, order_by: str, separator: str = "', '") -> str:
    """Build an aggregate that concatenates distinct non-null values in first-seen order; null if there are none."""
    return f"nullif(array_to_string({distinct_in_order(f'list({value} ORDER BY {order_by})')}, {separator}), '')"


def select_sheet_rows(sheet: str, column_names: Sequence[str]) -> str:
    """Build a subquery for the data rows of published sheets named `sheet`, mapping columns via the header rules."""
    header = trim_whitespace("replace(cell, chr(160), ' ')")
    select_list = ", ".join(
        f"cells[places['{name}']] AS {name}" for name in column_names
    )
    return f"""(
        WITH lines AS (SELECT * FROM published_sheets WHERE sheet = '{sheet}'),
        labels AS (SELECT term, arg_min(label, rule_id) AS label FROM header_rules WHERE feed = '{sheet}' GROUP BY 1),
        top AS (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM lines WHERE row_no = 1),
        found AS (
            SELECT file_id, sheet_no, label, min(place) AS place FROM top JOIN labels ON term = {header} GROUP BY ALL
        ),
        layouts AS (SELECT file_id, sheet_no, map_from_entries(list((label, place))) AS places FROM found GROUP BY ALL)
        SELECT lines.*, {select_list} FROM lines LEFT JOIN layouts USING (file_id, sheet_no) WHERE row_no > 1
    )"""
