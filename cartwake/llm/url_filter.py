"""Filter pages by URL, propagating blocks to the aliases of each blocked page.

Rules match a URL by host and path. Redirects and canonical links mark two URLs as aliases of the same page. Their
connected components are computed in Spark, and a block on any member propagates to all members with no matching rule.
This step shuffles only URLs and never collects links to the driver. A small rule set is inlined in the query plan, so
only URLs that have an alias are joined to the pages. A large rule set is joined as a DataFrame.
"""

import html
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from cartwake.functions.lookups import lookup
from cartwake.llm.exact_dedup import lower_ascii
from cartwake.llm.kernels import column, flat_map_kernel, to_kernel_text, flatten_struct
from cartwake.operators.columns import (
    prevent_inlining,
    aliased_columns,
    union_by_name,
    unique_column_name,
)
from cartwake.operators.graph import with_connected_components
from cartwake.operators.skew import skew_join
from cartwake.session import materialize

ALLOW, BLOCK = "allow", "block"
PERMANENT_REDIRECTS = (301, 308)
# Maximum rule count and maximum rule length for inlining the rules in the query plan.
LISTED_RULES, _LONGEST_LISTED_RULE = 1_000, 1_000

# When several rules match a URL, the one with the highest sort key wins.
_PRECEDENCE = f"length(host || path), verdict = '{ALLOW}', length(host)"
_INLINE_RULE_SCHEMA = "struct<rank: int, path: string, rule: string, verdict: string>"
# Capture groups: scheme (everything before the first `://`), host, path and query.
_URL_PARTS = r"(?s)\A(.*?)://([^/?#]*+)([^?#]*+)([^#]*+)"
# Matches tags that can declare an alias, plus the comments and raw-text elements in which such tags are ignored.
_LINK_TAGS = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          |(base|body|link|meta)(?=[\s/>])((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A meta refresh under ten seconds counts as a redirect. A longer delay is a page timeout, e.g. to a login form.
_REFRESH = re.compile(
    r"""(?is)\s*[0-9](?:\.[0-9]*)?[\s;,]+(?:url\s*=\s*)?["']?([^"']*)"""
)
# Captures the target and parameters of one entry in a Link header (RFC 8288).
_HEADER_LINK = re.compile(r'<([^<>]*+)>((?:[^,"<]++|"[^"]*+")*+)')
_LINK_SCHEMA = "source string, target string, kind string"


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples. Large blocklists can be read with the same schema."""
    schema = pa.struct(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rules), schema))
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return lower_ascii(regexp_extract(url, _URL_PARTS, 2))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(url, _URL_PARTS, 3)


def _address(url: Column) -> Column:
    """Normalize `url` as a join key: lowercase the scheme and host, and drop the fragment. Null if it has no `://`."""
    scheme, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 4))
    return when(
        url.contains("://"),
        concat(lower_ascii(scheme), lit("://"), url_host(url), url_path(url), query),
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Extract alias links from page HTML as rows of `source`, `target` and `kind`.

    `kind` is `canonical` for a canonical link before the body and `redirect` for a meta refresh under ten seconds.
    Relative targets are resolved. Links in comments or scripts, non-HTTP(S) links and pages without a URL are skipped.
    """
    candidates = pages.filter(
        column(url).contains("://") & column(html).rlike("(?i)canonical|refresh")
    )
    return flat_map_kernel(
        candidates,
        partial(_extract_links, _parse_html_links),
        _LINK_SCHEMA,
        to_kernel_text(html),
        to_kernel_text(url),
    )


def extract_header_links(
    responses: DataFrame,
    redirects: Collection[int] = PERMANENT_REDIRECTS,
    url: str = "url",
    status: str = "status",
    headers: str = "headers",
) -> DataFrame:
    """Extract alias links from the HTTP headers in a crawler's response log, with the same schema as `alias_links`.

    `headers` is a map column whose keys are matched case-insensitively. A status in `redirects` yields its `Location`
    as a `redirect`. Temporary redirects are excluded by default because they often send unrelated pages to the same
    login form. A 2xx response yields the `canonical` links in its `Link` header, the only way for a PDF to declare one.
    Rows with a null status, headers or URL are skipped, and empty input gives empty output. Duplicate rows produce
    duplicate links.
    """
    entries = responses.select(
        column(url), column(status).try_cast("int"), explode(column(headers))
    )
    entries = entries.toDF("url", "status", "name", "value").filter(
        "contains(url, '://')"
    )
    name = lower("name")
    locations = entries.filter(
        (name == "location") & col("status").isin(list(redirects))
    )
    links = entries.filter(
        (name == "link")
        & col("status").between(200, 299)
        & col("value").ilike("%canonical%")
    )
    inputs = to_kernel_text("value"), to_kernel_text("url")
    return union_by_name(
        flat_map_kernel(
            locations,
            partial(_extract_links, _parse_location_header),
            _LINK_SCHEMA,
            *inputs,
        ),
        flat_map_kernel(
            links, partial(_extract_links, _parse_link_header), _LINK_SCHEMA, *inputs
        ),
    )


def _extract_links(
    targets: Callable[[str, str], Iterable[tuple[str, str]]],
    texts: pa.Array,
    urls: pa.Array,
) -> dict:
    pairs = zip(texts.to_pylist(), urls.to_pylist(), strict=True)
    links = [
        (url, *link)
        for text, url in pairs
        for link in dict.fromkeys(targets(text, url))
    ]
    return {
        name: [link[index] for link in links]
        for index, name in enumerate(("source", "target", "kind"))
    }


def _parse_html_links(page: str, url: str) -> Iterator[tuple[str, str]]:
    base_url, in_body = None, False
    for tag_match in _LINK_TAGS.finditer(page):
        tag, raw_attrs = (tag_match[2] or "").lower(), _parse_attributes(
            tag_match[3] or ""
        )
        # Skip tags with URLs or character references that Python cannot parse.
        with suppress(ValueError):
            attrs = {
                name: _unescape_attribute(value) for name, value in raw_attrs.items()
            }
            in_body, target, kind = in_body or tag == "body", "", "canonical"
            if tag == "base" and base_url is None and "href" in attrs:
                base_url = urljoin(url, attrs["href"])
            elif (
                tag == "link"
                and not in_body
                and "canonical" in attrs.get("rel", "").lower().split()
            ):
                target = attrs.get("href")
            elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
                target, kind = (
                    refresh := _REFRESH.match(attrs.get("content", ""))
                ) and refresh[1].strip(), "redirect"
            yield from _resolve_link(base_url or url, target, kind)


def _parse_location_header(header: str, url: str) -> Iterator[tuple[str, str]]:
    return _resolve_link(url, header.strip(), "redirect")


def _parse_link_header(header: str, url: str) -> Iterator[tuple[str, str]]:
    for target, raw_params in _HEADER_LINK.findall(header):
        params = _parse_attributes(raw_params.replace(";", " "))
        # A link with an `anchor` parameter describes a different resource.
        if (
            "canonical" in params.get("rel", "").lower().split()
            and "anchor" not in params
        ):
            yield from _resolve_link(url, target.strip(), "canonical")


def _resolve_link(
    base_url: str, target: str | None, kind: str
) -> Iterator[tuple[str, str]]:
    with suppress(ValueError):
        if target and re.match("(?i)https?://", target := urljoin(base_url, target)):
            yield target, kind


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first occurrence of each."""
    return {
        name.lower(): "".join(value).strip()
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _unescape_attribute(value: str) -> str:
    """Decode only character references that end in a semicolon, so `?a=1&copy=2` is left unchanged."""
    return re.sub(r"&#?\w+;", lambda reference: html.unescape(reference[0]), value)


def _match_rules_by_join(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct `address` that matches any of `rules`.

    Each URL is joined on its host suffixes, then on one path prefix per distinct path length among that host's rules.
    The work per URL therefore does not grow with the number of rules, even when they share a host.
    """
    (max_labels,) = rules.agg(
        coalesce(F.max(size(split("host", r"\."))), lit(1))
    ).first()
    hosts = materialize(
        rules.groupBy("host").agg(
            *aliased_columns(lengths="collect_set(length(path))")
        ),
        "rule-hosts",
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    parts = addresses.select(
        "address", url_host(col("address")).alias("host"), url_path(col("address"))
    )
    by_host = parts.toDF("address", "host", "path").selectExpr(
        "address", "path", f"explode({suffixes}) AS host"
    )
    by_path = (
        skew_join(by_host, hosts, ["host"], spread_by=["address"], how="inner")
        .selectExpr(
            "address",
            "host",
            "path",
            "explode(filter(lengths, size -> size <= length(path))) AS size",
        )
        .selectExpr("address", "host", "left(path, size) AS path")
    )
    matched = skew_join(
        by_path, rules, ["host", "path"], spread_by=["address"], how="inner"
    )
    best = f"max(struct({_PRECEDENCE}, host || path AS rule, verdict))"
    return (
        matched.groupBy("address")
        .agg(*aliased_columns(best=best))
        .select("address", "best.rule", "best.verdict")
    )


def _match_rules_inline(url: Column, rules: Sequence[Row]) -> Column:
    """Return the best matching rule for `url`, or null, like `_match_rules_by_join` but without a join.

    `rules` must be a short list sorted by ascending precedence.
    """
    if not rules:
        return lit(None).cast(_INLINE_RULE_SCHEMA)
    rules_by_host: dict[str, list] = {}
    for rank, rule in enumerate(rules):
        entry = {
            "rank": rank,
            "path": rule.path,
            "rule": rule.host + rule.path,
            "verdict": rule.verdict,
        }
        rules_by_host.setdefault(rule.host, []).append(entry)
    label_counts = lit(sorted({host.count(".") + 1 for host in rules_by_host}))

    def find_best_rule(parts: Column) -> Column:
        def lookup_suffix_rules(num_labels: Column) -> Column:
            suffix = call_function(
                "substring_index", parts["host"], lit("."), -num_labels
            )
            return lookup(suffix, rules_by_host, f"array<{_INLINE_RULE_SCHEMA}>")

        host_rules = flatten(
            array_compact(transform(label_counts, lookup_suffix_rules))
        )
        return array_max(
            F.filter(host_rules, lambda rule: parts["path"].startswith(rule["path"]))
        )

    return transform(
        array(struct(url_host(url).alias("host"), url_path(url).alias("path"))),
        find_best_rule,
    )[0]


def _collect_inline_rules(rules: DataFrame, listed_rules: int) -> list[Row] | None:
    """Collect `rules` in ascending precedence, or return None if they are too many or too long to inline."""
    num_rules, max_length = rules.selectExpr(
        "count(*)", "zeroifnull(max(length(host || path)))"
    ).first()
    if num_rules > listed_rules or max_length > _LONGEST_LISTED_RULE:
        return None
    return sorted(
        rules.selectExpr(f"struct({_PRECEDENCE}) AS precedence", "*").collect()
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    return valid.select(
        "verdict",
        lower_ascii(to_kernel_text("host")).alias("host"),
        to_kernel_text("path").alias("path"),
    )


def _build_alias_groups(links: DataFrame) -> DataFrame:
    edges = links.select(
        _address(to_kernel_text("source")).alias("one"),
        _address(to_kernel_text("target")).alias("other"),
    )
    edges = materialize(edges.filter("one != other"), "alias-links")
    # Include link targets that were never fetched, since a block on one of them must propagate too.
    vertices = edges.selectExpr("explode(array(one, other)) AS address").distinct()
    return materialize(
        with_connected_components(vertices, "address", edges, "alias_group"),
        "alias-groups",
    )


def _build_url_verdicts(
    pages: DataFrame, url: Column, links: DataFrame, rules: DataFrame, listed_rules: int
) -> tuple[Column, DataFrame]:
    """Return the inline rule expression and a DataFrame of rule, verdict, alias_group and blocked_by per `address`.

    The DataFrame covers every URL with an alias and, if the rules cannot be inlined, every URL that matches a rule.
    """
    rules = materialize(_normalize_rules(rules).distinct(), "url-rules")
    groups = _build_alias_groups(links)
    if (inline_rules := _collect_inline_rules(rules, listed_rules)) is None:
        addresses = union_by_name(
            pages.select(_address(url).alias("address")).dropna(),
            groups.select("address"),
        )
        verdicts = _match_rules_by_join(addresses, rules).join(
            groups, "address", "full"
        )
    else:
        verdicts = groups.withColumn(
            "own", _match_rules_inline(col("address"), inline_rules)
        )
        verdicts = verdicts.select("address", "own.rule", "own.verdict", "alias_group")
    verdicts = materialize(verdicts, "judged-addresses")
    blocked = verdicts.filter(
        f"verdict = '{BLOCK}' AND alias_group IS NOT NULL"
    ).groupBy("alias_group")
    blocked_groups = materialize(
        blocked.agg(*aliased_columns(blocked_by="min(address)")), "blocked-groups"
    )
    unmatched = skew_join(
        verdicts.filter("rule IS NULL"),
        blocked_groups,
        ["alias_group"],
        spread_by=["address"],
    )
    inherited = unmatched.withColumn("verdict", when(isnotnull("blocked_by"), BLOCK))
    return _match_rules_inline(url, inline_rules or ()), union_by_name(
        verdicts.filter("rule IS NOT NULL"), inherited
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    url: str = "url",
    listed_rules: int = LISTED_RULES,
) -> DataFrame:
    """Classify pages by URL, adding `host`, `path`, `rule`, `verdict`, `alias_group` and `blocked_by` columns.

    `rules` has `verdict` (allow or block), `host` and `path` columns. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match wins, and `rule` holds its host and path. Ties go to allow
    rules, then to the longer host. Rules without a host or a valid verdict are ignored; a null path counts as empty.

    `links` has `source` and `target` columns, as returned by `alias_links`, `extract_header_links` or their union.
    Links are treated as undirected edges, and `alias_group` is the minimum URL of each connected component. A page with
    no matching rule is allowed unless a rule blocks a URL in its component, in which case `blocked_by` is the minimum
    such URL. An explicit allow always takes precedence over blocked aliases.

    A URL that is null or lacks `://` is allowed and has an empty host and path and no alias. Links with such URLs are
    ignored. Duplicate rows are preserved and get the same verdict, and empty input gives empty output. `listed_rules`
    is the maximum number of rules to inline and affects only the query plan.
    """
    join_key, result_col, rule_col = (
        unique_column_name(pages, name) for name in ("address", "result", "own")
    )
    url_text = to_kernel_text(url)
    inline_rule, verdicts = _build_url_verdicts(
        pages, url_text, links, rules, listed_rules
    )
    verdicts = verdicts.select(
        "address", struct("rule", "verdict", "alias_group", "blocked_by")
    ).toDF(join_key, result_col)
    keyed = pages.withColumn(join_key, _address(url_text))
    joined = skew_join(
        keyed,
        materialize(verdicts, "url-verdicts"),
        [join_key],
        _get_salt_columns(pages, url),
    )
    fields = struct(
        url_host(url_text).alias("host"),
        url_path(url_text).alias("path"),
        coalesce(col(result_col)["rule"], col(rule_col)["rule"]).alias("rule"),
        coalesce(
            col(result_col)["verdict"], col(rule_col)["verdict"], lit(ALLOW)
        ).alias("verdict"),
        *(col(result_col)[name].alias(name) for name in ("alias_group", "blocked_by")),
    )
    return flatten_struct(
        joined.withColumn(rule_col, prevent_inlining(inline_rule))
        .withColumn(result_col, fields)
        .drop(join_key, rule_col),
        result_col,
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    url: str = "url",
    listed_rules: int = LISTED_RULES,
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, unchanged. Only blocked URLs are joined to the pages."""
    join_key = unique_column_name(pages, "address")
    verdict_col = unique_column_name(pages, "verdict")
    address = _address(to_kernel_text(url))
    inline_rule, verdicts = _build_url_verdicts(
        pages, to_kernel_text(url), links, rules, listed_rules
    )
    pages = pages.filter(~inline_rule["verdict"].eqNullSafe(BLOCK))
    blocked = materialize(
        verdicts.filter(col("verdict") == BLOCK).select("address", "verdict"),
        "blocked-addresses",
    )
    joined = skew_join(
        pages.withColumn(join_key, address),
        blocked.toDF(join_key, verdict_col),
        [join_key],
        _get_salt_columns(pages, url),
    )
    return joined.filter(isnull(verdict_col)).drop(join_key, verdict_col)


def _get_salt_columns(pages: DataFrame, url: str) -> list[str]:
    """Return the columns used to salt the join, since a single URL can appear in any number of rows."""
    return [name for name, dtype in pages.dtypes if dtype in ("bigint", "int")] + [url]
