"""All URLs and pages in this file are synthetic test data."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from cartwake.llm.url_filter import (
    LISTED_RULES,
    alias_links,
    drop_blocked,
    extract_header_links,
    classify_urls,
    url_rules,
)
from tests.llm.corpus import collect_by_id

RESPONSE_SCHEMA = "url string, status int, headers map<string, string>"
parametrize_rule_plans = pytest.mark.parametrize(
    "listed_rules", [LISTED_RULES, 0], ids=["listed rules", "joined rules"]
)


def table(spark, column_names: str, rows: list[tuple]):
    columns = {
        name: pa.array([row[index] for row in rows], pa.string())
        for index, name in enumerate(column_names.split())
    }
    return spark.createDataFrame(
        pa.table({"page_id": pa.array(range(len(rows)), pa.int64()), **columns})
    )


def evaluate_urls(
    spark, urls, rules, links=(), columns=("rule", "verdict"), listed_rules=LISTED_RULES
):
    pages = table(spark, "url", [(url,) for url in urls])
    links = table(spark, "source target", list(links))
    rows_by_id = collect_by_id(
        classify_urls(pages, url_rules(spark, rules), links, listed_rules=listed_rules),
        "page_id",
    )
    return [
        tuple(rows_by_id[page_id][name] for name in columns)
        for page_id in range(len(urls))
    ]


@parametrize_rule_plans
def test_applies_longest_rule_matching_host_or_parent_domain(spark, listed_rules):
    rules = [
        ("allow", "test", "/"),
        ("block", "Bad.test", "/en/"),
        ("allow", "www.bad.test", "/en/"),
    ]
    rules += [
        ("block", "tie.example", "/ab"),
        ("allow", "x.tie.example", "/"),
        ("block", "all.example", None),
    ]
    rules += [
        ("block", "both.example", "/"),
        ("allow", "both.example", "/"),
        ("block", None, "/"),
        (None, "a", "/"),
    ]
    cases = {
        "HTTP://A.BAD.test/en/x?q=/#f": (
            "a.bad.test",
            "/en/x",
            "bad.test/en/",
            "block",
        ),
        "https://www.bad.test/en/": (
            "www.bad.test",
            "/en/",
            "www.bad.test/en/",
            "allow",
        ),
        "https://notbad.test/en/": ("notbad.test", "/en/", "test/", "allow"),
        "https://bad.test/EN/": ("bad.test", "/EN/", "test/", "allow"),
        "https://bad.test?/en/": ("bad.test", "", None, "allow"),
        "a/b://ALL.example#://bad.test/en/": (
            "all.example",
            "",
            "all.example",
            "block",
        ),
        "http://x.tie.example/abc": (
            "x.tie.example",
            "/abc",
            "x.tie.example/",
            "allow",
        ),
        "http://both.example/": ("both.example", "/", "both.example/", "allow"),
        "http://Ü.bad.test/en/\n"
        + "x" * 10**6: ("Ü.bad.test", "/en/\n" + "x" * 10**6, "bad.test/en/", "block"),
        "http://a/": ("a", "/", None, "allow"),
        "bad.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = "host", "path", "rule", "verdict"
    assert evaluate_urls(
        spark, list(cases), rules, columns=columns, listed_rules=listed_rules
    ) == list(cases.values())
    assert evaluate_urls(spark, ["http://a/"], []) == [(None, "allow")]


def test_extracts_canonical_links_and_short_delay_meta_refreshes_from_html(spark):
    cases = {
        '<LINK href="../c?a=1&amp;b&copy=2" REL="alternate Canonical">': (
            "http://a.test/c?a=1&b&copy=2",
            "canonical",
        ),
        "<base href=//b.test/x/><link rel=canonical href=y>": (
            "http://b.test/x/y",
            "canonical",
        ),
        "<body><meta http-equiv=Refresh content=\"0; URL='https://c.test/'\">": (
            "https://c.test/",
            "redirect",
        ),
        '<meta http-equiv="refresh" content="1800; url=/login"><meta http-equiv=refresh content=5>': None,
        "<!-- <link rel=canonical href=/a> --><script>'<link rel=canonical href=/b>'</script>": None,
        "<body><p>A reader wrote <link rel=canonical href=/c>": None,
        "<link rel=canonical href='http://[broken'><link rel=canonical href=javascript:0><link rel=canonical": None,
        "canonical" + "<link " * 100_000: None,
        None: None,
    }
    rows = [("http://a.test/b/", html) for html in cases] + [(None, next(iter(cases)))]
    actual = alias_links(table(spark, "url html", rows)).collect()
    assert sorted(actual) == sorted(
        ("http://a.test/b/", *link) for link in cases.values() if link
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    chain = [f"http://hop.test/{number}" for number in range(40)]
    links = [
        *pairwise(chain),
        (chain[-1], "HTTP://BAD.test/never-fetched#top"),
        ("http://good.test/", chain[3]),
    ]
    links += [
        ("http://x.test/", "http://y.test/"),
        ("http://y.test/", "http://x.test/"),
        (None, chain[0]),
        ("", ""),
    ]
    urls = [
        f"{chain[0]}#part",
        "http://good.test/",
        "http://y.test/",
        f"{chain[0]}?other",
        None,
        "",
    ]
    blocked_url = "http://bad.test/never-fetched"
    assert evaluate_urls(
        spark, urls, rules, links, ("rule", "verdict", "alias_group", "blocked_by")
    ) == [
        (None, "block", blocked_url, blocked_url),
        ("good.test/", "allow", blocked_url, None),
        (None, "allow", "http://x.test/", None),
        *[(None, "allow", None, None)] * 3,
    ]


@parametrize_rule_plans
def test_drops_mirror_page_with_blocked_canonical_url(spark, listed_rules):
    rows = [
        ("http://m.test/", "<link rel=canonical href=//bad.test/>"),
        ("http://n/", ""),
    ]
    pages = table(
        spark, "url html", [*rows, ("http://www.bad.test/unlinked", ""), (None, None)]
    )
    rules = url_rules(spark, [("block", "bad.test", "")])
    allowed_pages = drop_blocked(
        pages, rules, alias_links(pages), listed_rules=listed_rules
    )
    assert sorted(allowed_pages.collect()) == [(1, "http://n/", ""), (3, None, None)]


def test_extracts_redirects_and_canonical_links_from_response_headers(spark):
    multi_link_header = '</s.css>; rel=preload, </a,b.pdf>; title="x, <y>"; REL="Canonical next", </z>; rel=prev'
    cases = [
        (
            301,
            {"LOCATION": " ../moved?a=1&amp;b "},
            ("http://a.test/moved?a=1&amp;b", "redirect"),
        ),
        (
            308,
            {"location": "//b.test/", "Link": "</c>; rel=canonical"},
            ("http://b.test/", "redirect"),
        ),
        (
            200,
            {"Link": multi_link_header, "Location": "/created"},
            ("http://a.test/a,b.pdf", "canonical"),
        ),
        (200, {"link": "</d>;rel=canonical;type=x"}, ("http://a.test/d", "canonical")),
        (302, {"Location": "/login"}, None),
        (
            200,
            {
                "Link": '</e>; rel=canonical; anchor="/other", </canonical>; title="rel=canonical"'
            },
            None,
        ),
        (200, {"Link": "canonical" + '<a>"<' * 200_000}, None),
        *(
            (301, {"Location": target}, None)
            for target in ("http://[broken", "mailto:a@b.test", "", None)
        ),
        (None, {"Location": "/f"}, None),
        (301, None, None),
    ]
    rows = [("http://a.test/b/", status, headers) for status, headers, _ in cases] + [
        (None, *cases[1][:2])
    ]
    responses = spark.createDataFrame(rows * 2, RESPONSE_SCHEMA).selectExpr(
        "*", "1 AS name", "2 AS value", "3 AS target"
    )
    expected = [("http://a.test/b/", *link) for *_, link in cases if link]
    assert sorted(extract_header_links(responses).collect()) == sorted(expected * 2)
    temporary_redirects = extract_header_links(responses, redirects=[302]).filter(
        "kind = 'redirect'"
    )
    assert {link.target for link in temporary_redirects.collect()} == {
        "http://a.test/login"
    }
    assert extract_header_links(responses.limit(0)).collect() == []


def test_block_propagates_through_http_redirect_and_canonical_link(spark):
    pages = table(
        spark,
        "url html",
        [
            ("http://m.test/", "<link rel=canonical href=//new.test/a>"),
            ("http://n/", ""),
        ],
    )
    responses = spark.createDataFrame(
        [("http://bad.test/a", 301, {"Location": "//new.test/a"})], RESPONSE_SCHEMA
    )
    links = alias_links(pages).union(extract_header_links(responses))
    rules = url_rules(spark, [("block", "bad.test", "/")])
    assert drop_blocked(pages, rules, links).collect() == [(1, "http://n/", "")]


def test_small_rule_set_materializes_and_joins_only_linked_urls(spark):
    pages = table(
        spark, "url", [(f"http://bad.test/{number}",) for number in range(500)]
    )
    links = table(spark, "source target", [("http://bad.test/0", "http://m.test/")])
    result = classify_urls(pages, url_rules(spark, [("block", "bad.test", "/")]), links)
    assert (
        result.filter("verdict = 'block'").count() == 500
        and spark.read.parquet(*result.inputFiles()).count() == 2
    )


@parametrize_rule_plans
@pytest.mark.usefixtures("as_if_large")
def test_verdicts_match_brute_force_with_skewed_hosts_targets_and_urls(
    spark, listed_rules
):
    rng = random.Random(8)

    def random_host_and_path() -> tuple[str, str]:
        return ".".join(rng.choices("abcd", k=rng.randint(1, 3))), "/" + "".join(
            rng.choices("xyz", k=6)
        )

    def match_rule(url: str):
        host, _, path = url.removeprefix("http://").partition("/")
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and f"/{path}".startswith(rule[2])
        ]
        return max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0] == "allow", len(rule[1])),
            default=None,
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            random_host_and_path()[0],
            random_host_and_path()[1][: rng.randint(2, 5)],
        )
        for _ in range(60)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(2_000)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(150)] + [
        (url, urls[0]) for url in urls[:700]
    ]
    alias_groups = {url: {url} for url in urls}
    for source, target in links:
        alias_groups |= dict.fromkeys(
            merged := alias_groups[source] | alias_groups[target], merged
        )
    blocked_urls = {
        url for url in alias_groups if (match_rule(url) or "-")[0] == "block"
    }
    urls += [urls[1]] * 1_000
    inherited_verdicts = {
        url: (None, "block" if group & blocked_urls else "allow")
        for url, group in alias_groups.items()
    }
    expected = [
        (
            (rule[1] + rule[2], rule[0])
            if (rule := match_rule(url))
            else inherited_verdicts[url]
        )
        for url in urls
    ]
    assert (
        evaluate_urls(spark, urls, rules, links, listed_rules=listed_rules) == expected
    )
    assert {(None, "block"), (None, "allow")} < set(expected)
