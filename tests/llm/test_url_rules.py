"""Test URL rule matching against a brute-force scan of all rules. The URLs are synthetic."""

from random import Random

import pytest

from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_formatted_plan, rows
from tillbook.llm.queries import URL_RULES, url_verdicts
from tillbook.llm.url_rules import apply_url_rules
from tillbook.queries import get_query_sql

RESULT_COLUMNS = "host", "path", "rule", "verdict"


def run_url_rules(spark, urls, rules, **kwargs):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return apply_url_rules(pages_df, rules, **kwargs)


def brute_force_match(host, path, rules):
    matching_rules = [
        (h, p, v)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "org"
    long_path = "/fr" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/1?u=x://a.org/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#x/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("x://net//", "net", "//", "net/", "block"),
        (f"https://{long_host}{long_path}", long_host, long_path, "org/fr/", "allow"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "de", "block"),
        ("com", "/", None),
    ]
    result_df = run_url_rules(
        spark, [case[0] for case in cases], [*URL_RULES, *URL_RULES, *invalid_rules]
    )
    assert_same_rows(result_df.select("url", *RESULT_COLUMNS), cases)
    assert_columns_preserved(result_df, *RESULT_COLUMNS)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_handles_prefix_collisions_ties_and_host_skew(spark, configure, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rng = Random(1)

    def generate_host_and_path():
        path = "".join(rng.choices("/ab", k=rng.randint(0, 6)))
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, path and f"/{path[1:]}"

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [
        generate_host_and_path() if i % 3 else ("a.b", f"/ab/{i}") for i in range(900)
    ]
    result_df = run_url_rules(
        spark,
        [f"http://{host}{path}?q" for host, path in url_parts],
        rules,
        prefix_bytes=1,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        [brute_force_match(*parts, rules) for parts in url_parts],
    )


def test_empty_pages_or_rules(spark):
    assert run_url_rules(spark, [], URL_RULES).collect() == []
    assert rows(
        run_url_rules(spark, ["a://b/c"], [], default="block"), *RESULT_COLUMNS
    ) == [("b", "/c", None, "block")]


def test_query_matches_sql_without_python_udfs(spark, medium_dir):
    result_df = url_verdicts(spark, medium_dir)
    assert not any(
        keyword in get_formatted_plan(result_df)
        for keyword in ("Python", "Arrow", "NestedLoop", "html")
    )
    assert_matches_sql(result_df, medium_dir, get_query_sql(url_verdicts))
