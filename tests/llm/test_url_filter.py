"""The token index finds the same rule matches as a brute-force scan. The URLs are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import queries, url_filter
from tests.llm.support import ascii_lower
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    collect_sorted_tuples,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://a.net",
    "http://a.net?x=/",
    "http://net/",
]
EDGE_CASE_URLS += [
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://notexample.net/en/",
]
EDGE_CASE_URLS += [
    "http://a.net:80/",
    "http://É.org/fr/#x",
    "a://b.org/x://c.net/",
    "http://a.com/.net/",
]
EDGE_CASE_URLS += ["http://x\n.net/\n", "http://a.org/fr"]
EDGE_CASE_URLS += ["http://casino.example.net/en/" + "z/" * 50_000]


def expected_site_policy_result(url: str | None) -> dict:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(site + prefix), site + prefix, action)
        for action, site, prefix in queries.SITE_POLICY
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    _, rule, action = max(matching_rules, default=(0, None, None))
    return {"host": host, "path": path, "rule": rule, "action": action}


def build_pattern_rules(spark, *patterns):
    return url_filter.compile_pattern_rules(
        create_df(
            spark, [{"pattern": pattern} for pattern in patterns], "pattern string"
        )
    )


def test_site_policy_verdicts_match_reference(spark, corpus, tmp_path):
    urls = [row["url"] for row in corpus.rows("pages")] + EDGE_CASE_URLS * 2
    rows = [
        {"page_id": n, "url": url, **expected_site_policy_result(url)}
        for n, url in enumerate(urls)
    ]
    create_df(spark, rows, "page_id bigint, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    action_expr = "if(rule is null, null, verdict) as action"
    assert_rows_equal(
        classified_df.selectExpr("page_id", "host", "path", "rule", action_expr), rows
    )


def test_patterns_anchors_and_exceptions(spark, capsys):
    rules = build_pattern_rules(
        spark, "^casino^", "||ads.", "/b/*.gif|", "a+b", "@@/wiki/", None, "", "||"
    )
    expected_verdicts = {
        "http://big-CASINO.test/": "block",
        "http://occasinos.test/": "allow",
        "http://x.test/wiki/casino": "allow",
        "http://m.ads.test/": "block",
        "http://roads.test/ads.html": "allow",
        "http://x.test/b/1/2.gif": "block",
        "http://x.test/b/2.gif?x": "allow",
        "http://x.test/?q=aa+bb": "block",
        "http://x.test/?q=aab": "allow",
    }
    pages = create_df(
        spark,
        [{"url": url} for url in expected_verdicts],
        "url string, address int, HOST int",
    )
    classified_df = url_filter.classify_urls(pages, rules)
    assert (
        dict(collect_sorted_tuples(classified_df, "url", "verdict"))
        == expected_verdicts
    )
    classified_df.explain()
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)
    assert url_filter.classify_urls(pages.limit(0), rules.limit(0)).isEmpty()


def test_token_index_matches_brute_force(spark):
    rng = random.Random(6)

    def generate_fragment(symbols: str, max_parts: int) -> str:
        return "".join(
            rng.choices(
                ["ab", "c", "d1", *symbols], k=rng.randint(max_parts - 3, max_parts)
            )
        )

    rules = build_pattern_rules(
        spark,
        *(rng.choice(["", "||"]) + generate_fragment("./^*", 8) for _ in range(130)),
    )
    regex_by_name = {
        row["name"]: re.compile(row["regex"].replace(r"\z", r"\Z"))
        for row in collect_rows(rules)
    }
    rows = []
    for address in (generate_fragment("./-", 12) for _ in range(1_500)):
        matching_rules = [
            name for name, regex in regex_by_name.items() if regex.search(address)
        ]
        rows.append(
            {"url": f"http://{address}", "pattern": max(matching_rules, default=None)}
        )
    classified_df = url_filter.classify_urls(
        create_df(spark, rows, "url string"), rules
    )
    assert len({row["pattern"] for row in rows}) > 20
    assert_rows_equal(classified_df.select("url", "pattern"), rows)


def test_index_uses_rarest_token_and_limits_tokenless_rules(spark):
    postings = spark.range(9).select(
        F.when(F.col("id") < 1, "bad").otherwise("www").alias("token")
    )
    index = url_filter.index_rules(
        build_pattern_rules(spark, "||www.bad.", "||www.bad.unseen^"), postings
    )
    assert collect_sorted_tuples(index, "token") == [("bad",), ("unseen",)]
    with pytest.raises(ValueError, match="lack a whole token"):
        url_filter.index_rules(
            build_pattern_rules(spark, *(f"part{n}" for n in range(101))), postings
        )
