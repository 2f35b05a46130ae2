"""Test URL rules against a reference implementation, and the tree model on unseen hosts. All URLs are synthetic."""

import random
import re
import string

from logsluice.llm.url_filter import ALLOW, BLOCK, filter_urls
from tests.llm.corpus import table, with_conflicting_columns, random_words
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
LABELS_SCHEMA = "url STRING, blocked BOOLEAN"


def make_synthetic_url(seed):
    """Generate a URL. Odd seeds produce one that should be blocked for its TLD, digits or query parameters."""
    rng, (name, page) = random.Random(seed), random_words(seed, 2)
    blocked_urls = [
        f"https://{name}{page}.zzz/{page}",
        f"https://{name}{''.join(rng.choices(string.digits, k=6))}.org/{page}",
        f"https://{name}{page}.org/{page}?a=1&b=2&c=3&d=4",
    ]
    return (
        rng.choice(blocked_urls)
        if seed % 2
        else f"https://{name}{page}.org/{page}{rng.choice(['', '?a=1'])}"
    )


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    rules = [
        ("net", "/", BLOCK),
        ("a.net", "/en/", ALLOW),
        ("b.a.net", "/", ALLOW),
        ("a.net", "/xy", BLOCK),
        ("é.org", "", BLOCK),
    ]
    hosts = [
        "net",
        "A.NET",
        "b.a.net",
        "ba.net",
        "a.net:80",
        "planet",
        "É.org",
        "é.org",
        "",
        "x." * 50_000 + "net",
    ]
    paths = ["", "/", "/en/1?x=/y", "/EN/", "/xy#z", "?/en/", "#http://a.net/"]
    urls = [
        None,
        "",
        "a.net/en/",
        *(f"ftp://{host}{path}" for host in hosts for path in paths),
    ]

    def reference_result(url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2] == BLOCK),
            default=None,
        )
        return host, path, rule and rule[0] + rule[1], rule[2] if rule else ALLOW

    rows = [*enumerate(urls), (4, urls[4])]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "rule", "features"
    )
    result_df = filter_urls(
        pages_df,
        table(spark, [*rules, rules[0], (None, "/", BLOCK)], RULES_SCHEMA),
        table(spark, [], LABELS_SCHEMA),
    )
    assert_rows_equal(
        result_df.drop("score"),
        [(page_id, *reference_result(url)) for page_id, url in rows],
    )


def test_tree_model_classifies_unseen_hosts(spark):
    labelled_df = table(
        spark,
        [
            *((make_synthetic_url(n), n % 2 == 1) for n in range(1_000)),
            (None, True),
            ("x", None),
        ],
        LABELS_SCHEMA,
    )
    pages_df = table(
        spark,
        [*((n, make_synthetic_url(n)) for n in range(1_000, 1_400)), (0, None)],
        PAGES_SCHEMA,
    )
    rows = filter_urls(
        pages_df, table(spark, [], RULES_SCHEMA), labelled_df, max_examples=800
    ).collect()
    assert (
        len(rows) == 401
        and sum((row.verdict == BLOCK) == row.page_id % 2 for row in rows) >= 395
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        filter_urls(
            *(
                table(spark, [], schema)
                for schema in (PAGES_SCHEMA, RULES_SCHEMA, LABELS_SCHEMA)
            )
        ),
        [],
    )
