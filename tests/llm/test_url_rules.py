import random
from collections import Counter
from fnmatch import fnmatchcase

from chargelens.llm import queries, url_rules
from tests.llm.corpora import (
    assert_matches_sql,
    collect_multiset,
    table,
    with_clashing_columns,
)
from tests.planned import get_explain_output

PAGE_SCHEMA = "page_id long, url string"

# Synthetic URLs with their expected host, path, matching rule and verdict under the crawl rules.
CASES = [
    (
        "https://WWW.Example.com/en/?x#y",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/es/\nÉ", "net", "/es/\nÉ", "net/es/", "block"),
    ("http://É\n.net/fr/", "É\n.net", "/fr/", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    (
        "http://a.org/b.net/es/://c.net/es/",
        "a.org",
        "/b.net/es/://c.net/es/",
        None,
        "allow",
    ),
    (
        "http://a.net/es/" + "x/" * 50_000,
        "a.net",
        "/es/" + "x/" * 50_000,
        "net/es/",
        "block",
    ),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rows):
    return table(spark, rows, url_rules.RULE_SCHEMA)


def test_classifies_and_filters_edge_case_and_duplicate_urls(spark):
    rows = [(None, url) for url, *_ in CASES] * 2
    pages_df = with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    classified_df = url_rules.classify_urls(
        pages_df, make_rules_df(spark, queries.URL_RULES)
    )
    assert collect_multiset(classified_df) == Counter(
        [(None, *expected) for _, *expected in CASES] * 2
    )
    assert not any(
        operator in get_explain_output(classified_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )

    allowed_df = url_rules.filter_allowed_pages(
        pages_df, make_rules_df(spark, queries.URL_RULES)
    )
    assert allowed_df.columns == pages_df.columns
    assert collect_multiset(allowed_df, "url") == Counter(
        [case[:1] for case in CASES if case[-1] == "allow"] * 2
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(2)

    def join_random_segments(separator, segments):
        return separator.join(rng.choices(segments, k=rng.randint(1, 3)))

    literals = ["a", "ab", "b", "a-b", "c+", "(d)"]
    patterns = [*literals, "*", "a*", "*b"]
    urls = [
        (join_random_segments(".", literals), "/" + join_random_segments("/", literals))
        for _ in range(400)
    ]
    rules = [
        (
            join_random_segments(".", patterns),
            "/" + join_random_segments("/", patterns),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    rules += [
        (None, "/b", "allow"),
        ("ab", None, "block"),
        ("ab", None, "allow"),
        ("b", "/", None),
    ]

    def find_longest_match(host, path):
        matches = [
            (
                len((host_glob or "") + (path_glob or "")),
                verdict,
                (host_glob or "") + (path_glob or ""),
            )
            for host_glob, path_glob, verdict in rules
            if verdict
            and (
                fnmatchcase(host, host_glob or "*")
                or fnmatchcase(host, f"*.{host_glob}")
            )
            and fnmatchcase(path, f"{path_glob or ''}*")
        ]
        return max(matches, default=(0, "block", None))[1:]

    pages_df = table(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGE_SCHEMA,
    )
    classified_df = url_rules.classify_urls(
        pages_df, make_rules_df(spark, rules), default="block"
    )
    expected = Counter((n, *find_longest_match(*url)) for n, url in enumerate(urls))
    assert collect_multiset(classified_df, "page_id", "verdict", "rule") == expected


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = table(
        spark, [(".com",)] * 9 + [("/en",)] * 5 + [(".shop",)] * 2, "token string"
    )
    rules_df = make_rules_df(
        spark, [("shop.com", "/en/rare", "block"), ("*", "/a*", "allow")]
    )
    token_by_rule = dict(
        url_rules.rule_index(rules_df, tokens_df).select("rule", "token").collect()
    )
    assert token_by_rule == {"shop.com/en/rare": ".shop", "*/a*": ""}


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, [(1, "http://a.com/")], PAGE_SCHEMA)
    assert (
        url_rules.classify_urls(
            pages_df.limit(0), make_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    assert url_rules.classify_urls(pages_df, make_rules_df(spark, [])).first()[3:] == (
        None,
        "allow",
    )


def test_url_verdicts_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_folder), "url_verdicts", sample_folder
    )
