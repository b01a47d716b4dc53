import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import table, add_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.url_filter import classify_urls, create_listed_rules, mine_url_rules

LABELLED_SCHEMA = "url string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def generate_labelled_urls(seed, count):
    """Yield (url, verdict) pairs with 3% label noise. Blocking requires both `win` in the host and `prize` in the path."""
    rng = random.Random(seed)
    for index in range(count):
        host = rng.choice(["win", "news", "shop"])
        path = rng.choice(["prize", "help", "about"])
        is_blocked = ((host, path) == ("win", "prize")) != (rng.random() < 0.03)
        yield f"https://{host}.{rng.choice('ab')}.test/{path}/{seed}{index}", (
            "block" if is_blocked else "allow"
        )


@pytest.fixture(scope="module")
def mined(spark):
    noise = [(None, "block"), ("https://x.test/", None), ("https://x.test/", "maybe")]
    noise += [("https://one.test/", "block")] * 50
    return mine_url_rules(
        add_conflicting_columns(
            table(spark, [*generate_labelled_urls(1, 900), *noise], LABELLED_SCHEMA)
        )
    )


def test_mined_rules_match_brute_force(mined):
    examples = []
    for url, verdict in [
        *generate_labelled_urls(1, 900),
        ("https://one.test/", "block"),
    ]:
        parts = zip(("host", "path"), url.split("/", 3)[2:])
        examples.append(
            (
                {
                    f"{part}:{word}"
                    for part, text in parts
                    for word in re.findall("[a-z]+", text)
                },
                verdict,
            )
        )

    def get_subsets(tokens):
        return [
            subset
            for size in range(1, len(tokens) + 1)
            for subset in combinations(sorted(tokens), size)
        ]

    def compute_count_and_confidence(itemset, verdict):
        verdicts = [label for tokens, label in examples if tokens.issuperset(itemset)]
        return verdicts.count(verdict), verdicts.count(verdict) / len(verdicts)

    expected = []
    for itemset, verdict in {
        (itemset, verdict)
        for tokens, verdict in examples
        for itemset in get_subsets(tokens)
    }:
        support_count, confidence = compute_count_and_confidence(itemset, verdict)
        is_redundant = any(
            compute_count_and_confidence(subset, verdict)[1] >= confidence
            for subset in get_subsets(itemset)[:-1]
        )
        if support_count >= 10 and confidence >= 0.8 and not is_redundant:
            expected.append(
                (list(itemset), verdict, support_count / len(examples), confidence)
            )
    assert collect_sorted_rows(
        mined, "tokens", "verdict", "support", "confidence"
    ) == sorted(expected)


def test_unseen_urls_are_blocked_only_when_both_tokens_match(
    spark, mined, without_broadcasts
):
    pages = [
        (page_id, url)
        for page_id, (url, _) in enumerate(generate_labelled_urls(2, 600))
    ]
    classified_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA), create_listed_rules(spark, []), mined
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (page_id, "block" if "win" in url and "prize" in url else "allow")
        for page_id, url in pages
    ]


def test_listed_rules_handle_edge_case_urls_duplicate_rows_and_conflicting_columns(
    spark, mined
):
    deeply_nested_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://Example.COM/en/x?q=/es/",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        (
            f"http://{deeply_nested_host}/es/",
            deeply_nested_host,
            "/es/",
            "net/es/",
            "block",
        ),
        ("http://win.com/prize", "win.com", "/prize", "com/", "allow"),
        ("http://win.org/prize", "win.org", "/prize", None, "block"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("TIE.org", "/", "allow"),
        ("tie.org", "/", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases * 2], PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df,
        create_listed_rules(spark, [*queries.URL_RULES, *edge_case_rules]),
        mined,
    )
    assert sorted(
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict"),
        key=str,
    ) == sorted(cases * 2, key=str)


def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"word{index}" for index in range(60))
    labelled_df = table(
        spark,
        [(f"http://h/{path}/{index}", "block") for index in range(20)],
        LABELLED_SCHEMA,
    )
    rules_df = mine_url_rules(labelled_df)
    assert [len(tokens) for (tokens,) in collect_sorted_rows(rules_df, "tokens")] == [
        1
    ] * 61


def test_mines_jointly_predictive_tokens_after_long_shared_prefix(spark):
    # Synthetic URLs. Each of a, b, x and y is blocked half of the time, so alone it is less predictive than the prefix.
    prefix = "/".join(f"word{index}" for index in range(60))
    verdicts = {
        "a/x": "block",
        "b/y": "block",
        "a/y": "allow",
        "b/x": "allow",
        "": "block",
    }
    labelled_urls = [
        (f"http://h/{prefix}/{suffix}/{n}", verdict)
        for suffix, verdict in verdicts.items()
        for n in range(10)
    ]
    labelled_urls += [(f"http://h/{n}", "allow") for n in range(10)]
    assert collect_sorted_rows(
        mine_url_rules(table(spark, labelled_urls, LABELLED_SCHEMA)),
        "tokens",
        "verdict",
    ) == sorted(
        ([f"path:{word}" for word in suffix.split("/")], verdict)
        for suffix, verdict in verdicts.items()
        if suffix
    )


def test_rules_from_urls_with_over_ten_frequent_tokens_match_brute_force(spark):
    # Synthetic URLs with 11 to 13 tokens, some of which always co-occur, and 10% label noise.
    rng = random.Random(3)
    labelled_urls = []
    support_counts = Counter()
    for index in range(150):
        path = "/".join(
            ["s/t/u/v/w", *rng.sample(["a", "b", "c", "d", "e", "f", "g/i", "j/k"], 5)]
        )
        verdict = (
            "block"
            if ("a" in path and "g" in path) != (rng.random() < 0.1)
            else "allow"
        )
        labelled_urls.append((f"http://h/{path}/{index}", verdict))
        tokens = sorted(["host:h", *(f"path:{word}" for word in path.split("/"))])
        support_counts.update(
            (itemset, verdict)
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        )

    def compute_confidence(itemset, verdict):
        return support_counts[itemset, verdict] / (
            support_counts[itemset, "allow"] + support_counts[itemset, "block"]
        )

    def is_redundant(itemset, verdict):
        subsets = (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
        return any(
            compute_confidence(subset, verdict) >= compute_confidence(itemset, verdict)
            for subset in subsets
        )

    expected = [
        (
            list(itemset),
            verdict,
            count / len(labelled_urls),
            compute_confidence(itemset, verdict),
        )
        for (itemset, verdict), count in support_counts.items()
        if count >= 10
        and compute_confidence(itemset, verdict) >= 0.8
        and not is_redundant(itemset, verdict)
    ]
    assert any(len(tokens) > 2 for tokens, *_ in expected)
    rules_df = mine_url_rules(table(spark, labelled_urls, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        rules_df, "tokens", "verdict", "support", "confidence"
    ) == sorted(expected)


def test_handles_empty_labels_and_empty_pages(spark):
    mined_rules = mine_url_rules(table(spark, [], LABELLED_SCHEMA))
    listed_rules = create_listed_rules(spark, [])
    classified_df = classify_urls(
        table(spark, [(1, "http://a.test/")], PAGES_SCHEMA),
        listed_rules,
        mined_rules,
        default="block",
    )
    assert collect_sorted_rows(classified_df, "verdict") == [("block",)]
    assert (
        collect_sorted_rows(
            classify_urls(table(spark, [], PAGES_SCHEMA), listed_rules, mined_rules)
        )
        == []
    )


def test_sample_pages_use_longest_matching_rule_without_python_udfs(spark, medium_shop):
    classified_df = queries.url_filters(spark, medium_shop)
    rows = collect_sorted_rows(classified_df, "host", "path", "rule", "verdict")
    assert len(rows) == queries.read_table(spark, medium_shop, "pages").count()
    for host, path, rule, verdict in rows:
        matching_rules = {
            h + p: v
            for h, p, v in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert (
            verdict == matching_rules[rule] if rule else verdict in ("allow", "block")
        )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(classified_df))
