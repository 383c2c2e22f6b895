"""Test allow/block rules against hand-computed results and mined rules against brute force. All URLs are fake."""

import itertools
import random

from tests.comparing import NO_BROADCASTS, configured, rows
from tests.llm.corpora import with_conflicting_columns, frame, write_corpus
from wayfolk.llm.jobs import url_verdicts
from wayfolk.llm.url_filter import ListedRule, classify_urls, mine_rules
from wayfolk.sources.literals import create_literal_df

LABELLED_SCHEMA = "url string, blocked boolean"


def test_longest_matching_listed_rule_takes_precedence(spark, tmp_path):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/://y/": ("net", "/es/://y/", "net/es/", "block"),
        "http://É.a\n.net/fr/\n": ("É.a\n.net", "/fr/\n", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.com?/en/": ("a.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(cases)))
    assert [row[1:] for row in rows(verdicts.drop("mined_rule"))] == list(
        cases.values()
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, examples = random.Random(0), {}
    for number in range(800):
        prefix = rng.choice(["free", "fair", "spam"])
        suffix = rng.choice(["bets", "news"])
        segment = rng.choice("abc")
        blocked = (prefix == "spam" or (prefix, suffix) == ("free", "bets")) != (
            rng.random() < 0.06
        )
        tokens = {f"host:{prefix}", f"host:{suffix}", "host:test", f"path:{segment}"}
        examples[f"http://{prefix}-{suffix}.test/{segment}/{number}"] = tokens, blocked

    expected = {}
    for size in (1, 2, 3):
        for rule in itertools.combinations(
            sorted(set().union(*(tokens for tokens, _ in examples.values()))), size
        ):
            labels = [
                blocked for tokens, blocked in examples.values() if tokens >= set(rule)
            ]
            is_minimal = not any(
                set(existing_rule) < set(rule) for existing_rule in expected
            )
            if is_minimal and sum(labels) >= 20 and sum(labels) / len(labels) >= 0.9:
                expected[rule] = sum(labels), sum(labels) / len(labels)
    assert {("host:spam",), ("host:bets", "host:free")} <= set(expected)

    labelled = create_literal_df(
        spark,
        [(url, blocked) for url, (_, blocked) in examples.items()],
        LABELLED_SCHEMA,
    )
    urls = [
        "http://BETS.free.org/",
        "http://free.org/bets",
        "http://spam.org/",
        "http://spam.org/ok/",
        None,
    ]
    pages = with_conflicting_columns(
        frame(spark, "pages", [*enumerate(urls), (None, urls[2]), (2, urls[2])]),
        "host",
        "listed",
    )
    with configured(spark, NO_BROADCASTS):
        mined_rules = mine_rules(
            with_conflicting_columns(labelled, "held", "token"), least_urls=20
        )
        verdicts = classify_urls(
            pages, [ListedRule("allow", "org", "/ok/")], mined_rules
        )
        verdict_rows = rows(verdicts["page_id", "verdict", "mined_rule"])
    assert {
        tuple(rule.tokens): (rule.support, rule.confidence)
        for rule in mined_rules.collect()
    } == expected
    assert verdict_rows == [
        (None, "block", "host:spam"),
        (0, "block", "host:bets host:free"),
        (1, "allow", None),
        *[(2, "block", "host:spam")] * 2,
        (3, "allow", "host:spam"),
        (4, "allow", None),
    ]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{number}" for number in range(300))
    labelled = [(f"http://a.test/{path}/{number}", True) for number in range(9)]
    labelled += [
        ("http://a.test/", False),
        ("http://a.test/b", False),
        (None, True),
        ("http://c.test/", None),
    ]
    mined_rules = mine_rules(create_literal_df(spark, labelled * 2, LABELLED_SCHEMA))
    assert rows(
        mined_rules.selectExpr("size(tokens)", "support", "confidence").distinct()
    ) == [(1, 9, 1.0)]


def test_finds_rule_despite_many_higher_confidence_tokens(spark):
    """Only the host token pair predicts blocking, though each alone has lower confidence than all 320 path tokens."""
    segments = [f"f{number}" for number in range(20)]
    shared_path = "/".join(f"s{number}" for number in range(300))
    labelled = [
        (f"http://free.bets/{'/'.join(segments)}/{shared_path}/{number}", True)
        for number in range(6)
    ]
    labelled += [
        (f"http://{host}/{'/'.join(segments)}/{shared_path}", False)
        for host in ("free", "bets")
    ]
    labelled += [(f"http://a/{segment}", False) for segment in segments]
    labelled += [
        (f"http://{host}/{number}", False)
        for host in ("free", "bets")
        for number in range(30)
    ]
    for tokens_per_basket in (3, 12):
        mined_rules = mine_rules(
            create_literal_df(spark, labelled, LABELLED_SCHEMA),
            tokens_per_basket=tokens_per_basket,
        )
        assert rows(mined_rules["tokens", "support", "confidence"]) == [
            (["host:bets", "host:free"], 6, 1.0)
        ]


def test_always_cooccurring_tokens_produce_separate_rules(spark):
    blocked_by_url = {
        "http://free/x/y": True,
        "http://free": False,
        "http://a/x/y": False,
    }
    labelled = [
        (f"{url}?{number}", blocked)
        for url, blocked in blocked_by_url.items()
        for number in range(5)
    ]
    mined_rules = mine_rules(create_literal_df(spark, labelled, LABELLED_SCHEMA))
    assert rows(mined_rules.select("tokens")) == [
        (["host:free", "path:x"],),
        (["host:free", "path:y"],),
    ]


def test_blocks_entire_host_when_its_labelled_documents_are_flagged(spark, tmp_path):
    pages = [
        (n, f"https://{'vile' if n % 2 else 'kind'}.example.org/de/{n}.html")
        for n in range(30)
    ]
    labels = [(number, 1, number % 2) for number in range(20)]
    verdicts = url_verdicts(spark, write_corpus(tmp_path, pages=pages, labels=labels))
    assert rows(verdicts["page_id", "verdict"]) == [
        (number, "block" if number % 2 else "allow") for number in range(30)
    ]
