"""Test URL filtering by allow/block lists and mined association rules. All URLs are synthetic."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from provender.llm.queries import LISTED_SITES, SPAM_WORDS, url_verdicts
from provender.llm.url_filter import RuleMiningConfig, classify_urls, mine_rules
from tests.support import assert_rows, read_rows

HOST_WORDS = "free news shop prize".split()
PATH_WORDS = "win read buy".split()


@pytest.fixture
def pages(spark):
    def build(*rows):
        padded_rows = [(*row, None)[:3] for row in rows]
        df = spark.createDataFrame(
            padded_rows, "page_id long, url string, unwanted boolean"
        )
        return df.withColumns(
            {name: F.lit(0) for name in ("host", "rule", "tokens", "id")}
        )

    return build


def brute_force_rules(examples, needed):
    """Return minimal rules for ``(tokens, url, unwanted)`` rows, with support and confidence."""
    rules = {}
    for size in (1, 2, 3):
        for items in combinations(sorted(set().union(*(e[0] for e in examples))), size):
            labels = [
                unwanted for tokens, _, unwanted in examples if tokens.issuperset(items)
            ]
            is_redundant = any(set(rule_items) < set(items) for rule_items in rules)
            if (
                sum(labels) >= needed
                and sum(labels) / len(labels) >= 0.9
                and not is_redundant
            ):
                rules[items] = (sum(labels) / len(examples), sum(labels) / len(labels))
    return [(list(items), *metrics) for items, metrics in rules.items()]


def test_longest_matching_list_entry_takes_precedence(pages):
    cases = {
        "http://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?next=/": ("a.net", "", None, "allow"),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://É.org#http://a.net/": ("É.org", "", None, "allow"),
        "a.net/no-scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(*((None, url) for url in cases), (None, None))
    verdicts = classify_urls(pages_df, mine_rules(pages_df), LISTED_SITES)
    assert_rows(
        verdicts.select("host", "path", "rule", "verdict"),
        [*cases.values(), cases[None]],
    )


@pytest.mark.usefixtures("many_partitions")
def test_mined_rules_match_brute_force(pages, capsys):
    rng, examples = Random(2), []
    for i in range(600):
        hosts, path = rng.sample(HOST_WORDS, 2), rng.choice(PATH_WORDS)
        unwanted = ("free" in hosts and path == "win") or set(hosts) == {
            "shop",
            "prize",
        }
        tokens = {f"path:{path}", "host:test", *(f"host:{word}" for word in hosts)}
        url = f"http://{'-'.join(hosts)}.test/{path}/{i}"
        examples.append((tokens, url, unwanted != (rng.random() < 0.02)))
    expected = brute_force_rules(examples, needed=12)

    rules = mine_rules(
        pages(*((0, *e[1:]) for e in examples)), RuleMiningConfig(min_support=0.02)
    )
    assert len(expected) == 2
    assert_rows(rules.drop("anchor"), expected)

    unseen_urls = [
        "x://FREE.b/a/win",
        "x://free.b/read",
        "x://win.b/free",
        "x://free.ok/win",
    ]
    verdicts = classify_urls(pages(*enumerate(unseen_urls)), rules, {"ok/": "allow"})
    assert [row.page_id for row in verdicts.filter("verdict = 'block'").collect()] == [
        0
    ]
    verdicts.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("basket_tokens", [4, 10])
def test_mines_all_rules_when_urls_exceed_basket_size(pages, basket_tokens):
    rng, examples = Random(3), []
    for _ in range(150):
        words = rng.sample("abcdefghijklmnop", rng.randint(8, 14))
        unwanted = {"a", "h", "p"} <= set(words) or not {"b", "c"} & set(words)
        examples.append(
            ({f"path:{word}" for word in words}, "x:///" + "/".join(words), unwanted)
        )
    config = RuleMiningConfig(min_urls=20, basket_tokens=basket_tokens)
    rules = mine_rules(pages(*((0, *e[1:]) for e in examples)), config)
    expected = brute_force_rules(examples, needed=20)
    assert ["path:a", "path:h", "path:p"] in [items for items, *_ in expected]
    assert_rows(rules.drop("anchor"), expected)


def test_finds_rule_among_thousands_of_co_occurring_tokens(pages, monkeypatch):
    monkeypatch.setattr("provender.toolkit.combine.BROADCAST_ROWS", 0)
    filler = "/".join(f"w{i}" for i in range(2_000))
    clean_urls = [f"x:///{filler}", *["x:///free", "x:///win"] * 3]
    pages_df = pages(
        *[(1, f"x:///free/{filler}/win", True)] * 3,
        *((2, url, False) for url in clean_urls),
    )
    assert ["path:free", "path:win"] in [
        rule["items"] for rule in mine_rules(pages_df).collect()
    ]


def test_mines_and_matches_frequent_url_with_thousands_of_tokens(pages):
    long_url = "http://a.test/" + "/".join(f"w{i}" for i in range(5_000))
    pages_df = pages(*[(1, long_url, True)] * 5, *[(2, "http://a.test/", False)] * 5)
    verdicts = classify_urls(pages_df, mine_rules(pages_df)).select(
        "page_id", "verdict"
    )
    assert_rows(verdicts, [(1, "block"), (2, "allow")] * 5)


def test_handles_empty_input_and_rejects_invalid_verdict(pages):
    rules = mine_rules(pages())
    assert rules.isEmpty() and classify_urls(pages(), rules).isEmpty()
    with pytest.raises(ValueError, match="listed as 'maybe'"):
        classify_urls(pages(), rules, {"net/": "maybe"})


def test_job_blocks_unlisted_spam_hosts(spark, larger_dir):
    verdicts = url_verdicts(spark, larger_dir).collect()
    assert len(verdicts) == len(read_rows(larger_dir, "pages"))
    outcomes = {
        (any(word in row.host for word in SPAM_WORDS), row.verdict)
        for row in verdicts
        if row.rule is None
    }
    assert outcomes == {(True, "block"), (False, "allow")}
