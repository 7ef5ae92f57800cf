import re
from collections import Counter
from itertools import combinations

from skylane.llm.url_filter import judge

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def verdicts(spark, urls, **options):
    rows = [(i, u, "own", "own") for i, u in enumerate(urls)]
    found = judge(spark.createDataFrame(rows, "page_id long, url string, host string, tokens string"), RULES, **options).collect()
    return [tuple(r)[1:] for r in sorted(found)]


def test_longest_fitting_rule_wins(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://y://net/": ("y:", "//net/", None, "allow"),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?x": ("a.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    # Confidence 1 and support of nearly all pages: no rule is mined.
    assert verdicts(spark, list(cases), min_support=0.99, min_confidence=1.0) == list(cases.values())


def test_mined_rules_judge_unlisted_urls(spark):
    urls = [f"http://casino{i}.net/bets/{i}" for i in range(40)] + [f"http://site{i}.org/news/{i}" for i in range(40)]
    found = verdicts(spark, urls + ["http://new.org/bets/7", "http://new.org/bets/7", "http://new.org/other"], min_support=0.05)
    assert [v[-1] for v in found[-3:]] == ["block", "block", "allow"]
    assert {v[-1] for v in found[40:80]} == {"allow"}


def test_verdicts_match_rules_counted_by_hand(spark):
    hosts = ["win.net", "a.win.net", "b.win.net", "win.org", "news.org", "example.com"]
    urls = [f"http://{hosts[i % 6]}/{'bets' if i % 4 else 'de'}/{'x' if i % 3 else 'fr'}/{i}" for i in range(90)]
    found = verdicts(spark, urls, min_support=0.05, min_confidence=0.6)
    tokens = [{*("host " + x for x in host.split(".")), *("path " + x for x in re.findall(r"[^\W\d_]+", path))} for host, path, _, _ in found]
    blocked = [rule in ("net/", "example.com/de/") for _, _, rule, _ in found]
    every, bad = Counter(), Counter()
    for have, is_bad in zip(tokens, blocked):
        for n in range(1, len(have) + 1):
            every.update(chosen := [frozenset(c) for c in combinations(have, n)])
            bad.update(chosen if is_bad else [])
    mined = [r for r, n in bad.items() if n >= 0.05 * len(urls) and n >= 0.6 * every[r]]
    expected = [("block" if is_bad else "allow") if rule else "block" if any(r <= have for r in mined) else "allow"
                for have, is_bad, (_, _, rule, _) in zip(tokens, blocked, found)]
    assert [v[-1] for v in found] == expected
    assert "block" in {v[-1] for v in found if v[2] is None}


def test_empty_table(spark):
    assert verdicts(spark, []) == []
