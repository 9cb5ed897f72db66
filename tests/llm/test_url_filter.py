"""Page addresses judged by rules and vocabulary, against a plain version in Python."""

import re
from urllib.parse import unquote

from levelwatch.llm import url_filter
from levelwatch.llm.url_filter import RULES, VOCABULARY, Rule

# Addresses made up for the test.
URLS = [
    "https://www.example.org/en/200", "http://example.org/en/17#top", "http://EXAMPLE.org/es/1", "http://example.org", "http://notexample.org/es/2",
    "https://a.com/fr/casino", "https://a.com/de/1?x=://b.org/", "https://casino.example.com/en/1", "http://b.net/casinos24/x", "http://b.net/occasinox",
    "http://free-bets.example.net/en/3", "http://b.net/free/free", "http://b.net/PAYDAY-loans", "http://b.net/p%6Frn", "http://org/", "x.org/es/porn",
    "://a.org/", "a\nb://c.com/de/\n?", "http://ÉCOLE.com/fr/", "", None, "http://b.net/" + "bets-" * 20_000, "http://b.net/x?free=1&ads=2",
]


def plain(url, rules=RULES):
    m = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    text = " ".join(re.findall(r"[^\W\d_]+", unquote(url or "").lower()))
    weight = sum(w for term, w in VOCABULARY.items() if re.search(rf"(^| ){term}( |$)", text))
    return host, path, None, "block" if weight >= 1 else "allow"


def test_verdicts_match_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS)] + [(0, URLS[0], "mine")], "page_id long, url string, terms string")
    found = url_filter.judge_urls(pages, "v").collect()
    assert len(found) == len(URLS) + 1 and {r.terms for r in found} == {"mine"}
    assert {r.page_id: (r.v.host, r.v.path, r.v.rule, r.v.verdict) for r in found} == {i: plain(u) for i, u in enumerate(URLS)}
    assert {r.page_id: r.v.terms for r in found}[10] == ["bets", "free"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_no_rules_and_no_vocabulary(spark):
    pages = spark.createDataFrame([("http://x.org/porn",)], "url string")
    verdict = lambda **options: url_filter.judge_urls(pages, **options).first().url_verdict.verdict
    assert [verdict(rules=()), verdict(vocabulary={}), verdict(rules=(), vocabulary={})] == ["block", "allow", "allow"]
    assert verdict(rules=[Rule("allow", "x.org"), Rule("block", "org", "/p")]) == "allow"


def test_query_covers_all_pages(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("page_id", "url").collect()
        found = url_filter.page_url_verdicts(spark, f"{data_dir}/{folder}").collect()
        assert sorted(map(str, ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found))) == sorted(str((i, *plain(u))) for i, u in pages)
