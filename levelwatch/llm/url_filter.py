"""Decide by their addresses which web pages to leave out of a corpus.

Rules come first: a rule names a host, with all its subdomains, and the beginning of a path,
and allows or blocks the pages below it. Addresses without a rule are judged by a weighted
vocabulary. One Aho-Corasick pass finds its terms wherever no letter stands before or behind
them. One strict term is enough to block a page; softer ones only do so together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.sources.tables import read_table

BLOCK_AT = 1.0  # summed weight of distinct terms from which a page is blocked
STRICT, SOFT = 1.0, 0.5
# Words of adult, gambling, pill, piracy and advertising sites. Several words of a term may be joined by any sign.
VOCABULARY = dict.fromkeys(
    ("porn", "porno", "pornhub", "xxx", "nsfw", "hentai", "milf", "camgirls", "sexcam", "escorts", "casino", "casinos", "roulette", "jackpot",
     "sportsbook", "viagra", "cialis", "payday loan", "payday loans", "warez", "keygen", "doubleclick", "adserver", "clickbait",
     "link farm", "spam farm"), STRICT,
) | dict.fromkeys(
    ("sex", "x", "nude", "naked", "adult", "erotic", "dating", "hot", "girls", "bet", "bets", "betting", "poker", "slots", "bingo", "gambling", "win", "bonus",
     "free", "cheap", "pills", "pharmacy", "loan", "loans", "crack", "cracked", "torrent", "torrents", "serial", "download", "ad", "ads", "banner",
     "track", "tracker", "tracking", "click", "clicks", "popup", "promo", "deals"), SOFT)


class Rule(NamedTuple):
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def first_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule.host}")) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class _Matcher:
    def __init__(self, vocabulary: Mapping[str, float]):
        self.weights = dict(vocabulary)
        self.machine = ahocorasick.Automaton()
        for term in self.weights:
            self.machine.add_word(f" {term} ", term)
        if self.weights:
            self.machine.make_automaton()

    def terms(self, url: str | None) -> list[str]:
        """The distinct terms of an address, sorted."""
        if not url or not self.weights:
            return []
        letters = "".join(c if c.isalpha() else " " for c in unquote(url).lower())
        return sorted({term for _, term in self.machine.iter(f" {' '.join(letters.split())} ")})


def with_url_terms(pages: DataFrame, name: str = "url_terms", url: str = "url", vocabulary: Mapping[str, float] = VOCABULARY) -> DataFrame:
    """The pages with a struct column ``name``: terms (the distinct terms found, sorted) and weight (their sum).

    Percent signs are decoded first. Null and empty addresses have no terms. A column of
    that name is replaced; other columns and repeated rows stay as they are.
    """
    kind = pa.struct([("terms", pa.list_(pa.string())), ("weight", pa.float64())])

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(vocabulary)
        for urls in batches:
            found = [matcher.terms(u) for u in urls.to_pylist()]
            yield pa.array([{"terms": terms, "weight": float(sum(map(matcher.weights.get, terms)))} for terms in found], kind)

    return pages.withColumn(name, F.arrow_udf(match, "struct<terms: array<string>, weight: double>")(url))


def judge_urls(pages: DataFrame, name: str = "url_verdict", url: str = "url", rules: Sequence[Rule] = RULES,
               vocabulary: Mapping[str, float] = VOCABULARY, block_at: float = BLOCK_AT) -> DataFrame:
    """The pages with a struct column ``name``: host, path, rule, verdict (allow or block), terms and weight.

    ``rule`` is null where the vocabulary decided. Addresses that are null, empty or
    without ``://`` have no host and no path, so no rule fits them. A column named ``name``
    is replaced; all others and repeated rows stay.
    """
    host, path = host_and_path(F.col(url))
    found = F.col(name)
    by_terms = F.when(found["weight"] >= block_at, F.lit("block")).otherwise(F.lit("allow"))
    rule = first_rule(host, path, rules)
    verdict = F.struct(host.alias("host"), path.alias("path"), rule["rule"].alias("rule"), F.coalesce(rule["verdict"], by_terms).alias("verdict"),
                       found["terms"].alias("terms"), found["weight"].alias("weight"))
    if url == name:
        raise ValueError("The result needs a name other than that of the address column")
    return with_url_terms(pages, name, url, vocabulary).withColumn(name, verdict)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page lets it into the corpus, and why."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "url_verdict.*")
