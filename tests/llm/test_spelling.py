"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from levelwatch.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    longer, other = (a, b) if len(a) >= len(b) else (b, a)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1:] == other for i in range(len(longer)))


def plain(texts):
    """All pairs of words, compared by trying out every edit."""
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: o[0] if o and words[o[0]] >= 5 * words[w] else None for w, o in others.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    """Words of few letters, so that many are near each other, with counts that make chains of forms."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(400)} | {"Aaaaaaa", "Éaaaaaa", "éaaaaaa"}
    rows = [" ".join([w] * draw.choice([3, 5, 6, 26, 130, 700])) for w in sorted(words)]
    return [*rows, None, "", "...", "aaa一aaa aaa1aaa", "x" * 50_000]


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_variants_match_all_pairs(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string").repartition(3)
    expected = plain(texts)
    found = spelling.spelling_variants(documents)
    assert found.count() == len(expected) and rows(found) == expected
    assert any(form and root != form for _, form, root, *_ in expected)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_groups_cut_into_several_tries_lose_nothing(spark):
    counts = spelling.word_counts(spark.createDataFrame([(t,) for t in made_up_texts()], "text string"))
    assert rows(spelling.near_words(counts, trie_words=4)) == rows(spelling.near_words(counts))


def test_variants_of_whole_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/odd/documents.parquet").where(F.col("lang") == "fr")
    assert rows(spelling.spelling_variants(documents)) == plain([r.text for r in documents.select("text").collect()])
