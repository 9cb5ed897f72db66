"""Group the spelling variants of a corpus: each rare word with the common word it is one letter away from.

Words are runs of Latin letters. Two are near if one letter inserted, deleted or replaced
turns one into the other. A word's form is its most frequent near word, if that occurs
several times as often; forms of forms lead to the word's root.

Near words are found without comparing all pairs:

* One edit leaves the left or the right half of the longer word as it is. Words that share
  such a half form a group, and the groups are spread over the cluster.
* The words of a group are arranged in a trie by how many letters of each letter group they
  have. A search descends from count to equal count, but for one letter too many and one too
  few. The words at the leaves that it reaches are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelwatch.session import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5  # a form occurs at least this many times as often as its variant
# Words of one trie, about 1 KB each. Larger groups are cut into several tries, and their words are searched for in each.
TRIE_WORDS = 20_000
# Letters counted together, most telling first; all others form the last group.
LETTER_GROUPS = ("e", "ai", "nort", "su")
_TASK_WORDS = 10_000  # words for each task that searches, which then compares about four times as many
_COUNTER_WORDS = 500_000  # distinct words that a task counts before it passes them on

_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]
_FOLDED = bytes(b if b in _LETTERS else 0x20 for b in range(256)).lower()  # lower() changes A-Z alone
_GROUPED = bytes(next((i for i, letters in enumerate(LETTER_GROUPS) if chr(b) in letters), len(LETTER_GROUPS)) for b in range(256))


def word_counts(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, for words of enough letters and occurrences.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    Null and empty texts have none. Repeated rows count repeatedly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                              ["word", "n"])

        counts = Counter()
        for batch in batches:
            for string in batch[0].to_pylist():
                # One byte for each character: those beyond Latin-1 become question marks, which end a word.
                counts.update((string or "").encode("latin-1", "replace").translate(_FOLDED).split())
                if len(counts) > _COUNTER_WORDS:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    parts = documents.select(text).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _halves() -> Column:
    """The groups that a word belongs to, with ``longer``: whether it has the length of the group's longer words."""
    size = F.length("word")

    def group(longer: bool, left: bool) -> Column:
        whole = size if longer else size + 1
        middle = F.floor(whole / 2).cast("int")
        start = middle + 1 if longer else middle
        half = F.substring("word", F.lit(1), middle) if left else F.substring("word", start, size)
        return F.struct(F.concat(whole.cast("string"), F.lit("<" if left else ">"), half).alias("key"), F.lit(longer).alias("longer"))

    return F.array(*(group(longer, left) for longer in (True, False) for left in (True, False)))


def one_edit_apart(longer: bytes, other: bytes) -> bool:
    """True if one letter replaced, or deleted from ``longer``, gives ``other``; lengths differ by one at most."""
    at = next((i for i, (a, b) in enumerate(zip(longer, other)) if a != b), len(other))
    return longer != other and longer[at + 1:] == other[at + (len(longer) == len(other)):]


class CountTrie:
    """Words arranged by their letter-group counts, one level for each group."""

    def __init__(self):
        self.root: dict = {}

    @staticmethod
    def counts(word: bytes) -> tuple[int, ...]:
        return tuple(map(word.translate(_GROUPED).count, range(len(LETTER_GROUPS) + 1)))

    def add(self, word: bytes, entry) -> None:
        node, counts = self.root, self.counts(word)
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(entry)

    def search(self, word: bytes) -> list:
        """Entries of all words with the counts of ``word``, but for one letter too many and one too few."""
        counts, found = self.counts(word), []

        def descend(node, level: int, surplus: int, deficit: int) -> None:
            if level == len(counts):
                found.extend(node)
                return
            count = counts[level]
            if count in node:
                descend(node[count], level + 1, surplus, deficit)
            if surplus and count + 1 in node:
                descend(node[count + 1], level + 1, 0, deficit)
            if deficit and count - 1 in node:
                descend(node[count - 1], level + 1, surplus, 0)

        descend(self.root, 0, 1, 1)
        return found


class _Group:
    """The near words found among words that share a half."""

    def __init__(self, left: bool):
        self.left, self.trie = left, CountTrie()
        self.near: dict[bytes, tuple[int, int, bytes]] = {}  # near words, and the most frequent one's n and spelling

    def _note(self, word: bytes, n: int, other: bytes) -> None:
        near, most, best = self.near.get(word, (0, 0, b""))
        self.near[word] = (near + 1, *((n, other) if (-n, other) < (-most, best) else (most, best)))

    def meet(self, word: bytes, n: int, longer: bool, visitor: bool) -> None:
        """Compare a word with those before it, then keep it, unless it is a visitor from another trie of the group."""
        if longer:
            for other, m in self.trie.search(word):
                # Two long words of different tries meet twice. Words that share both halves meet in both groups.
                twice = visitor and len(other) == len(word) and other < word
                elsewhere = not self.left and other.startswith(word[:len(word) // 2])
                if not twice and not elsewhere and one_edit_apart(word, other):
                    self._note(word, m, other)
                    self._note(other, n, word)
        if not visitor:
            self.trie.add(word, (word, n))


def near_words(words: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """word, n_near (its near words), near_n and near (n and spelling of the most frequent, ties by code point).

    ``words`` has distinct words of Latin-1 letters, four or more, and n. Words without near words are left out.
    """
    posts = words.select(F.explode(_halves()).alias("at"), "word", "n").select("at.*", "word", "n")
    # At most one row for every ``trie_words`` posts.
    large = F.broadcast(materialize(posts.groupBy("key").count().where(F.col("count") > trie_words)))
    tries = F.coalesce(F.ceil(F.col("count") / trie_words), F.lit(1))
    own = F.pmod(F.xxhash64("word"), tries)
    visited = F.when(F.col("longer"), F.sequence(F.lit(0).cast("long"), tries - 1)).otherwise(F.array(own))
    placed = (posts.join(large, "key", "left").select("key", "longer", "word", "n", own.alias("own"), F.explode(visited).alias("trie"))
              .select("key", "trie", "longer", (F.col("own") != F.col("trie")).alias("visitor"), F.encode("word", "ISO-8859-1").alias("word"), "n"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            words, values = zip(*found)
            near, n, best = zip(*values)
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words]), pa.array(near, pa.int64()), pa.array(n, pa.int64()),
                                               pa.array([w.decode("latin-1") for w in best])], ["word", "n_near", "near_n", "near"])

        current, group, found = None, None, []
        for batch in batches:
            for key, trie, longer, visitor, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (key, trie) != current:
                    found.extend(group.near.items() if group else ())
                    current, group = (key, trie), _Group("<" in key)
                    if len(found) > 10_000:
                        yield rows(found)
                        found = []
                group.meet(word, n, longer, visitor)
        found.extend(group.near.items() if group else ())
        if found:
            yield rows(found)

    # Searches take long for their few bytes, so words set the number of tasks. Shorter words first, visitors last.
    parts = (placed.repartition(1 + words.count() // _TASK_WORDS, "key", "trie").sortWithinPartitions("key", "trie", "visitor", "longer")
             .mapInArrow(meet, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, where forms of forms end. Every form is more frequent than its variant, so none leads back."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = materialize(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      times: int = TIMES) -> DataFrame:
    """One row for each frequent enough word of the texts: word, form, root, n, n_near and form_n.

    form is the word's most frequent near word (ties: the first in code-point order) if that
    occurs at least ``times`` as often, with form_n its count; else both are null. root is
    where forms of forms end, the word itself without form. n_near counts its near words.
    Null and empty texts, and an empty table, have no words. Other columns are ignored.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("Words need four letters or more, and forms must be at least twice as frequent as their variants")
    words = materialize(word_counts(documents, text, least_letters, least_count))
    is_form = F.col("near_n") >= times * F.col("n")
    judged = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")))
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
