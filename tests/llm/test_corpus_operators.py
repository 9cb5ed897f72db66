"""Corpus operators on small rows, odd ones included, against plain versions of the same rules."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levelwatch.llm import decontaminate, mixture, near_duplicates, personal_data, quality, simhash, substrings, token_records, toxicity, web_archive
from levelwatch.llm.crc32c import crc32c
from levelwatch.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size long"
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:60])
# Made up for the test: copies, near copies, shared passages, empty and very long texts.
TEXTS = [
    PASSAGE, PASSAGE, " ".join(WORDS[:58] + ["x", "y"]), "one two", "One  two", "one", None, "", " \n ", "é 😀 " * 30,
    "z " * 30_000, " ".join(WORDS[100:200]) + " " + PASSAGE, PASSAGE + " end " + PASSAGE, " ".join(WORDS[200:400]),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, "mine", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, documents):
    """The documents with a row repeated and rows without id or text."""
    more = spark.createDataFrame([(0, TEXTS[0], None, None, None, "mine", 7), (None, "loose text", None, None, None, None, None), (None,) * 7], SCHEMA)
    return documents.union(more)


def words(text):
    return (text or "").encode().split()


def test_passages_match_a_plain_scan(documents):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            run = tuple(w[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        expected[i] = b" ".join(a for a, g in zip(w, gone, strict=True) if not g).decode()
    found = substrings.remove_repeats(documents).select("doc_id", "kept.text").collect()
    assert dict(map(tuple, found)) == expected


def test_anchors_are_the_first_smallest_runs():
    draw = np.random.default_rng(7)
    for length in (1, 2, 5, 20):
        anchors = substrings._Anchors(length)
        for words_ in (draw.integers(0, 3, 200).astype(np.uint64), np.zeros(50, np.uint64), np.arange(length, dtype=np.uint64), np.zeros(0, np.uint64)):
            hashes, places = anchors.of(words_)
            runs = anchors.runs.of(words_).tolist()
            expected = [min(range(i, i + anchors.span), key=lambda k: (runs[k], k)) for i in range(len(words_) - length + 1)]
            at = sorted(set(expected))
            assert hashes.tolist() == [runs[k] for k in at] and places.tolist() == [at.index(k) for k in expected]


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words((text or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_pipeline_drops_copies_with_a_replaced_passage(spark):
    import corpus_pipeline

    # Made up for the test: 17 of 200 words replaced leave 0.806 of the runs of five words in common, 19 leave 0.790.
    texts = [" ".join(WORDS[:200]), " ".join(WORDS[:90] + WORDS[200:217] + WORDS[107:200]), " ".join(WORDS[:20] + WORDS[300:319] + WORDS[39:200])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, rows, "").collect()) == [0, 2]
    assert [near_duplicates._least_agreeing(p) for p in (80, 85, 100)] == [33, 38, 64]


def test_benchmark_windows_match_a_plain_search(spark, documents):
    items = [(1, " ".join(WORDS[5:25])), (2, "ONE, two!"), (3, None), (4, "..."), (None, "end"), (1, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block_bytes in (decontaminate.BLOCK_BYTES, 60):  # one automaton, and several passes
        for row in decontaminate.find_benchmark_text(documents, benchmark, "size", block_bytes).collect():
            w, hit, owners = split(row.text), set(), set()
            for item, text in items:
                v = split(text)
                for window in {tuple(v[k:k + 13]) for k in range(max(1, len(v) - 12))} - {()}:
                    for k in range(len(w) - len(window) + 1):
                        if tuple(w[k:k + len(window)]) == window:
                            hit.update(range(k, k + len(window)))
                            owners.add(item)
            assert (row.size.n_words, row.size.n_hit, row.size["items"]) == (len(w), len(hit), sorted(str(o) for o in owners if o))
            assert sum(len(split(row.text[s.start:s.end])) for s in row.size.spans) == len(hit)


def test_personal_data_matches_plain_patterns(spark):
    # Numbers, addresses and accounts are made up for the test.
    texts = ["a@b.com_x@y.z 1.2.3.4.5.6.7.8 300.1.1.1", "é😀 card 4111 1111 1111 1111, 4111111111111112 +1 (212) 555-0101..", "1" * 20_000 + " x" * 9_000, None,
             "", " ".join(f"u{i}@ex.com" for i in range(600)), "iban DE89 3704 0044 0532 0130 00 and GB00 3704 0044 0532 0130"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r[0]: r[1] for r in found.select("doc_id", personal_data.as_text(F.col("personal_data"))).collect()}
    assert spans[0] == "email:0:7,email:7:13,ip:14:21,ip:22:29"
    assert spans[1] == "card:8:27,phone:46:63"
    assert spans[2] == spans[3] == spans[4] == ""
    assert spans[5] == ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"\S+", texts[5]))
    assert spans[6] == "iban:5:32"


def test_accounts_end_where_their_country_says(spark):
    # The usual example accounts, in sentences made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "BE68539007547034",
                "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Bitte", " BIC COBADEFF", " 12 Euro", ", Konto", " GB29 NWBK 6016 1331 9268 18"]
    texts = [f"Konto {a}{b}" for a in accounts for b in after] + [f"Konto {a}{b}" for a in accounts for b in ("X", "7")]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [(s.start, s.end) for s in r.personal_data if s.kind == "iban"] for r in found.collect()}
    expected = [[(6, 6 + len(a))] for a in accounts for _ in after] + [[]] * (2 * len(accounts))
    assert [spans[i] for i in range(len(texts))] == expected


def test_mixture_reaches_its_targets(odd):
    plan = mixture.plan_mixture(odd).collect()
    total = sum(len(words(t)) for t in TEXTS) + len(words(TEXTS[0])) + 2
    sources = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(s for s, _ in sources.values()) == total
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    assert all(0 <= r.copies <= 2 and r.target <= 2 * r.source_size for r in plan)
    assert sorted(plan, key=str) == sorted(mixture.plan_mixture(odd).collect(), key=str)
    assert len(plan) == odd.count()
    mixed = mixture.mix(odd)
    assert mixed.columns == odd.columns
    taken, wanted = Counter(), Counter()
    for r in mixed.collect():
        taken[r.doc_id, r.source, len(words(r.text))] += 1
    for r in plan:
        wanted[r.doc_id, r.source, r.size] += r.copies
    assert taken == +wanted


def test_repeated_rows_reach_their_target(spark):
    rows = [(1, "a b c", "x")] * 40 + [(None, "d e f", "x")] * 20 + [(2, " ".join("g" * 300), "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixture.plan_mixture(documents, weights=(1, 1), budget=Fraction(1, 4)).where("source = 'x'").collect()
    assert len(plan) == 60
    assert abs(sum(r.size * r.copies for r in plan) - plan[0].target) <= 3
    taken = mixture.mix(documents, weights=(1, 1), budget=Fraction(1, 4)).where("source = 'x'").count()
    assert taken == sum(r.copies for r in plan)


def test_token_records_round_trip(spark, documents):
    path = token_records.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    for by_word in (True, False):
        index = token_records.write_token_records(documents, run_dir(spark, "tokens"), path, by_word=by_word)
        rows, start = sorted(token_records.read_token_records(token_records.shuffled(index, 3)).collect()), 0
        for row, text in zip(rows, TEXTS, strict=True):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
            start += len(ids)
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe([token_records.frame([b"abcd"])[0][:-1] + b"?"])
    assert crc32c([b"123456789", b"", b"\0" * 32]).tolist() == [0xE3069283, 0, 0x8A9136AA]


def test_words_give_the_ids_of_whole_texts():
    model = Path(token_records.default_tokenizer()).read_text(encoding="utf-8")
    # Made up for the test: marks, capitals, rare spaces and special tokens in odd places.
    texts = ["a.\u2003b ß. İ,", "<|im_end|> A, b.", "<|IM_END|> End.", "", " ", ",. a,, É x\x0by\x1cz \xa0", "q.,q., é ", "ÀÉ. e\u0301, 12. :,"]
    for keep in (0, token_records._MEMO_WORDS):
        encoder = token_records._Encoder(model, True, 2)
        encoder.known = {str(i): b"" for i in range(-1, -1 - token_records._MEMO_WORDS + keep, -1)}
        assert encoder.encode(pa.array(texts)) == encoder._whole(texts)
        assert encoder.encode(pa.array([], pa.string())) == [] and encoder.encode(pa.array([""])) == [b""]


def test_web_archive_round_trip(spark):
    pages = [(1, "http://a/b?x=1\nX: 2", "same"), (2, None, "same"), (3, "[", None), (4, "http://h/", ""), (5, "é", "a\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = web_archive.assemble(web_archive.read_archives(web_archive.write_archives(frame, run_dir(spark, "warc"), "2025-01-01T00:00:00Z")))
    found = {int(r.record_id.split(":")[2]): r for r in captures.collect()}
    assert {i: r.record_type for i, r in found.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].request and len(found[i].metadata) == 1
    assert bytes(found[5].payload) == pages[4][2].encode()
    assert found[1].refers_to == found[2].record_id


def test_fingerprints_find_near_texts(spark):
    texts = [" ".join(WORDS), " ".join(WORDS[:399]), " ".join(reversed(WORDS)), " ".join(WORDS), None, ""]
    marked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", simhash.fingerprint("text").alias("f"))
    f = {r.doc_id: r.f for r in marked.collect()}
    assert f[0] == f[3] and f[4] == f[5]
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))
    radius = max(1, bits(f[0], f[1]))
    expected = {frozenset((a, b)) for a in f.values() for b in f.values() if 0 < bits(a, b) <= radius}
    assert {frozenset((r.a, r.b)) for r in simhash.near_fingerprints(marked, "f", radius).collect()} == expected


def test_classifiers_tell_held_out_texts_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, least in ((toxicity.toxicity_scores, "toxic", 0.9), (quality.quality_scores, "quality", 0.97)):
        rows = query(spark, folder).where("held_out").join(labels, "doc_id").select("score", label).toPandas()
        ranks, good = rows.score.rank(), rows[label] == 1
        assert (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum() > least


def test_disguised_insults_and_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 4.0, "idiot ": 4.0})
    found = lambda text: toxicity._measure(lexicon.automaton(), text)[0]
    assert [found(t) for t in ("1d10t!", "ІDIÓTS", "idiot proof", "patriot", None)] == [1, 1, 0, 0, 0]


def test_disguises_from_all_of_unicode():
    # Disguised spellings made up for the test: wide, mathematical and circled letters, accents, typographic signs.
    disguised = ["\uFF29\uFF24\uFF29\uFF2F\uFF34", "\uFF11d\uFF11\uFF10t", "\U0001D422\U0001D41D\U0001D422\U0001D428\U0001D42D", "\u24BE\u24B9\u24BE\u24C4\u24C9",
                 "i\u0301di\u0308ot", "i\u2060diot", "\u201Cidiot\u201D", "you\u2014idiot\u2026", "an\u2003idiot\u2122", "\u2460idiot"]
    assert [toxicity.fold(t).split()[-1] for t in disguised] == ["idiot"] * len(disguised)
    others = "\uD55C\uAD6D\uC5B4 \u304C\u304E \u0939\u093F\u0928\u094D\u0926\u0940 \u05E9\u05DC\u05D5\u05DD"  # Korean, Japanese, Hindi, Hebrew
    assert toxicity.fold(others) == f" {others} "
    assert toxicity.fold("don\u2019t \uFB01ne") == " dont fine "


def test_odd_and_empty_tables(spark, odd):
    empty, lexicon = odd.limit(0), toxicity.Lexicon({"idiot": 4.0})
    machine = quality.learn_quality(odd.limit(0).withColumn("quality", F.lit(1)))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    kinds = [
        lambda d: toxicity.with_toxicity(d, lexicon, "kept"), lambda d: quality.with_quality(d, machine, name="kept"),
        lambda d: personal_data.find_personal_data(d, "kept"), lambda d: substrings.remove_repeats(d),
        lambda d: decontaminate.find_benchmark_text(d, benchmark, "kept"),
    ]
    for kind in kinds:
        assert kind(odd).count() == odd.count()
        assert kind(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(odd).where("doc_id is null").count() == 2
    assert near_duplicates.drop_near_duplicates(empty).count() == mixture.mix(empty).count() == 0
    assert token_records.write_token_records(empty, run_dir(spark, "none"), token_records.default_tokenizer()).count() == 0
    assert zlib.crc32(b"") == 0


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_columns_with_the_names_of_helpers_stay(spark, odd, data_dir):
    import corpus_pipeline

    names = ["_id", "_hash", "_Marks", "_toxicity", "_hits", "_email", "_text", "_text_key", "row", "alike"]
    marked = odd.withColumns({n: F.lit(n) for n in names})
    folder = f"{data_dir}/sf0.001"
    for after in (substrings.remove_repeats(marked), corpus_pipeline.drop_toxic(spark, marked, folder), corpus_pipeline.drop_contaminated(spark, marked, folder),
                  corpus_pipeline.drop_copies(spark, marked, folder), mixture.mix(marked), personal_data.find_personal_data(marked)):
        assert [tuple(r) for r in after.select(*names).distinct().collect()] == [tuple(names)]


def test_pages_without_an_id_are_kept(spark, tmp_path):
    pages = [(1, "http://a/", "x"), (None, "http://b/", "y")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.page_id for r in web_archive.page_captures(spark, str(tmp_path)).collect()} == {1, None}
