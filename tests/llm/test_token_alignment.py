"""Token alignment against a plain version that compares byte ranges pair by pair."""

import hashlib
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, decoders

from levelwatch.llm import token_alignment
from levelwatch.llm.token_alignment import Alignment, Csr, row_products

FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "groups_sha256", "n_best", "count_sum")
# Made up for the test: scripts, signs, special tokens written out, odd spaces, and a text that looks spelled but is not.
TEXTS = ["The quick brown fox isn't here.", "Überraschung für Zoë: 12,345 €\n\n\tEnde", "日本語のテキスト😀", "<|endoftext|> and </s><s>", "a", " ", "  two  spaces  ", "",
         None, "▁ marks a space", "é" * 3000, "<0x41>", "x\x00y", "The quick brown fox isn't here."]


def cuts(pieces):
    return np.cumsum([0, *map(len, pieces)]).tolist()


def plain(texts):
    """All figures for each text, straight from their definitions."""
    file_a, file_b = token_alignment.default_files()
    a, b = Tokenizer.from_file(file_a), sentencepiece.SentencePieceProcessor(model_file=file_b)
    a.encode_special_tokens = True
    alphabet = {c: bytes([i]) for i in range(256) for c in [_letter(i)]}
    aligned, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        pieces_a = [b"".join(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces_b = []
        for i in ids_b:
            byte = re.fullmatch("<0x(..)>", b.id_to_piece(i))
            pieces_b.append(bytes([int(byte[1], 16)]) if byte else b.id_to_piece(i).replace("▁", " ").encode())
        if not text or not b"".join(pieces_a) == b"".join(pieces_b) == b" " + text.encode():
            aligned.append(None)
            continue
        ends_a, ends_b = cuts(pieces_a), cuts(pieces_b)
        owners = [[i for i, piece in enumerate(pieces) for _ in piece] for pieces in (pieces_a, pieces_b)]
        links = sorted(set(zip(*owners, strict=True)))
        both = sorted(set(ends_a[1:]) & set(ends_b[1:]))
        groups, shared, first = [], 0, 0
        place_a, place_b = ({end: i for i, end in enumerate(ends)} for ends in (ends_a, ends_b))
        for cut in both:
            g_a, g_b = ([str(i) for i in ids[place[first]:place[cut]]] for ids, place in ((ids_a, place_a), (ids_b, place_b)))
            groups.append(",".join(g_a) + "|" + ",".join(g_b))
            shared, first = shared + len(g_a) * len(g_b), cut
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        counts.update(pairs)
        aligned.append((len(ids_a), len(ids_b), len(both), len(pairs), shared, hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs))
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return [(*f[:-1], sum(counts[p] == most[p[1]] for p in f[-1]), sum(counts[p] for p in f[-1])) if f else (0, 0, 0, 0, 0, "", 0, 0) for f in aligned]


def _letter(byte):
    """The letter that stands for a byte, as the tokenizers library decodes it."""
    candidates = [chr(c) for c in range(0x21, 0x144)]
    if not hasattr(_letter, "known"):
        decoder, _letter.known = decoders.ByteLevel(), {}
        for c in candidates:
            text = decoder.decode([c])
            if text != "�":
                _letter.known[ord(text)] = c
        rest = [c for c in candidates if c not in _letter.known.values() and ord(c) not in (0x7F, 0xAD) and not 0x7F < ord(c) < 0xA1]
        # Bytes beyond ASCII are no text by themselves; each is found through a character that holds it.
        for c in rest:
            for lead, first in (("Ã", 0xC3), ("Â", 0xC2)):
                text = decoder.decode([lead + c])
                if len(text) == 1 and text != "�":
                    _letter.known[text.encode()[1]] = c
            _letter.known.setdefault(ord(c), c)
    return _letter.known.get(byte, "")


def rows(frame):
    return {r.doc_id: tuple(r[f] for f in FIGURES) for r in frame.collect()}


def test_figures_match_a_plain_version(spark):
    documents = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)
    expected = dict(enumerate(plain(TEXTS)))
    for block_links in (token_alignment.BLOCK_LINKS, 5):
        found = token_alignment.align_tokens(documents, *token_alignment.default_files(), block_links)
        assert rows(found) == expected
    assert expected[0][0] and not any(map(any, (expected[7], expected[8], expected[9])))
    assert token_alignment.align_tokens(documents.limit(0), *token_alignment.default_files()).count() == 0


def test_query_on_odd_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    found = token_alignment.document_alignment(spark, f"{data_dir}/odd").collect()
    assert sorted(str((r.doc_id, *(r[f] for f in FIGURES))) for r in found) == sorted(
        str((r.doc_id, *f)) for r, f in zip(documents, plain([r.text for r in documents]), strict=True))


def test_products_of_sparse_matrices():
    draw = np.random.default_rng(1)
    for most in (1, 7, 10_000):
        a, b = draw.random((9, 14)) < 0.3, draw.random((14, 11)) < 0.3
        csr = lambda m: Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1])
        found = np.concatenate([np.stack(part, 1) for part in row_products(csr(a), csr(b), most)])
        assert found.tolist() == np.argwhere(a.astype(int) @ b.astype(int)).tolist()
        assert csr(a).transposed(14).columns.tolist() == csr(a.T).columns.tolist()


def test_a_text_without_common_cuts():
    ones = np.arange(4)
    found = Alignment.of(ones, np.array([2, 4, 6, 8]), ones, np.array([1, 3, 5, 8]))
    assert (found.shared.tolist(), len(found.overlaps[0]), found.group_a.max()) == ([4] * 4, 7, 0)
