"""Cached encoding, grammar compression, token files and packing against the tokenizer and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strataflow.llm import grammar, packing, token_files
from strataflow.llm.tokens import WordTokenizer, word_tokenizer
from strataflow.session import run_folder
from tests.llm.conftest import ODD_TEXTS, prose

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CountedWords(dict):
    """Remembered words that count how often they are looked up."""

    looked_up = 0

    def get(self, word, default=None):
        self.looked_up += 1
        return super().get(word, default)

    def __getitem__(self, word):
        self.looked_up += 1
        return super().__getitem__(word)


@lru_cache
def tokenizer(name):
    return Tokenizer.from_file(path(name))


def plain_ids(name, text, end):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    cached = word_tokenizer(path(name))
    texts = [t for _, t in ODD_TEXTS] + ["a  b", "a   b ", " lead", "trail  ", "\n x\n\n y", "it's  we'RE", "é ́e", "1 23 456"]
    got = [np.frombuffer(e, cached.kind).tolist() for e in cached.encode(texts, 1)]
    assert got == [plain_ids(name, t, 1) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t\xa0\x1caB'sé1.　", max_size=30))
def test_any_white_space(text):
    for name in FILES:
        cached = word_tokenizer(path(name))
        assert np.frombuffer(cached.encode([text], 0)[0], cached.kind).tolist() == plain_ids(name, text, 0)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_grammar_round_trip(ids, a, b):
    packed = grammar.compress(np.array(ids, np.uint32), 6, symbols=40, least=2)
    assert grammar.decode(packed).tolist() == ids
    assert grammar.decode(packed, a, b).tolist() == ids[a:b]


def test_grammar_shortens_repeated_text():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    packed = grammar.compress(ids, 50257)
    assert len(packed.sequence) < len(ids) / 10 and packed.sequence.dtype == np.uint16
    assert grammar.decode(packed).tolist() == ids.tolist()
    assert grammar.compress(ids, 120_000).sequence.dtype == np.uint32


def test_token_files(spark, documents):
    rows = ODD_TEXTS + [(k, prose(k, k % 40)) for k in range(20, 200)]
    folder = run_folder(spark, "test_tokens")
    token_files.write_token_files(documents(rows).repartition(5), path(FILES[0]), folder)
    start, want = 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = plain_ids(FILES[0], text, 0)
        want.append((doc, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.read_token_files(spark, folder).collect()) == want


def test_token_files_of_an_empty_table(spark, documents):
    folder = run_folder(spark, "test_tokens")
    token_files.write_token_files(documents([]), path(FILES[0]), folder)
    assert token_files.read_token_files(spark, folder).collect() == []


def packed(documents, rows, **options):
    return packing.pack(documents(rows), path(FILES[1]), **options).collect()


def test_every_id_is_packed_once(documents):
    rows = [r for r in dict(ODD_TEXTS).items()] + [(k, prose(k % 30, 5 * (k % 60))) for k in range(20, 320)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed(documents, rows, window=256):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        ids, at = plain_ids(FILES[1], text, 1), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), checksum(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    fill = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fill.append(at)
    assert max(fill) == 256 and sum(n < 256 for n in fill) <= 8  # one open sequence per task


def test_related_documents_share_a_sequence(documents):
    """Two kinds of made-up text with words of their own, in turns."""
    kinds = [["alpine glacier summit ridge crevasse", "soprano aria libretto overture chorus"][k % 2] for k in range(60)]
    rows = [(k, " ".join(f"{w} {k}" for w in kind.split()) + " the and of") for k, kind in enumerate(kinds)]
    groups = defaultdict(list)
    for r in packing.pack(documents(rows).coalesce(1), path(FILES[1]), window=128).collect():
        groups[r.sequence_id].append(r.doc_id % 2)
    alike = sum(max(g.count(0), g.count(1)) for g in groups.values()) / sum(map(len, groups.values()))
    assert alike > 0.8


def test_related_documents_stored_far_apart_share_a_sequence(documents):
    """Made-up pairs on one subject each, with more documents between the two than an index shard holds."""
    things = "glacier soprano tractor molecule cathedral penguin keyboard volcano pharmacy orchid".split()
    subjects = [f"{a} {b} {a}" for a in things for b in things if a != b]
    between = [(1000 + k, prose(k, 3)) for k in range(packing.SHARD_DOCS + 1000)]
    rows = [(k, s) for k, s in enumerate(subjects)] + between + [(100_000 + k, s + " the") for k, s in enumerate(subjects)]
    at = defaultdict(set)
    for r in packing.pack(documents(rows).coalesce(1), path(FILES[1]), window=128).collect():
        at[r.doc_id].add(r.sequence_id)
    assert np.mean([bool(at[k] & at[100_000 + k]) for k in range(len(subjects))]) > 0.7


def test_pack_empty_table_and_null_texts(documents):
    assert packed(documents, []) == []
    got = packed(documents, [(k, None) for k in range(5000)])
    assert len(got) == 5000 and all(r.length == r.doc_tokens == 1 for r in got)


@pytest.mark.parametrize("name", FILES)
def test_words_given_to_the_model_directly_have_the_ids_of_whole_texts(name):
    words = word_tokenizer(path(name))
    assert words.direct
    # made up: every mark beside letters, contractions, special tokens, digits and letters of other scripts
    marks = [f"word{chr(c)} {chr(c)}Word a{chr(c)}{chr(c)}b{chr(c)}\nC" for c in range(33, 256)]
    texts = [*marks, "it's 'so' don't.\nO'Re", "<|endoftext|> a<|endoftext|>b", "x\n\ny z\n", "İstanbul ÉTÉ été å", "Ωσ ΟΔΟΣ 漢字 x2y ½a", "a" * 300]
    ids = [f.ids for f in tokenizer(name).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time from remembered words
        assert [np.frombuffer(e, words.kind)[:-1].tolist() for e in words.encode(texts, 0)] == ids


def test_a_word_is_looked_up_once_for_many_texts():
    words = WordTokenizer(path(FILES[1]))
    words.spaced = CountedWords(words.spaced)
    text = "the same few words, again and again"
    assert {np.frombuffer(e, words.kind).tobytes() for e in words.encode([text] * 500, 1)} == {np.array(plain_ids(FILES[1], text, 1), words.kind).tobytes()}
    assert words.spaced.looked_up < 50


def test_content_keys_are_the_weightiest_shared_terms():
    rng = np.random.default_rng(5)
    docs = [np.append(rng.integers(0, 60, size), 1).astype("<u2") for size in [0, 1, 5, 200, 0, 90, 3, 0]]
    weights, shared = rng.integers(1, 9, 60).astype(np.float32), rng.random(60) < 0.7
    want = []
    for ids in docs:
        terms, counts = np.unique(ids[:-1], return_counts=True)
        scores = {t: packing.bm25(weights[t], n, len(ids), 40.0) for t, n in zip(terms.tolist(), counts.tolist(), strict=True) if shared[t]}
        want.append(sorted(scores, key=lambda t: (-scores[t], t))[: packing.KEY_TERMS])
    keys = packing.content_keys([ids.tobytes() for ids in docs], "<u2", weights, shared, 40.0)
    assert [np.frombuffer(key, ">u4").tolist() for key in keys] == want
