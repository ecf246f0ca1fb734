import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventflow.llm.byte_pairs import SPLIT_PATTERN, codec, default_ranks, encode, load_ranks
from eventflow.llm.token_counts import counter, prefix_counts, token_budget
from eventflow.llm.word_tokens import default_vocabulary, split_words, word_tokenizer

ODD = ["", " ", "don't we'll 'S", "ΣΑΣ İstanbul ß", "é ́", "a\x1cb\x1f c\x85d　e", "漢字 한 ½٣ 12", "<|endoftext|>", "x!<|endoftext|>'re",
       "<|ENDOFTEXT|>", "😀😀 aaaaaaaaaaaaaaaa", "\n\n  tabs\t\tend  "]


def fuzz(n, letters="aAbtTsSdmering'’ \n12!?.<|>é漢", most=20):
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, most))) for _ in range(n)]


def test_byte_pairs_match_the_library_and_decode_to_the_text():
    own, ranks = codec(default_ranks()), load_ranks(default_ranks())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*ODD, *fuzz(1500), "ab" * 30_000, "".join(fuzz(3000, "abcdef0189XYZ"))]:
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_encode_column(make_docs):
    got = [r.ids for r in make_docs([None, "", "hello there"]).orderBy("doc_id").select(encode("text").alias("ids")).collect()]
    assert got == [[], [], codec(default_ranks()).encode("hello there")]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_word_tokens_match_the_library(library):
    own = word_tokenizer(default_vocabulary())
    for text in [*ODD, *fuzz(1500)]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_accented_words_match_the_library(library):
    latin = "".join(map(chr, range(0xA1, 0x100)))
    own, prefixes = word_tokenizer(default_vocabulary()), counter(default_vocabulary())
    for text in fuzz(4000, latin + "abeinrst" * 10 + "ß&*.,\u0301"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert prefixes.counts(text)[-1] == len(ids)


def test_every_prefix_has_its_exact_count(library):
    own = counter(default_vocabulary())
    for text in [*ODD, *fuzz(300), "we're<|endoftext|>I'll!!! thtionnd's"]:
        counts = own.counts(text)
        if not text.isascii() or "\x1c" in text:  # characters may be counted after normalisation
            assert (counts[-1] if len(counts) else 0) == len(library.encode(text, add_special_tokens=False).ids)
            continue
        plain = " ".join(split_words(text))
        assert counts.tolist() == [len(library.encode(plain[: k + 1], add_special_tokens=False).ids) for k in range(len(plain))]


def test_budget_answers_come_from_the_stored_counts(make_docs, library, prose):
    texts = [None, "", "short", prose(900, 1), "z" * 50_000]
    rows = make_docs(texts).select("text", token_budget("text", 100).alias("b"), prefix_counts("text").alias("c")).collect()
    assert len(rows) == 5
    for row in rows:
        total = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.b.n_tokens == total == (row.c[-1] if row.c else 0)
        fits = np.flatnonzero(np.array(row.c) <= 100)
        assert row.b.fitting_chars == (fits[-1] + 1 if len(fits) else 0)


def test_empty_table(make_docs):
    assert make_docs([]).select(token_budget("text", 1)).count() == 0
