import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventflow.llm import alignment
from eventflow.llm.word_tokens import byte_letters

ODD = [
    None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nline ends \r x", "\x1c!\x1d y", "<|endoftext|> </s> <s>", "under▁score",
    "naïve Café ½ 世界 😀!", "it's 12345 #*$", " nb   thin　wide\x85next", "\n\n a\n  b \n", "é ﬁ", "\x00\x01", "x" * 3000, " " * 3000, "a" + "\n" * 3000 + " b",
]


def aligned_in_full(texts):
    """Whole texts by the two libraries, and every pair of tokens compared."""
    ranks, piece_path = alignment.default_vocabularies()
    byte_path = ranks.replace(".tiktoken", ".json")  # the same vocabulary for another library
    of_bytes, of_pieces = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    of_bytes.encode_special_tokens = True
    letters = {c: b for b, c in byte_letters().items()}

    def spans(tokens):
        at, found = 0, []
        for i, data in tokens:
            found.append((i, at, at + len(data)))
            at += len(data)
        return found

    rows, documents = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in of_bytes.id_to_token(i))) for i in of_bytes.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in of_pieces.encode(text or ""):
            name = of_pieces.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if of_pieces.is_byte(i) else name.replace("▁", " ").encode()))
        data = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
            rows.append((0, 0, [], []))
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[[i for i, _, e in side if start < e <= end] for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        documents.update(set(links))
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    for n, (a, b, groups, links) in enumerate(rows):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        usual = sum(documents[link] == best[link[0]] for link in links)
        yield n, a, b, len(groups), len(links), usual, sum(documents[link] for link in links), digest


@pytest.mark.parametrize("partitions", [1, 7])
def test_against_every_pair_of_tokens(make_docs, prose, partitions):
    texts = [*ODD, *(prose(n) for n in range(1, 40)), *(prose(30, seed=1) for _ in range(20)), "the river of the " * 60]
    found = sorted(tuple(row) for row in alignment.align_tokens(make_docs(texts).repartition(partitions)).collect())
    assert found == list(aligned_in_full(texts))


def test_pair_counts(make_docs):
    docs = make_docs(["river river river", "river stone", None, "river"])
    index = alignment.alignment_index(docs)
    counts = {(row["documents"], row["links"]) for row in alignment.pair_counts(index).collect()}
    assert counts == {(3, 5), (1, 1)}


def test_groups_text(make_docs):
    docs = make_docs(["river", "under▁score", None])
    groups = [row[0] for row in docs.orderBy("doc_id").select(alignment.token_groups("text")).collect()]
    assert groups[0].count("|") == groups[0].count(";") + 1 and groups[1:] == ["", ""]


def test_no_documents_and_repeated_ids(make_docs):
    assert alignment.align_tokens(make_docs([])).count() == 0
    assert alignment.align_tokens(make_docs(["one", "two", ""], ids=[7, 7, None])).count() == 3


def test_folder_of_vocabularies_is_a_setting():
    assert all(path.startswith(os.environ["TOKENIZER_DIR"]) for path in alignment.default_vocabularies())


def test_very_long_white_space():
    text = "a" + "\n" * 2_000_000 + "b"
    groups, a, b, links = alignment.aligner(*alignment.default_vocabularies()).align(text)
    assert b == 2_000_002 and len(links) >= b and groups.count("|") == groups.count(";") + 1 <= a
