"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Encoding repeats one step: merge the leftmost adjacent pair of lowest rank.
Scanning for that pair each time costs the square of the piece length, which a
long piece (an unbroken base64 block, say) cannot afford.  Here each rank has a
bucket of positions, and a two-level bitmap of the non-empty buckets yields the
lowest rank by a find-first-set at either level.  A merge leaves its
neighbours' old pairs in their buckets; they are recognised as stale and
skipped when their turn comes.
"""

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from heapq import heappop, heappush

import regex
from pyspark.sql import Column

from eventflow.llm.common import WordCache, text_function

# Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_BITS = 8  # a bitmap word covers 256 ranks


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes text to token ids and decodes ids to bytes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.cache = WordCache(self.encode_piece)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        cache = self.cache
        for piece in self.pieces.findall(text):
            ids += cache[piece]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        ranks = self.ranks
        if data in ranks:
            return (ranks[data],)
        n = len(data)
        # A linked list of parts: part i spans data[i:end[i]] and follows part before[i].
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair: list[int | None] = [None] * n  # rank of part i joined with the next one
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        top = 0

        def push(i: int) -> None:
            """Queue the pair that starts at part ``i``, if the two parts can merge."""
            nonlocal top
            after = end[i]
            rank = pair[i] = ranks.get(data[i : end[after]]) if after < n else None
            if rank is None:
                return
            if rank in buckets:
                heappush(buckets[rank], i)  # leftmost first within a rank
                return
            buckets[rank] = [i]
            word = rank >> _WORD_BITS
            words[word] = words.get(word, 0) | 1 << (rank & 255)
            top |= 1 << word

        for i in range(n - 1):
            push(i)
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << _WORD_BITS | (bits & -bits).bit_length() - 1
            i = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                words[word] = bits = bits & bits - 1
                if not bits:
                    top &= top - 1
            if pair[i] != rank:
                continue  # stale: one of the two parts has merged since
            gone = end[i]
            end[i] = end[gone]
            pair[gone] = None
            if end[i] < n:
                before[end[i]] = i
            push(i)
            if before[i] >= 0:
                push(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        return tuple(ids)


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, loaded once per process."""
    return BytePairCodec(load_ranks(path))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text: str | Column, ranks: str | None = None) -> Column:
    """The token ids of each text; a null or empty text has none."""
    path = ranks or default_ranks()
    return text_function("ids array<int>", lambda: lambda text: (codec(path).encode(text),))(text)["ids"]
