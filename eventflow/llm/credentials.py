"""Secret scan: known credential formats, and random strings found by token efficiency.

A byte-pair vocabulary learnt from ordinary text spells ordinary strings with
few tokens.  Keys and passwords made by a random generator need a token for
every one or two characters, whatever their format, so a low
characters-per-token ratio exposes them.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.llm.byte_pairs import SPLIT_PATTERN, load_ranks
from eventflow.llm.common import text_function

# Kinds in the order in which spans at the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Every access key and hex string lies within such a run.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")

# Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])")
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")


_PART = re.compile(r"[A-Za-z0-9]+")
_LEAST = 20  # characters in a random string


def _digest(run: str) -> bool:
    return bool(_HEX_ONLY.fullmatch(run)) and len(run) in DIGEST_LENGTHS


def _known(run: str) -> bool:
    """Digests, numbers, and runs of words and counters, whose parts are tested one by one."""
    return _digest(run) or all(p.isdigit() or re.fullmatch(r"[A-Z]?[a-z]*|[A-Z]+", p) for p in _PART.findall(run))


def _free(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the ``taken`` spans leave of a run, where it is long enough for a random string."""
    for a, b in sorted(taken):
        if a - start >= _LEAST:
            yield start, a
        start = max(start, b)
    if end - start >= _LEAST:
        yield start, end


def scanner(vocabulary: str, max_ratio: float) -> Callable[[str], list[tuple[int, int, str]]]:
    """A function that lists the (start, end, kind) spans of a text, in order."""
    encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(vocabulary), special_tokens={})

    def excess(part: str) -> float:
        """How far the tokens of ``part`` exceed those of an ordinary string; below 0 for ordinary ones."""
        # Slices keep the time in proportion to the length of a part.
        return max_ratio * sum(len(encoding.encode_ordinary(part[i : i + 500])) for i in range(0, len(part), 500)) - len(part)

    def random_spans(run: str) -> list[tuple[int, int]]:
        """The run where it is random as a whole, else random strings without the names and paths joined to them.

        Neighbouring parts count together while their tokens exceed those of
        ordinary strings, since a random string may hold separators itself.
        """
        if not _known(run) and excess(run) >= 0:
            return [(0, len(run))]
        parts = [m.span() for m in _PART.finditer(run)]
        spans, i = [], 0
        while i < len(parts):
            total = best = 0.0
            last, telling, found = i, 0, 0
            for j in range(i, len(parts)):
                part = run[slice(*parts[j])]
                if _digest(part):
                    break
                if len(part) > 2 and not part.isdigit():
                    total += excess(part)
                    telling += len(part)
                if total < 0:
                    break
                if total >= best:
                    best, last, found = total, j, telling
            start = 0 if i == 0 else parts[i][0]
            end = len(run) if last == len(parts) - 1 else parts[last][1]
            if end - start >= _LEAST and 2 * found >= end - start:
                spans.append((start, end))
            i = last + 1
        return spans

    def scan(text: str) -> list[tuple[int, int, str]]:
        assigned = [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans = [(*span, "assign") for span in assigned]
        at = 0
        for run in _RUN.finditer(text):
            start, end = run.span()
            base = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text, start, end)]
            base += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text, start, end)]
            spans += base
            taken = [span[:2] for span in base] + [m.span() for m in _UUID.finditer(text, start, end)]
            while at < len(assigned) and assigned[at][1] <= start:
                at += 1
            for span in islice(assigned, at, None):
                if span[0] >= end:
                    break
                taken.append(span)
            for a, b in _free(start, end, taken):
                spans += [(a + s, a + e, "random") for s, e in random_spans(text[a:b])]
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))

    return scan


def secret_spans(text: str | Column, vocabulary: str | None = None, max_ratio: float = 1.7) -> Column:
    """The secrets of each text, as an array of (start, end, kind); positions count code points.

    ``assign`` is a value assigned to a name such as ``password`` or
    ``api_key``, ``access`` a cloud access key id, ``hex`` a long hexadecimal
    string.  ``random`` is any other string of 20 or more key characters with at
    most ``max_ratio`` characters per token of ``vocabulary``, unless it is a
    digest, a UUID or a number; names and paths joined to it do not hide it.  A null or empty text has no spans.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def make():
        scan = scanner(path, max_ratio)
        return lambda text: ([dict(zip(("start", "end", "kind"), s)) for s in scan(text)],)

    return text_function("spans array<struct<start:int,end:int,kind:string>>", make)(text)["spans"]


def redact(text: str | Column, mark: str = "[secret]", vocabulary: str | None = None, max_ratio: float = 1.7) -> Column:
    """The text with each secret replaced by ``mark``; a null text stays null."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def make():
        scan = scanner(path, max_ratio)

        def clean(text: str) -> tuple[str]:
            kept, at = [], 0
            for start, end, _ in scan(text):
                if start >= at:
                    kept += [text[at:start], mark]
                at = max(at, end)
            return ("".join([*kept, text[at:]]),)

        return clean

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), text_function("clean string", make)(column)["clean"])
