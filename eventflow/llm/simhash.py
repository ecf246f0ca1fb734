"""SimHash near-duplicates by meeting in the middle.

A fingerprint has 64 bits; a bit is set when most of a text's word shingles
have it set in their hash.  Two fingerprints that differ in at most 2r bits
have a common variant: a value that differs from each in at most r bits.  So
every fingerprint contributes all its variants within r bits, and equal
variants mark linked texts, without comparing all pairs.

The variants of a fingerprint share few leading bits: with r = 2 its 2,081
variants have 46 different 9-bit prefixes.  Only the fingerprint travels, once per
prefix, and its variants are made where they meet those of others; prefixes
that too many fingerprints share are lengthened.  All
fingerprints that meet in one variant are linked to each other, so a chain
through them keeps every connection and no pairs are enumerated.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import stored, text_function
from eventflow.llm.components import connected_components

_BITS = 64


def text_fingerprint(text: str, shingle: int = 4) -> int:
    """The fingerprint of a text's word shingles, as a signed 64-bit integer.

    A-Z count as lower case, and words are split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """The SimHash fingerprint of each text; 0 for a null text or one without words."""
    return text_function("fingerprint long", lambda: lambda text: (text_fingerprint(text, shingle),))(text)["fingerprint"]


def _flips(bits: int, most: int) -> list[int]:
    """All masks over the lowest ``bits`` bits with at most ``most`` ones."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


@lru_cache(maxsize=32)
def _low_masks(bits: int, most: int) -> np.ndarray:
    return np.array(_flips(bits, most), dtype=np.uint64)


def _meet(values: np.ndarray, prefix: int, prefix_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints that share a variant starting with ``prefix``, as links."""
    low = np.uint64(_BITS - prefix_bits)
    base = values & ((np.uint64(1) << low) - np.uint64(1)) | np.uint64(prefix) << low
    spent = np.bitwise_count(base ^ values)
    variants, owners = [], []  # 32-bit owners, as a group makes up to millions of variants
    for used in range(radius + 1):
        own = np.flatnonzero(spent == used)
        masks = _low_masks(int(low), radius - used)
        variants.append((base[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own.astype(np.int32), len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    del variants, owners
    order = np.argsort(variant)
    variant = variant[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    links = np.unique(np.stack([owner[order[same + 1]], owner[order[same]]], axis=1), axis=0)
    left, right = links[:, 0], links[:, 1]
    near = np.bitwise_count(values[left] ^ values[right]) <= 2 * radius
    return left[near], right[near]


def _smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links."""
    found = ids.copy()
    while True:
        least = np.minimum(found[left], found[right])
        if (least == found[left]).all() and (least == found[right]).all():
            return found
        np.minimum.at(found, left, least)
        np.minimum.at(found, right, least)


def _deal(prints: DataFrame, prefix_bits: int, radius: int, most: int) -> DataFrame:
    """Each fingerprint once per variant prefix, as ``fingerprint``, ``node``, ``bits`` and ``prefix``.

    Prefixes have ``prefix_bits`` bits.  Those under which over ``most`` variants
    would meet are lengthened until none is left, so near copies with many
    different fingerprints spread over many groups.  A whole variant as prefix
    has few fingerprints near it, which ends the lengthening.
    """

    def prefixes(bits: int, longer: int, spent: Column) -> Column:
        own = F.shiftrightunsigned("fingerprint", _BITS - bits)
        masks = F.filter(F.array(*[F.lit(m) for m in _flips(longer, radius)]), lambda m: F.bit_count(m) + spent <= radius)
        own_end = own.bitwiseAND(F.lit((1 << longer) - 1))
        return F.transform(masks, lambda m: F.shiftleft("prefix", longer).bitwiseOR(own_end.bitwiseXOR(m)))

    bits = prefix_bits
    start = prints.select("fingerprint", "node", F.lit(0).alias("bits"), F.lit(0).cast("long").alias("prefix"))
    sent = start.select("fingerprint", "node", F.lit(bits).alias("bits"), F.explode(prefixes(bits, bits, F.lit(0))).alias("prefix"))
    while bits < _BITS:
        spent = F.bit_count(F.shiftrightunsigned("fingerprint", _BITS - bits).bitwiseXOR(F.col("prefix")))
        made = F.array(*[F.lit(sum(comb(_BITS - bits, n) for n in range(radius - used + 1))) for used in range(radius + 1)])
        sizes = sent.where(F.col("bits") == bits).groupBy("bits", "prefix").agg(F.sum(made[spent]).alias("variants"))
        hot = stored(prints.sparkSession, sizes.where(F.col("variants") > most).select("bits", "prefix", F.lit(True).alias("hot")), "hot_prefixes")
        if hot.isEmpty():
            break
        longer = min(6, _BITS - bits)
        split = F.when(F.col("hot"), prefixes(bits + longer, longer, spent)).otherwise(F.array("prefix"))
        length = F.when(F.col("hot"), bits + longer).otherwise(F.col("bits"))
        sent = sent.join(hot, ["bits", "prefix"], "left").select("fingerprint", "node", length.alias("bits"), F.explode(split).alias("prefix"))
        bits += longer
    return sent


def linked_fingerprints(prints: DataFrame, total: int, distance: int = 4, variants_per_task: int = 1 << 19) -> DataFrame:
    """Links (``node``, ``other``) that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint, with its ``node`` id; ``total`` is their
    number.  The prefix grows with it, so a group makes about ``variants_per_task``
    variants at any size of the corpus, and at most four times as many where fingerprints crowd.
    """
    radius = -(-distance // 2)
    variants = total * sum(comb(_BITS, n) for n in range(radius + 1))
    prefix_bits = min(24, max(4, (variants // variants_per_task).bit_length()))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy().astype(np.uint64)
        ids = group["node"].to_numpy()
        left, right = _meet(values, int(group["prefix"].iloc[0]) % (1 << _BITS), int(group["bits"].iloc[0]), radius)
        if distance % 2:
            near = np.bitwise_count(values[left] ^ values[right]) <= distance
            left, right = left[near], right[near]
        least = _smallest_linked(ids, left, right)
        moved = least != ids
        return pd.DataFrame({"node": ids[moved], "other": least[moved]})

    sent = _deal(prints, prefix_bits, radius, 4 * variants_per_task)
    return sent.groupBy("bits", "prefix").applyInPandas(link, "node long, other long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", *, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over such links, the row's own
    included.  Rows that repeat an id are one document.  A row without an id
    gets the component of its fingerprint's other rows, or null.
    """
    prints = stored(spark, docs.select(F.col(id).cast("long").alias("id"), fingerprint(text, shingle).alias("fingerprint")), "fingerprints")
    nodes = stored(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct_fingerprints")
    named = nodes.where(F.col("node").isNotNull())
    links = linked_fingerprints(named, named.count(), distance)
    components = connected_components(spark, links)
    labels = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
