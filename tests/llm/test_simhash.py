import random
from math import comb

import xxhash

from eventflow.llm.simhash import _deal, linked_fingerprints, near_duplicates, text_fingerprint


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints, distance=4):
    label = dict(zip(ids, ids))
    for _ in ids:
        for a, p in zip(ids, prints):
            for b, q in zip(ids, prints):
                if (p ^ q).bit_count() <= distance:
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprints_and_groups(spark, make_docs, prose):
    base = prose(400, 1)
    texts = [None, "", " \n", "one two", "ONE  two", base, base + " tail", base.replace("river", "rivers", 1), prose(300, 2), prose(300, 3), "w " * 30_000]
    ids = [i + 10 for i in range(len(texts))]
    rows = near_duplicates(spark, make_docs(texts, ids)).collect()
    prints = [brute_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(zip(ids, prints))
    assert {r.doc_id: r.component_id for r in rows} == brute_components(ids, prints)


def test_links_connect_all_near_fingerprints(spark):
    """Chains and dense balls of fingerprints, against a comparison of all pairs."""
    rng = random.Random(4)
    prints = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(12):
            prints.add(p)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5])):
                p ^= 1 << bit
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, node long")
    for distance in (3, 4):
        want = brute_components(range(len(prints)), prints, distance)
        for per_task in (1 << 20, 1 << 12):
            links = [tuple(r) for r in linked_fingerprints(frame, len(prints), distance, per_task).collect()]
            label = {i: i for i in range(len(prints))}
            for _ in prints:
                for a, b in links:
                    label[a] = label[b] = min(label[a], label[b])
            assert label == want


def test_crowded_fingerprints_are_spread_over_bounded_groups(spark):
    """Many different fingerprints a few bits around one value, which all share its prefix."""
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(2, 5))) for _ in range(150)})
    frame = spark.createDataFrame(list(zip(prints, range(len(prints)))), "fingerprint long, node long")
    groups = {}
    for row in _deal(frame, 9, 2, 1 << 12).collect():
        spent = (row.fingerprint >> (64 - row.bits) ^ row.prefix).bit_count()
        made = sum(comb(64 - row.bits, n) for n in range(3 - spent))
        groups[row.bits, row.prefix] = groups.get((row.bits, row.prefix), 0) + made
    assert max(groups.values()) <= 1 << 12
    assert sum(groups.values()) == len(prints) * 2081
    label = {i: i for i in range(len(prints))}
    links = [tuple(r) for r in linked_fingerprints(frame, len(prints), 4, 1 << 10).collect()]
    for _ in range(20):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == brute_components(range(len(prints)), prints)


def test_repeated_ids_missing_ids_and_empty_tables(spark, make_docs):
    rows = near_duplicates(spark, make_docs(["a b c d e", "a b c d e", "x y z", "a b c d e"], [3, 3, None, None])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(spark, make_docs([])).count() == 0


def test_bits_need_more_than_half():
    assert text_fingerprint("a b c d e") == brute_fingerprint("a b c d e") - (brute_fingerprint("a b c d e") >> 63 << 64)
