"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from climaframe.llm.simhash import close_pairs, find_near_copies, fingerprint, gray_rank


def slow_fingerprint(text, n=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \t\n", "One", "one", "two words", "a\u00a0b c\x1cd e", "A b C", "a b c"]
    for _ in range(40):
        base = [word() for _ in range(200)]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 5])):
            base = base.copy()
            base[rng.randrange(200)] = word()
            texts.append("\n".join(base))
    return texts + ["long " * 70_000]


def components(prints, max_bits):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_and_groups_equal_the_slow_version(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    prints = [slow_fingerprint(t) for t in texts]
    want = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(prints, 3)))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in find_near_copies(docs).collect()} == want
    assert find_near_copies(docs.limit(0)).count() == 0
    assert fingerprint("a b", 3) == xxhash.xxh64_intdigest(b"a b", 42)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 1500), dtype=np.uint64)
    bits = np.unique(rng.choice(centres, 1500) ^ flips[0] ^ flips[1] ^ flips[2])
    bits = bits[np.argsort(gray_rank(bits))]
    want = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    assert set(zip(*close_pairs(bits, 3))) == set(zip(*np.nonzero(np.triu(want, 1))))
    for n in (0, 1, 2, 9):
        assert len(close_pairs(bits[:n], 64)[0]) == n * (n - 1) // 2
