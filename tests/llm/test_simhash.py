import random

import numpy as np
import xxhash
from odd_texts import ODD_TEXTS

from roomwise.llm import simhash as S


def plain(text):
    """The fingerprint by its definition."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, bits):
    """Component of each fingerprint, by comparing all pairs."""
    label = dict(zip(nodes, nodes, strict=True))
    for a in nodes:
        for b in nodes:
            if (a ^ b).bit_count() <= bits and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label


def test_fingerprints_by_definition():
    texts = [*ODD_TEXTS, "a b c", "A  b\tC d", "é É x y z"]
    assert [S.fingerprint((t or "").encode()) & (1 << 64) - 1 for t in texts] == [plain(t) for t in texts]
    assert S.fingerprint(None) == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 997}" for i in range(5000))
    monkeypatch.setattr(S, "segments", lambda data: iter([data[i : i + 700] for i in range(0, len(data), 700)]))
    cut = b" ".join(text.encode()[i : i + 700] for i in range(0, len(text), 700)).decode()
    assert S.fingerprint(text.encode()) & (1 << 64) - 1 == plain(cut)


def test_links_equal_all_pairs(spark):
    """Made-up fingerprints: strangers, chains of few changed bits, and one dense cluster."""
    rng = random.Random(3)
    nodes = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(200))}
    for start in rng.sample(sorted(nodes), 40):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5])):
                start ^= 1 << bit
            nodes.add(start)
    centre = rng.getrandbits(64)
    nodes |= {centre ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(150)}
    signed = np.array(sorted(nodes), np.uint64).view(np.int64).tolist()
    found = S.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), leaf=8, block=16).collect()
    label = {n: n for n in nodes}
    for r in found:
        a, b = r.node % (1 << 64), r.hub % (1 << 64)
        assert 0 < (a ^ b).bit_count() <= 4
        low, high = sorted((label[a], label[b]))
        label = {n: low if x == high else x for n, x in label.items()}
    assert label == smallest_reachable(sorted(nodes), 4)


def test_trees_split_and_lose_no_neighbour():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) & np.uint64(0x9249249249249249)
    tree = S.grow(keys[:1000], 20, 1, iter(range(1 << 62)))
    leaves = {leaf: (set(rows[home].tolist()), set(rows.tolist())) for leaf, rows, home in S.route(tree, keys, 1)}
    assert len(leaves) > 30 and sorted(r for home, _ in leaves.values() for r in home) == list(range(3000))
    near = np.argwhere(np.bitwise_count(keys[:, None] ^ keys[None]) <= 1)
    assert all(any(a in home and b in members or b in home and a in members for home, members in leaves.values()) for a, b in near[near[:, 0] < near[:, 1]].tolist())


def test_components_of_odd_documents(spark, odd_documents):
    found = S.components(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {0}
    assert S.components(odd_documents.limit(0)).count() == 0
