import itertools
import random

import numpy as np
import pytest
import xxhash

from shelfscope.llm import simhash
from shelfscope.llm.components import connected_components


def reachable(nodes, links):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text, width=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "two Words", "a b c", "A b c ÄÖ d e\tf\x0bg",
                                  "the same the same the same the same", "w " * 5000])
def test_fingerprint_equals_plain_version(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_of_chains_stars_and_cliques(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += list(itertools.combinations(range(300, 312), 2)) + [(5, 5), (312, 300), (300, 312)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "x long, y long"), "x", "y")
    assert {r.node: r.component for r in found.collect()} == reachable(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


@pytest.mark.parametrize("crowded, distance", [(False, 2), (True, 2), (False, 3), (False, 0)])
def test_links_equal_brute_force(spark, crowded, distance):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 3 if crowded else 60)
    prints = set()
    for _ in range(400):
        bits = int(rng.choice(centres))
        for b in rng.integers(0, 64, rng.integers(0, 5)):
            bits ^= 1 << int(b)
        prints.add(bits - 2**64 if bits >> 63 else bits)
    prints = sorted(prints)
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, bits long")
    pairs = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2)
             if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= distance]
    expected = reachable(range(len(prints)), pairs)
    plans = [simhash.choose_parts(frame, distance)]
    if distance == 2:
        plans += [[simhash.Part(tuple(range(64)), 2)],
                  [simhash.Part(tuple(range(30)), 1), simhash.Part(tuple(range(30, 64)), 0)]]
    for plan in plans:
        assert sum(p.threshold + 1 for p in plan) == distance + 1
        links = [tuple(r) for r in simhash.near_links(frame, plan, distance).collect()]
        assert all(((prints[a] ^ prints[b]) % 2**64).bit_count() <= distance for a, b in links)
        assert reachable(range(len(prints)), links) == expected


def test_groups_of_odd_documents(spark):
    long = "lorem ipsum dolor sit amet " * 20000
    rows = [(4, "a b c d", "x"), (2, "A  b C d", None), (9, None, "x"), (8, "", "y"), (None, "a b c d", "z"),
            (5, long, "x"), (3, long, "x"), (4, "a b c d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (3, 3), (4, 2), (4, 2), (5, 3), (8, 8), (9, 8)]
    kept = simhash.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 8, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
