"""Fingerprints bit by bit, the trie walk and components against comparing all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from airpanel.llm.components import component_labels
from airpanel.llm.simhash import fingerprint, near_duplicates, near_fingerprints, trie_links


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_definition():
    for text in ["", " \n", "One", "one TWO", "É a b c d", "a b c " * 50, "the quick brown fox jumps over the lazy dog"]:
        assert fingerprint(text.encode()) == fingerprint(text.encode(), block=2) == plain_fingerprint(text)


def near(rng, base, bits):
    for b in rng.sample(range(64), bits):
        base ^= 1 << b
    return base


def test_trie_finds_every_near_pair():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    values = sorted({near(rng, v, k) for v in values for k in (0, 1, 2, 3, 4)} | {(1 << 64) - 1, 0, 1 << 63})
    array = np.array(values, np.uint64)
    pairs = {(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3}
    found = {(int(j), int(i)) for a, b in trie_links(array, 0, 3, False, frontier=50) for i, j in zip(a, b)}
    turned = np.array([v >> 32 | (v & 0xFFFFFFFF) << 32 for v in values], np.uint64)
    order = np.argsort(turned)
    for a, b in trie_links(turned[order], 0, 3, False):
        found |= {(max(i, j), min(i, j)) for i, j in zip(order[a].tolist(), order[b].tolist())}
    assert found == pairs


def test_split_trie_joins_the_same_components(spark):
    rng = random.Random(2)
    prints = {}
    for i in range(0, 400, 4):
        base = prints[i] = rng.getrandbits(64)
        for k in (1, 2, 3):
            base = prints[i + k] = near(rng, base, k)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    links = near_fingerprints(spark.createDataFrame(signed, "id long, fingerprint long"), node_size=10)
    found = {r.node: r.component for r in component_labels(links).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 150), (150, 149)]
    found = {r.node: r.component for r in component_labels(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 151), 200]}


def test_near_duplicates_of_texts(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = {1: " ".join(words), 2: " ".join(words).upper(), 3: " ".join([*words[:-1], "other"]), 4: None, 5: "", 6: " \t", 7: "alone", 8: "x " * 20000}
    df = spark.createDataFrame([(t, i, 0) for i, t in texts.items()], "text string, doc_id long, component_id int")
    rows = near_duplicates(df).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)
    assert near_duplicates(df.where(F.lit(False))).count() == 0
