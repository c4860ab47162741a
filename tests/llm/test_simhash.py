import random
import re

import numpy as np
import pytest
import xxhash

from sitelens.llm import components, simhash

SCHEMA = "doc_id long, text string, fingerprint string, row int"


def plain_simhash(text, size):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    """Smallest index reachable over links within max_bits."""
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= max_bits) for v in values]
    return group


def near_rows():
    draw = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "One"), (4, "one"), (4, "one"), (None, "one two")]
    for i in range(12):
        base = [draw.choice(words) for _ in range(400)]
        for _ in range(draw.randint(1, 4)):
            rows.append((len(rows) + 10, " ".join(base)))
            base[draw.randrange(400)] = draw.choice(words)
    return rows


def test_fingerprints_and_groups_match_all_pairs(spark):
    rows = near_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    values = [plain_simhash(t, 4) for _, t in rows]
    group = plain_groups(values, 4)
    assert 12 < len(set(group)) < len(rows)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    by_component = {}
    for r in got:
        by_component.setdefault(r.component, set()).add(r.fingerprint % 2**64)
    want = {}
    for v, g in zip(values, group):
        want.setdefault(g, set()).add(v)
    assert sorted(map(sorted, by_component.values())) == sorted(map(sorted, want.values()))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    first = {g: min((r[0] is None, r[0]) for r, h in zip(rows, group) if h == g) for g in set(group)}
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == sorted(first.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_links_over_many_trie_nodes_connect_as_all_pairs(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for _ in range(2):
            for _ in range(draw.randint(1, 5)):
                v ^= 1 << draw.randrange(64)
            values.add(v)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, 16)
    found = dict(map(tuple, components.connected_components(links).collect()))
    group = plain_groups(values, max_bits)
    pairs = {(found.get(s, s), g) for s, g in zip(signed, group)}
    assert len(pairs) == len(set(group)) == len({a for a, _ in pairs})


def test_components_of_a_long_chain(spark):
    draw = random.Random(1)
    nodes = draw.sample(range(10**9), 60)
    links = [*zip(nodes, nodes[1:-3]), (nodes[-1], nodes[-2]), (nodes[5], nodes[5])]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert len({got[n] for n in nodes[:57]}) == 1
    assert got[nodes[-1]] == got[nodes[-2]] != got[nodes[0]]
