import hashlib
import random

import numpy as np

from sitelens.llm import sketches

SCHEMA = "doc_id long, text string, part string, edge int"


def test_likeness_equals_that_of_the_sets():
    draw = np.random.default_rng(1)
    pairs = []
    for size in (0, 1, 5, 40, 3000):
        for other in (0, 1, 30, 2000):
            keys = draw.integers(0, 2**64, size + other + 7, np.uint64)
            pairs.append((keys[:size + 3], keys[3:size + other]))
    got = sketches.likeness([a for a, _ in pairs], [b for _, b in pairs])
    for (a, b), near in zip(pairs, got):
        union = set(a.tolist()) | set(b.tolist())
        assert abs(near - len(set(a.tolist()) & set(b.tolist())) / len(union)) < 1e-12


def test_each_text_is_compared_with_the_next(spark):
    draw = random.Random(2)
    rows = [(i * 7, " ".join(f"w{draw.randrange(900)}é" for _ in range(draw.randint(0, 300)))) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, rows[5][1])]
    mixed = draw.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, "x", 1) for r in mixed], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in sketches.fingerprint_versions(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text)
        sets = [set(sketches.digests(t).tolist()) for t in (text, edited)]
        near = len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1
        assert abs(got[doc_id].near_edited - near) < 1e-9
    assert got[35].fingerprint == got[1002].fingerprint != got[42].fingerprint


def test_texts_without_spaces_are_compared_piece_by_piece():
    draw = random.Random(4)
    letters = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(draw.randint(5, 60))) for _ in range(80)]
    for text in ("。".join(letters), "".join(letters), "".join(draw.choice("abcdef") for _ in range(3000))):
        edited, other = text[:len(text) * 3 // 4] + text[:len(text) // 4][::-1], text[::-1]
        own, *versions = map(sketches.digests, (text, edited, other))
        near_edited, near_other = sketches.likeness([own, own], versions)
        assert near_edited > 0.5 and near_other < 0.1
    inserted = sketches.digests("新的" + "。".join(letters)[1:])
    assert sketches.likeness([sketches.digests("。".join(letters))], [inserted])[0] > 0.9


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "x", 1), (None, None, None, None)], SCHEMA)
    assert sketches.fingerprint_versions(docs).count() == 3
    assert sketches.fingerprint_versions(docs.limit(0)).collect() == []
