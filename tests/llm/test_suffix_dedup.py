import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sitelens.llm import suffix_dedup


def plain(rows, length, keep_first):
    """The rule, string by string."""
    places = defaultdict(list)
    texts = [(float("inf") if d is None else d, (t or "").encode()) for d, t in rows]
    for n, (doc_id, data) in enumerate(texts):
        for at in range(len(data) - length + 1):
            places[data[at:at + length]].append((doc_id, at, n))
    out = []
    for n, (doc_id, data) in enumerate(texts):
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            copies = places[data[at:at + length]]
            if len(copies) > 1 and not (keep_first and min(copies) == (doc_id, at, n)):
                gone[at:at + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((rows[n][0], len(data), runs, int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows():
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice("abcdefghij é") for _ in range(n))

    shared = [text(n) for n in (60, 90, 45, 300)]
    rows = [(0, None), (1, ""), (2, "x" * 500), (3, "xy" * 100), (4, "short")]
    for i in range(5, 60):
        parts = [text(draw.randint(0, 80)) if draw.random() < 0.5 else draw.choice(shared)[draw.randint(0, 20):]
                 for _ in range(draw.randint(1, 6))]
        rows.append((i, "".join(parts)))
    return [*rows, (None, shared[3] + "tail")]


def removed(spark, rows, keep_first):
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, block string")
    got = suffix_dedup.remove_repeated_strings(docs, length=40, keep_first=keep_first).collect()
    return sorted([(r.doc_id, r.n_bytes, len(r.spans), r.n_removed, r.kept_sha256) for r in got], key=repr)


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_the_rule_string_by_string(spark, keep_first):
    rows = made_up_rows()
    assert removed(spark, rows, keep_first) == plain(rows, 40, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_the_rule_when_many_anchors_are_common(spark, keep_first, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMMON_COPIES", 3)
    rows = made_up_rows()
    assert removed(spark, rows, keep_first) == plain(rows, 40, keep_first)


def test_copies_between_other_texts_do_not_share_a_suffix_array(spark, monkeypatch):
    match = suffix_dedup._match_segments

    def watched(length):
        run = match(length)

        def bounded(rows):
            assert max(Counter(rows["anchor"].to_pylist()).values()) <= 1024
            return run(rows)
        return bounded

    monkeypatch.setattr(suffix_dedup, "_match_segments", watched)
    draw = random.Random(4)
    passage, *own = ("".join(draw.choice("abcdefghij") for _ in range(60)) for _ in range(3001))
    rows = [(i, own[2 * i] + passage + own[2 * i + 1]) for i in range(1500)]
    assert removed(spark, rows, False) == plain(rows, 40, False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(docs).collect() == []


def test_longest_previous_factors():
    draw = random.Random(2)
    text = "".join(draw.choice("ab") for _ in range(300))
    order, shared = suffix_dedup.suffix_array(np.frombuffer(text.encode(), np.uint8), 300)
    assert order.tolist() == sorted(range(300), key=lambda i: text[i:])
    got = suffix_dedup.longest_previous_factors(order, shared, 1)
    for at in range(300):
        want = max((n for n in range(1, 301 - at) if text.find(text[at:at + n]) < at), default=0)
        assert got[at] == want
