import hashlib
import random

import pytest

from sitelens.llm.periodic_runs import collapse_runs, find_runs, report_runs

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def every_run(words, least_words, least_rounds):
    """Compare the text with itself shifted by each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    runs = [(s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_words, least_rounds * p)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_search_by_every_period(seed):
    rng = random.Random(seed)
    for _ in range(150):
        size, kinds = rng.randrange(90), rng.choice([1, 2, 3, 5, 30])
        words = [b"%d" % rng.randrange(kinds) for _ in range(size)]
        if size > 10 and rng.random() < 0.6:
            at = rng.randrange(size)
            period = 1 + (size - at) // rng.randrange(2, 9)
            words = [words[i] if i < at else words[at + (i - at) % period] for i in range(size)]
        limits = rng.choice([(24, 3), (4, 2), (1, 2), (6, 3)])
        assert find_runs(words, *limits) == every_run(words, *limits)


def test_very_long_texts():
    assert find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    rng = random.Random(1)
    once = [b"%d" % rng.randrange(10**6) for _ in range(50_000)]
    assert find_runs([b"x", *once * 3, b"y"]) == [(1, 150_000, 50_000)]


def test_collapsed_text_keeps_the_first_round(spark):
    rows = [(1, "so \t" + "la li\n" * 20 + "end", "", 0), (1, "so \t" + "la li\n" * 20 + "end", "", 0),
            (2, None, None, None), (None, "", "", 0), (3, "la " * 23, "", 0), (4, "é é " * 24, "", 0)]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    texts = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in got.collect())
    assert texts == [(0, "", []), (1, "so la li end", [(1, 40, 2)]), (1, "so la li end", [(1, 40, 2)]), (2, "", []),
                     (3, " ".join(["la"] * 23), []), (4, "é é", [(0, 24, 1)])]
    assert collapse_runs(got.limit(0)).collect() == []


def test_report_names_the_run_with_most_rounds(spark):
    text = "a b " * 12 + "x " + "c d " * 13 + "y " + "e f g h " * 13 + "z"
    none = hashlib.sha256(b"").hexdigest()
    one, empty = sorted(report_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect())
    runs = "0,24,2\n25,26,2\n52,52,4\n"
    assert tuple(one) == (1, 3, 25, 26, 2, 13_000, hashlib.sha256(runs.encode()).hexdigest(),
                          hashlib.sha256(b"a b x c d y e f g h z").hexdigest())
    assert tuple(empty) == (2, 0, None, None, None, None, none, none)
