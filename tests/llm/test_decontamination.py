import random

from sitelens.llm import decontamination as dc

SCHEMA = "doc_id long, text string, benchmark_items string, item_id int"


def plain_edits(item, text):
    """Fewest edits between item and any part of text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_finds_changed_items_as_full_alignment_does(spark):
    draw = random.Random(6)

    def text(n):
        return "".join(draw.choice("abcdefgh ") for _ in range(n))

    items = [(i, text(draw.randint(30, 120))) for i in range(12)] + [(99, None), (98, "short word")]
    rows = [(0, None), (1, ""), (1, ""), (None, items[0][1].upper())]
    for i in range(2, 50):
        part = list(draw.choice(items[:12])[1])
        for _ in range(draw.randint(0, 14)):
            at = draw.randrange(len(part))
            part[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "yz"])
        rows.append((i, text(draw.randint(0, 90)) + "".join(part) + text(draw.randint(0, 90))))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for block in (10**6, 150):
        found = dc.with_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"), block)
        got = sorted((r.doc_id or -1, r.text or "", sorted(map(tuple, r.benchmark_items))) for r in found.collect())
        want = []
        for doc_id, t in rows:
            matches = []
            for item_id, item in items[:12]:
                item = dc.normalized(item)
                edits = plain_edits(item, dc.normalized(t))
                if edits <= min(int(len(item) * dc.MAX_EDITS), (len(item) - dc.Q) // dc.Q):
                    matches.append((item_id, edits))
            want.append((doc_id or -1, t or "", sorted(matches)))
        assert got == sorted(want)
        assert 5 < sum(1 for w in want if w[2]) < len(want)


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "What is  Pi?"), (2, "pi"), (3, "圆周率"), (4, " "), (5, "PI"), (6, "pi" * 30)]
    texts = ["Ask: what is pi? Yes", "a pipe, a (pi)", "pipes and api", "问圆周率是多少", None, "", "pi" * 31]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for block in (10**6, 10):
        found = dc.with_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"), block)
        got = {r.doc_id: sorted(map(tuple, r.benchmark_items)) for r in found.collect()}
        assert got == {0: [(1, 0), (2, 0), (5, 0)], 1: [(2, 0), (5, 0)], 2: [], 3: [(3, 0)], 4: [], 5: [], 6: [(6, 0)]}


def test_repeated_bytes_are_counted_in_pieces(monkeypatch):
    index = dc.ItemIndex([(1, b"a" * 300), (2, b"the one and only item of this kind here")])
    text = b"b" * 50 + b"a" * 5000 + b" the one and only item of that kind here " + b"a" * 250
    whole = index.candidates(text)
    assert dc.find_items(index, [text, b"a" * 299, b"a" * 200]) == [{0: 0, 1: 2}, {0: 1}, {}]
    monkeypatch.setattr(dc, "PIECE_MATCHES", 777)
    assert (index.candidates(text) == whole).all()


def test_items_over_a_mebibyte():
    item = b" ".join(b"%d" % (i * i) for i in range(120_000))
    assert len(item) > 2**20
    assert dc.find_items(dc.ItemIndex([(1, item)]), [b"x", b"x " + item]) == [{}, {0: 0}]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text", "x", 1)], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.with_benchmark_items(docs, items).first().benchmark_items == []
    assert dc.with_benchmark_items(docs.limit(0), items).collect() == []
