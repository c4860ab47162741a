from collections import defaultdict

from sitelens.llm import sentence_dedup as sd

SCHEMA = "doc_id long, text string, block string, n_removed int"
PASSAGE = ("The first of these sentences has several words. Then comes one more of them! "
           "Is the third of them a question? The last one ends the passage here.\n")
ROWS = [
    (3, f"Own start of three. {PASSAGE}Own end of three."), (1, f"Own start of one. {PASSAGE.upper()}"),
    (7, PASSAGE + "Between both copies. " + PASSAGE), (8, None), (9, ""), (10, "Short. Short. Short. Short."),
    (11, "Short. Short. Short. Short."), (None, PASSAGE), (12, "no end " * 30000), (12, "no end " * 30000),
]


def plain(rows):
    """The rule, run by run."""
    first = defaultdict(list)
    texts = [(float("inf") if i is None else i, sd.SENTENCES.findall(t or "")) for i, t in rows]

    def runs(sentences):
        words = [s.lower().split() for s in sentences]
        least = min(sd.SPAN, sum(map(bool, words)))

        def enough(a, b):
            return sum(map(len, words[a:b])) >= sd.MIN_WORDS and sum(map(bool, words[a:b])) >= least

        if least < sd.SPAN:
            return [(0, len(words), repr(words))] if enough(0, len(words)) else []
        return [(a, b, repr(words[a:b])) for a in range(len(words)) for b in range(a + 1, len(words) + 1)
                if enough(a, b) and not (enough(a + 1, b) and enough(a, b - 1))]

    for doc_id, sentences in texts:
        for at, _, run in runs(sentences):
            first[run].append((doc_id, at))
    out = []
    for (doc_id, text), (own, sentences) in zip(rows, texts):
        gone = {k for at, end, run in runs(sentences) if min(first[run]) != (own, at) for k in range(at, end)}
        kept = None if text is None else "".join(s for k, s in enumerate(sentences) if k not in gone)
        out.append((doc_id, kept, len(sentences), len(gone)))
    return sorted(out, key=repr)


def test_matches_the_rule_run_by_run(spark):
    got = sd.remove_repeated_spans(spark.createDataFrame([(*r, "x", 1) for r in ROWS], SCHEMA))
    found = [tuple(r) for r in got.select("doc_id", "text", "n_sentences", "n_removed").collect()]
    assert sorted(found, key=repr) == plain(ROWS)
    assert "first of these" in next(r[1] for r in found if r[0] == 1).lower()


def test_short_sentences_and_pairs_of_sentences_are_compared(spark):
    short = "Yes it is.\nNo.\nWe go home now!\nWhy?\n" * 2 + "All is well here.\nThe end.\n"
    pair = "This first sentence of the pair holds quite a few words. So does the second sentence that comes after it. "
    uneven = "This sentence of nine words starts the last passage. Here are some more words to follow it. Done. "
    rows = [(1, short), (2, short), (3, f"Three begins. {pair}Three ends."), (4, f"Four starts. {pair}Four stops."),
            (5, f"Five begins. {uneven}Five ends."), (6, f"Six starts. {uneven}Six stops.")]
    got = sd.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [tuple(r) for r in got.collect()]
    assert sorted(found, key=repr) == plain(rows)
    kept = {r[0]: r[1] for r in found}
    assert (kept[2], kept[4], kept[6]) == ("", "Four starts. Four stops.", "Six starts. Six stops.")
    assert (kept[3], kept[5]) == (rows[2][1], rows[4][1])


def test_copies_without_spaces_are_removed(spark):
    passage = "这是第一个完整的句子它有很多字。然后是第二个句子也有不少的字！"
    rows = [(1, "开头不同。" + passage), (2, passage), (3, "另外的开头。" + passage + "结尾也不同。"),
            (4, "没有标点的长文本" * 40), (5, "没有标点的长文本" * 40), (6, "k" * 3000), (7, "k" * 3000), (8, "短句。短。")]
    got = sd.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == dict(rows) | {
        2: "", 3: "另外的开头。结尾也不同。", 5: "", 7: ""}


def test_empty_table(spark):
    assert sd.remove_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []
