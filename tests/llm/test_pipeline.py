"""Every stage of the pipeline on few rows, odd ones and clashing columns among them."""

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, n_chars long, toxic string, n_lines string, n_dropped string, "
          "benchmark_items string, fingerprint string, component_id string, rest string")
OWN = ("a", "b", "c", "d", "e", "f", "g")
ITEM = "which river passes the old stone bridge before it turns north towards the sea"
TEXTS = {
    1: "the first line is long enough\na line of its own here",
    2: "The first line is long enough \nsomething else entirely now",
    3: "one two three four five six seven eight nine ten eleven twelve",
    4: "one two three four five six seven eight nine ten eleven twelve",
    5: f"a forum post asks: {ITEM}? nobody knew",
    6: "", 7: None, 8: "漢字" * 300,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 10 == 0)) for i in range(100, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), *OWN) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, "a text without an id", 20, *OWN)], SCHEMA)


def _kept(stage, spark, docs, folder):
    got = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all(tuple(r)[3:] == OWN for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_toxicity_drops_what_resembles_toxic_examples(spark, docs, folder):
    # invented examples: a made-up word stands for abuse
    examples = [(i, f"grumbly zork zork {i}" if i % 10 == 0 else f"a calm and plain text {i}", 20, *OWN)
                for i in range(100, 200)]
    both = docs.unionByName(spark.createDataFrame([*examples, (99, "zork you grumbly zork", 9, *OWN)], SCHEMA))
    kept = _kept("toxicity", spark, both, folder)
    assert 99 not in kept and 100 not in kept and {*TEXTS, None, 101} <= set(kept)


def test_line_dedup_keeps_the_first_copy(spark, docs, folder):
    kept = _kept("line dedup", spark, docs, folder)
    assert kept[1] == TEXTS[1] and kept[2] == "something else entirely now" and kept[4] == ""
    assert len(kept) == 9


def test_one_of_each_group_of_near_duplicates_stays(spark, docs, folder):
    assert set(_kept("near duplicates", spark, docs, folder)) == {1, 2, 3, 5, 6, 8, None}


def test_documents_with_benchmark_items_go(spark, docs, folder):
    assert set(_kept("benchmark decontamination", spark, docs, folder)) == {*TEXTS, None} - {5}


def test_tokens_decode_to_the_text(spark, docs, folder):
    got = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(got) == 9 and all(r.round_trip for r in got)


def test_empty_table_passes_all_stages(spark, docs, folder):
    rows = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, folder).count() == 0
