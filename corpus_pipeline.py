"""Clean a documents table for language-model training and tokenize it.

Every stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from sitelens.llm.common import read_documents, written
from sitelens.sources.tables import read_table


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text in one, so that an operator's own
    columns never replace them."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *rest).alias("rest"))


def together(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``kept``, made by ``apart``, with the columns of ``docs``."""
    return kept.select(*[c if c in ("doc_id", "text") else F.col(f"rest.{c}") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    chain = toxicity.train_chain(docs, read_table(spark, data_dir, "labels"))
    return together(toxicity.judge_toxicity(apart(docs), chain).filter(~F.col("toxic")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    kept = together(line_dedup.dedup_lines(apart(docs)), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.with_benchmark_items(apart(docs), read_table(spark, data_dir, "benchmark"))
    return together(found.filter(F.size("benchmark_items") == 0), docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids instead of its text, and whether they decode to it."""
    decoded = byte_bpe.encode_and_decode(docs, byte_bpe.load_ranks())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("round_trip", same).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
