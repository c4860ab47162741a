"""Steps shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import work_path
from sitelens.sources.tables import read_table

MEMO_ENTRIES = 200_000
PART_BYTES = 4_000_000
ROW_BYTES = 100  # what a row takes beside its text
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED_LETTERS = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                    "\uf900-\ufaff\U00020000-\U0003ffff")
UNSPACED = re.compile(f"[{UNSPACED_LETTERS}]{{1,2}}")  # two letters are about a word
LONG_WORD = re.compile(r"\S{65}")
WORDS = re.compile(rf"[{UNSPACED_LETTERS}]{{1,2}}|[^\s{UNSPACED_LETTERS}]{{1,64}}")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    Later steps then start from the files, also when an executor is lost.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_splitter(text: str) -> Callable[[str], list[str]]:
    """What cuts parts of ``text`` into words: at white space, and also inside
    very long words and scripts without spaces."""
    return WORDS.findall if UNSPACED.search(text) or LONG_WORD.search(text) else str.split


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def group_count(df: DataFrame, rows_each: int) -> int:
    """How many hash groups hold about ``rows_each`` rows of ``df`` each, with
    enough groups to keep every core busy."""
    return max(-(-df.count() // rows_each), 4 * df.sparkSession.sparkContext.defaultParallelism)


def text_group_count(df: DataFrame, bytes_each: int) -> int:
    """As ``group_count``, for groups of about ``bytes_each`` bytes of text."""
    size = df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    return max(-(-size // bytes_each), 4 * df.sparkSession.sparkContext.defaultParallelism)


def text_hashes(text: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes; together they stand for the text."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def in_parts(batches: Iterator[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        begin = size = 0
        for i, added in enumerate(sizes.astype(np.int64).tolist()):
            if size and size + added > most:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += added
        yield batch.slice(begin)


class Memo(dict):
    """Remembers what ``compute`` gives for a key, up to MEMO_ENTRIES answers.

    Very long keys are computed each time, so that memory stays bounded.
    """

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) < 64:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
