"""Find stretches of text that repeat the same words over and over, and cut them to one round.

A run is a stretch whose words recur after a fixed number of words, its period,
and that no neighbouring word continues.  The suffixes of a text in sorted
order, with the length of the prefix that neighbours share, part at each such
length into two halves.  Where a suffix and the one that begins that many words
later lie in different halves, a run ends: its last two rounds are found.
Walking back from there finds its start.  Only the smaller half is looked through.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 24
LEAST_ROUNDS = 3

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _recurring_parts(words: np.ndarray, least_words: int, times: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of the text, with their places, outside of which no run can lie.

    Every word of a run occurs in it ``times`` times, so rarer words split the text.
    """
    parts = [(0, words)]
    while parts:
        start, part = parts.pop()
        if len(part) < least_words:
            continue
        _, which, counts = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < times)
        if 16 * len(rare) < len(part):  # each further look would win little
            yield start, which
            continue
        edges = [-1, *rare.tolist(), len(part)]
        parts += [(start + a + 1, part[a + 1:b]) for a, b in zip(edges, edges[1:]) if b - a > least_words]


def _suffix_order(words: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts of the sorted suffixes, and the place of each suffix in that order."""
    size, step, rank = len(words), 1, words.astype(np.int64) + 1
    while True:
        after = np.zeros(size, np.int64)
        after[:-step] = rank[step:]
        key = rank * (size + 2) + after
        order = key.argsort(kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        if step >= size or rank[order[-1]] == size:
            return order.tolist(), (rank - 1).tolist()
        step *= 2


def _shared_prefixes(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in the order."""
    size, shared, length = len(words), [0] * len(words), 0
    for i, at in enumerate(place):
        if not at:
            length = 0
            continue
        j = order[at - 1]
        end = size - max(i, j)
        while length < end and words[i + length] == words[j + length]:
            length += 1
        shared[at] = length
        length -= length > 0
    return shared


def _halves(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, middle, end) of the range of suffixes that each place of ``shared`` parts in two.

    Suffixes on both sides of the middle share exactly shared[middle] words.
    """
    waiting: list[tuple[int, int]] = []  # (first, middle), with rising shared lengths
    for at, length in enumerate([*shared[1:], -1], 1):
        first = at - 1
        while waiting and shared[waiting[-1][1]] > length:
            start, middle = waiting.pop()
            yield start, middle, at
            first = start
        waiting.append((first, at))


def _last_rounds(words: list[int], most: int) -> set[tuple[int, int]]:
    """(period, start) of the last two rounds of every run with a period up to ``most``."""
    order, place = _suffix_order(np.array(words))
    shared, found = _shared_prefixes(words, order, place), set()
    size = len(words)
    for first, middle, end in _halves(shared):
        period = shared[middle]
        if not 0 < period <= most:
            continue
        if middle - first <= end - middle:
            small, other, stop = order[first:middle], middle, end
        else:
            small, other, stop = order[middle:end], first, middle
        for i in small:
            if i + period < size and other <= place[i + period] < stop:
                found.add((period, i))
            if i >= period and other <= place[i - period] < stop:
                found.add((period, i - period))
    return found


def _first_repeated(words: np.ndarray, start: int, period: int) -> int:
    """How far back from ``start`` each word equals the one ``period`` later."""
    step = 32
    while start:
        begin = max(0, start - step)
        differs = np.flatnonzero(words[begin:start] != words[begin + period:start + period])
        if len(differs):
            return begin + int(differs[-1]) + 1
        start, step = begin, 2 * step
    return 0


def find_runs(words: list[bytes], least_words: int = LEAST_WORDS,
              least_rounds: int = LEAST_ROUNDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each run that has at least ``least_words`` words
    and ``least_rounds`` (2 or more) rounds, by start, then period."""
    if len(words) < least_words:
        return []
    ids: dict[bytes, int] = {}
    numbers = np.array([ids.setdefault(w, len(ids)) for w in words])
    runs = []
    for offset, part in _recurring_parts(numbers, least_words, least_rounds):
        by_end = defaultdict(list)  # multiples of a period end where its own run does
        for period, start in sorted(_last_rounds(part.tolist(), len(part) // least_rounds)):
            end = start + 2 * period
            if any(period % p == 0 and s <= start for p, s in by_end[end]):
                continue
            start = _first_repeated(part, start, period)
            by_end[end].append((period, start))
            if end - start >= max(least_words, least_rounds * period):
                runs.append((offset + start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _first_rounds(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that lie in no run after its first round."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                  least_rounds: int = LEAST_ROUNDS) -> DataFrame:
    """``docs`` with ``runs``, those of each whole text, and ``collapsed``.

    Words are what ASCII white space parts.  collapsed has the words that lie in
    no run after its first round, joined by one space.  A null or empty text has
    no runs and an empty collapsed text.  Repeated rows and null ids stay;
    columns of these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed", T.StringType())])

    def run(batches):
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = find_runs(words, least_words, least_rounds)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(_first_rounds(words, found)))
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                schema.names)

    return docs.mapInArrow(run, schema)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most rounds, and hashes of all runs and of the
    collapsed text.  Of runs with equally many rounds, the first counts."""
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = F.aggregate("runs", F.lit(None).cast(RUN), better)
    return collapse_runs(docs.select("doc_id", "text")).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
