"""Byte-level BPE encoding and decoding of whole texts.

The encoder takes the longest vocabulary entry at each place and goes back
only where merging would not have left two neighbours side by side.  Whether
it would have is remembered per pair, so long unbroken runs of text take time
in proportion to their length.  The result equals merging by rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import Memo, in_parts, read_documents

# The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank a line."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """The two parts that merging by rank joins last to make ``token``."""
    limit, parts = ranks[token], [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, limit), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class Vocabulary:
    """Ranks, with the last merge and the longest shorter prefix of each token."""

    def __init__(self, ranks: dict[bytes, int], halves: dict[int, tuple[int, int]] | None = None,
                 prefix: dict[int, int | None] | None = None):
        self.ranks, self.halves, self.prefix = ranks, halves or {}, prefix or {}
        if halves:
            return
        for token, rank in ranks.items():
            parts = (rank, rank) if len(token) == 1 else _last_merge(token, ranks)
            if parts:  # a token that no merge makes only stands for a whole piece
                self.halves[rank] = parts
        for token, rank in ranks.items():
            if rank in self.halves:
                shorter = (ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
                self.prefix[rank] = next((r for r in shorter if r in self.halves), None)


class Encoder:
    """Encodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        ids = range(max(tokens) + 1)
        self.length = [len(tokens.get(i, b"")) for i in ids]
        self.prefix = [vocabulary.prefix.get(i) for i in ids]
        self.merged = {parts: rank for rank, parts in vocabulary.halves.items()
                       if self.length[rank] > 1}
        self.automaton = ahocorasick.Automaton()
        for rank in vocabulary.halves:
            self.automaton.add_word(tokens[rank].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.stays = Memo(self.boundary_stays)
        self.pieces = Memo(self.encode_piece)

    def boundary_stays(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves a boundary between these two tokens."""
        # Undo merges from the last to the first.  The tokens at the boundary
        # would have merged if their own merge comes before the one undone;
        # of equal merges the leftmost comes first.
        left, right = pair
        halves, undone = self.vocabulary.halves, float("inf")
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            can_left, can_right = self.length[left] > 1, self.length[right] > 1
            if can_left and (left > right or not can_right):
                undone, left = left, halves[left][1]
            elif can_right:
                undone, right = right + 0.5, halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return (whole,)
        prefix, length, stays, size = self.prefix, self.length, self.stays, len(data)
        longest = [0] * size
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end - length[token] + 1] = token
        dead = bytearray(size + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token is not None and (dead[at + length[token]] or (
                    tokens and not stays[tokens[-1], token])):
                token = prefix[token]
            if token is None:
                dead[at] = 1
                token = tokens.pop()
                at -= length[token]
                token = prefix[token]
            else:
                tokens.append(token)
                at += length[token]
                token = longest[at] if at < size else None
        return tuple(tokens)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))


def _encoding(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> Callable:
    """A function that adds token_ids to Arrow batches, for use in tasks."""
    # Plain tables are sent: workers may have no copy of this module.
    shared = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary(ranks)))

    def run(batches):
        tables = shared.value
        encoder = tables.pop("encoder", None) or Encoder(Vocabulary(**tables), pattern)
        tables["encoder"] = encoder  # a worker keeps it for its next tasks
        for batch in batches:
            ids, ends = array("i"), [0]  # 4 bytes an id, however long the texts are
            for text in batch["text"]:
                ids.extend(encoder.encode(text.as_py() or ""))
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])

    return run


def _decoding(docs: DataFrame, ranks: dict[bytes, int]) -> Callable:
    """A function that adds decoded to Arrow batches, for use in tasks."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches):
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            ids = batch["token_ids"]
            parts = tokens.take(ids.flatten())
            if parts.null_count:
                raise ValueError("token_ids has an id outside the vocabulary")
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return run


IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
DECODED = T.StructField("decoded", T.BinaryType())


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    A null or empty text has no ids.  Columns named token_ids are replaced;
    all others, repeated rows and null ids included, stay as they are.
    """
    docs = docs.drop("token_ids")
    encode = _encoding(docs, ranks, pattern)
    return docs.mapInArrow(lambda batches: encode(in_parts(batches)), T.StructType([*docs.schema.fields, IDS]))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token_ids stand for.

    Null or empty ids give no bytes.  An id outside the vocabulary is an error.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoding(encoded, ranks), T.StructType([*encoded.schema.fields, DECODED]))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with both columns: ``decode_texts`` after ``encode_texts``, in one pass."""
    docs = docs.drop("token_ids", "decoded")
    encode, decode = _encoding(docs, ranks, pattern), _decoding(docs, ranks)
    return docs.mapInArrow(lambda batches: decode(encode(in_parts(batches))),
                           T.StructType([*docs.schema.fields, IDS, DECODED]))


def load_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual rank file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)) as lines:
        return read_ranks(lines.readlines())


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and hashes of its ids and of the bytes
    that they decode to."""
    ranks = load_ranks()
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
