"""Packing tokenized documents into training sequences with little padding.

Documents are cut into pieces of at most one sequence. Which lengths share a
sequence is decided on the histogram of piece lengths, shortest pack first:
lengths are placed from the longest down, each into the packs that hold least.
The histogram has at most one row per length, so this step costs the same for
any number of documents. The pieces then look up their place by their rank
among pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosscheck.workspace import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Rows ranked together in one task.
RANKED_ROWS = 50_000


def byte_characters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {b: b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    return shown | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


class WordIds(dict):
    """Token ids of a word as little-endian unsigned 32-bit numbers, remembered per word.

    The tokenizer never joins characters across white space, so a text's ids
    are its words' ids in order. Plain words go straight to the vocabulary's
    merges; everything else takes the tokenizer's whole path.
    """

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.limit, self.characters = Tokenizer.from_file(path), limit, byte_characters()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if word.isalpha() and "Σ" not in word and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
                ids = self.pack([t.id for t in self.merge(shown)])
        elif len(word) > 1 and word[-1] in ".,;:!?" and unicodedata.normalize("NFC", word[:-1]).lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, start, length, ids and doc_tokens.

    Every document ends with id 1, so an empty or NULL text is one piece of one
    token. ``ids`` holds little-endian unsigned 32-bit numbers. Repeated rows
    give repeated pieces; columns other than doc_id and text are ignored.
    """
    path = tokenizer or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = WordIds(path), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.of(text or "") + words.pack([END_OF_DOCUMENT])
                rows += [(doc, a // 4, len(part := ids[a : a + width]) // 4, part, len(ids) // 4) for a in range(0, len(ids), width)]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "length", "ids", "doc_tokens"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length int, ids binary, doc_tokens long"
    )


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Shortest-pack-first over a histogram of lengths.

    Returns rows (length, first rank, first sequence, offset), sorted: the
    pieces of that length from that rank on lie at that offset in consecutive
    sequences. Sequences filled alike stay together as one range, so the table
    depends on the lengths that occur, not on how many pieces there are.
    """
    packs: list[tuple[int, int, int]] = []  # (tokens held, first sequence, number of sequences), shortest on top
    placed, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                fresh = -(-left // (capacity // length))
                heapq.heappush(packs, (0, opened, fresh))
                opened += fresh
            held, first, count = heapq.heappop(packs)
            taken = min(left, count)
            placed.append((length, rank, first, held))
            if taken < count:
                heapq.heappush(packs, (held, first + taken, count - taken))
            if held + length < capacity:
                heapq.heappush(packs, (held + length, first, taken))
            rank, left = rank + taken, left - taken
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


def rank_by_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Number the pieces of each length from 0, in parts small enough for one task.

    A length may hold most pieces (whole sequences of long documents do), so
    pieces are numbered within hashed parts, shifted by the parts before.
    """
    parts = max(1, n_pieces // RANKED_ROWS)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = split.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "doc_tokens")
    numbered = split.withColumn("n", F.row_number().over(within))
    return numbered.join(shifts, ["length", "part"]).withColumn("rank", F.col("n") - 1 + F.col("shift")).drop("part", "n", "shift")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every piece, replacing columns of those names.

    ``pieces`` must be a written table (it is read twice) with doc_id, start,
    length and doc_tokens. Sequences are filled from offset 0 without gaps.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = pack_lengths(histogram, capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = places[np.searchsorted(keys, length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64), "right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + rank.to_numpy() - at[:, 1], "offset": at[:, 3]})

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "rank")]
    ranked = rank_by_length(pieces.select(kept), sum(histogram.values()))
    return ranked.select(*kept, place("length", "rank").alias("place")).select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its ids and its place."""
    return pack(materialize(cut_documents(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of a folder; the ids are reported by their checksum."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return pack_documents(docs).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
