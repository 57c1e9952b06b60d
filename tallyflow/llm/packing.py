"""Packing of tokenised documents into training sequences of a fixed length, by best fit."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.operators.sequence import number_within_key
from tallyflow.sources.tables import table_path

CAPACITY = 4096
END = 1
#: Pieces that one slice holds at most.
SLICE = 50_000
#: Sequence numbers: more than there are turns, and the bits that the sequences of one part may take.
TURNS, PART_BITS = 32, 43


class WordEncoder:
    """Token ids as little-endian unsigned 32-bit bytes, remembering the words it has seen.

    Only for tokenizers that drop white space and join nothing across it: a text's ids are then
    those of its words in a row, so each different word is encoded once. Others encode whole texts.
    """

    #: Words kept in memory, about 150 MB; the store starts anew when it is full.
    KEPT = 1_000_000
    #: The split that such a tokenizer makes of small letters, digits and signs: fewer different
    #: pieces than words. The first pattern is for ASCII text, where it finds the same faster.
    ASCII_PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
    PIECE = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
    #: Unlike ``str.split``, this keeps the control characters U+001C to U+001F, which have ids.
    WORD = regex.compile(r"\P{White_Space}+")
    #: Characters of texts whose pieces are encoded together.
    TOGETHER = 1 << 21

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        suffix = json.loads(model)["model"].get("end_of_word_suffix")
        ends = [i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]
        #: Whether a token closes a word, by id; empty for tokenizers without such tokens.
        self.closes = np.zeros(max(ends, default=-1) + 1, dtype=bool)
        self.closes[ends] = True
        self.known: dict[str, bytes] = {}
        probe = "It's one-two, a 37th ab"
        self.by_word = self._ids([probe])[0] == b"".join(self._ids(probe.split()))
        pieces = self.PIECE.findall(probe.lower())
        self.by_piece = self.by_word and self._ids([probe])[0] == b"".join(self._ids(pieces))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(ids) for ids in found)]
        return [data[start:stop] for start, stop in pairwise(ends)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """``_ids`` of words of letters only, encoded as one text and cut where tokens close a word."""
        together = self._ids([" ".join(words)])[0]
        ids = np.frombuffer(together, "<u4")
        closes = np.flatnonzero(self.closes[np.minimum(ids, len(self.closes) - 1)]) if len(self.closes) else []
        if len(closes) != len(words):
            return self._ids(words)
        return [together[start:stop] for start, stop in pairwise([0, *(4 * closes + 4).tolist()])]

    def _parts(self, text: str) -> list[str]:
        """Pieces whose ids in a row are the text's; words where marks or letters need care."""
        if not self.by_piece or "<|" in text:
            return self.WORD.findall(text)
        if text.isascii():
            return self.ASCII_PIECE.findall(text.lower())
        # A capital sigma's small form depends on its place, composing may change letters, and
        # libraries disagree on what kind of character a recent one is.
        if ("\u03a3" in text or not unicodedata.is_normalized("NFC", text)
                or not all(map(_long_known, set(text)))):
            return self.WORD.findall(text)
        return self.PIECE.findall(text.lower())

    def _learn(self, pieces: set[str]) -> None:
        """Encode ``pieces`` and remember their ids."""
        words = [piece for piece in pieces if piece.isalpha()]
        other = list(pieces.difference(words))
        for start in range(0, len(words), 1000):
            some = words[start:start + 1000]
            self.known.update(zip(some, self._word_ids(some)))
        self.known.update(zip(other, self._ids(other)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._ids(texts)
            return
        ends = accumulate(map(len, texts))
        for _, some in groupby(zip(ends, texts), key=lambda pair: pair[0] // self.TOGETHER):
            parts = [self._parts(text) for _, text in some]
            if len(self.known) > self.KEPT:
                self.known.clear()
            self._learn(set(chain.from_iterable(parts)).difference(self.known))
            for one in parts:
                yield b"".join(map(self.known.__getitem__, one))


@lru_cache(maxsize=None)
def _long_known(character: str) -> bool:
    """Whether the character has been in Unicode since version 3.2, so its kind is settled."""
    return unicodedata.ucd_3_2_0.category(character) != "Cn"


@lru_cache(maxsize=2)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     end: int = END) -> DataFrame:
    """``part, doc_id, piece, start, length, tokens``: each document's ids and ``end``, cut at ``capacity``.

    ``start`` is the number of ids before the piece, and ``tokens`` holds its ids as little-endian
    unsigned 32-bit integers. Null text counts as empty, so every document has at least the one id
    ``end``; repeated rows are repeated, and an empty table gives no pieces. ``part`` is that of
    ``docs(doc_id, text, part)``. The tokenizer's file is read here and travels with the job, so
    executors need no copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    step = 4 * capacity

    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = np.array([end], dtype="<u4").tobytes()
        for batch in chain.from_iterable(map(_slices, batches)):
            rows = []
            for part, doc_id, ids in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(),
                                         _encoder(model).encode(batch["text"].to_pylist())):
                ids += closing
                rows += [(part, doc_id, i // step, i // 4, len(ids[i:i + step]) // 4, ids[i:i + step])
                         for i in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select("part", F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "part int, doc_id bigint, piece int, start bigint, length bigint, tokens binary")


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batch in parts, so that few texts and their ids are in memory at once."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _sweep(capacity: int, part: int, slice_: int, slices: int, turn: int,
           pieces: pd.DataFrame, gaps: pd.DataFrame) -> pd.DataFrame:
    """Best fit of one slice: its pieces in order of rank, each into the smallest gap that holds it.

    Returns the places, then the gaps that are left (``row_id`` -1, ``offset`` the tokens before the gap).
    These are dealt to the slices in order of room, so that each slice gets gaps of all sizes.
    """
    rooms = sorted(zip((capacity - gaps["offset"]).tolist(), gaps["sequence_id"].tolist()))
    placed, opened = [], 0
    pieces = pieces.sort_values("rank")
    for row_id, length in zip(pieces["row_id"].tolist(), pieces["length"].tolist()):
        at = bisect_left(rooms, (length,))
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:  # numbers that no other slice or turn gives out
            room, sequence = capacity, (part << PART_BITS) + (opened * slices + slice_) * TURNS + turn
            opened += 1
        placed.append((row_id, sequence, capacity - room, slice_))
        if room > length:
            insort(rooms, (room - length, sequence))
    left = [(-1, sequence, capacity - room, (slice_ + i) % slices) for i, (room, sequence) in enumerate(rooms)]
    return pd.DataFrame(placed + left, columns=["row_id", "sequence_id", "offset", "slice"]).assign(
        part=part, slices=slices)


def pack(pieces: DataFrame, capacity: int = CAPACITY, part: str | None = None,
         slice_rows: int = SLICE) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` plus ``sequence_id`` and ``offset``.

    Lengths lie in 1..``capacity``. With ``part``, an integer column, the pieces of each part get
    sequences of their own, numbered in the order of the parts; otherwise all are packed together.

    Pieces are sorted by length, the longest first, and placed in turns: those of more than a quarter of
    the capacity, then those of more than a sixteenth, and so on. In each turn the pieces and the gaps
    that earlier turns left are dealt by rank to slices, a task for each, which place their pieces by best
    fit and open sequences where no gap is large enough. No two slices hold the same gap. With one
    slice (up to ``slice_rows`` pieces) this is best fit, longest first, over all pieces. Only lengths and
    ids are sorted; the pieces themselves move once. An empty table gives no rows.
    """
    of = F.col(part).cast("long") if part else F.lit(0).cast("long")
    pieces = pieces.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    slim = pieces.select("row_id", "doc_id", "piece", F.col("length").cast("long"), of.alias("part"))
    ranked = number_within_key(slim, "part", [F.col("length").desc(), "doc_id", "piece", "row_id"], "rank")
    slices = slim.groupBy(F.col("part").alias("of")).agg(
        F.ceil(F.count(F.lit(1)) / slice_rows).cast("long").alias("slices"))
    # Half the binary digits of a length: equal for lengths up to four times as large.
    turn = F.floor((F.length(F.bin(F.col("length") - 1)) + 1) / 2).cast("int")
    dealt = (ranked.join(slices, F.col("part") == F.col("of"))
             .select("part", "row_id", "length", "rank", "slices", (F.col("rank") % F.col("slices")).alias("slice"),
                     turn.alias("turn")).checkpoint())

    def sweep(number: int) -> Callable[..., pd.DataFrame]:
        def place(key: tuple[int, int], some: pd.DataFrame, gaps: pd.DataFrame) -> pd.DataFrame:
            many = int((some if len(some) else gaps)["slices"].iloc[0])
            return _sweep(capacity, int(key[0]), int(key[1]), many, number, some, gaps)
        return place

    schema = "row_id bigint, sequence_id bigint, offset bigint, slice bigint, part bigint, slices bigint"
    spark = pieces.sparkSession
    gaps = places = spark.createDataFrame([], schema)
    for number in sorted((row["turn"] for row in dealt.select("turn").distinct().collect()), reverse=True):
        found = (dealt.where(F.col("turn") == number).groupBy("part", "slice")
                 .cogroup(gaps.groupBy("part", "slice")).applyInPandas(sweep(number), schema).checkpoint())
        places, gaps = places.unionByName(found.where("row_id >= 0")), found.where("row_id < 0")
    places = places.select(F.col("row_id").alias("of_row"), "sequence_id", "offset")
    return pieces.join(places, F.col("row_id") == F.col("of_row")).drop("row_id", "of_row")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Documents as training sequences: the pieces with their ids and places (see ``pack``).

    Where ``docs`` was read from the numbered files of a table, each file is packed on its own. So
    sequences read by ``sequence_id`` follow the order in which the table was written.
    """
    try:
        number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("int")
        docs = docs.select("doc_id", "text", F.coalesce(number, F.lit(0)).alias("part"))
        docs.schema
    except AnalysisException:  # rows that don't come from files
        docs = docs.select("doc_id", "text", F.lit(0).alias("part"))
    pieces = tokenized_pieces(docs, tokenizer_path or default_tokenizer())
    return pack(pieces, part="part").drop("part")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = tokenized_pieces(docs.select("doc_id", "text", F.lit(0).alias("part")), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens", "part"))
