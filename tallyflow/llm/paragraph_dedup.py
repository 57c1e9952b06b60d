"""Repeated passages across documents, found by MinHash bands and confirmed on their shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.shingles import MinHash, lines_of_texts, windows_of_texts
from tallyflow.llm.similarity import bands_for, similar_groups
from tallyflow.llm.stored import stored
from tallyflow.llm.text import bind, words
from tallyflow.sources.tables import table_path

PERCENT = 80
MIN_WORDS = 25
ROWS = 5
#: Passages of PASSAGE words that stand in two places share a window of WINDOW words.
WINDOW, PASSAGE = 30, 50
#: Texts that are read together.
READ = 256


def _runs(items: Column, together: Callable[[Column, Column], Column]) -> Column:
    """``first, last`` of every run of ``items`` whose neighbours are ``together``."""
    def ends(linked: Callable[[Column, Column], Column]) -> Column:
        return F.filter(items, lambda item, i: ~F.coalesce(linked(item, i), F.lit(False)))

    return F.zip_with(ends(lambda item, i: together(F.get(items, i - 1), item)),
                      ends(lambda item, i: together(item, F.get(items, i + 1))),
                      lambda first, last: F.struct(first.alias("first"), last.alias("last")))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of ``READ`` texts, so that few are held as words at a time."""
    for batch in batches:
        for start in range(0, len(batch), READ):
            yield batch.slice(start, READ)


def paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, unit, last_line, text``: the paragraphs of at least ``min_words`` words.

    A line of that many words is a paragraph. Shorter lines in a row are one together, as in wrapped
    text; a blank line ends it. ``unit`` is the first line and ``last_line`` the last one, from 0.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, found = batch.column("text").cast(pa.binary()).to_pylist(), []
            for row, lines in enumerate(lines_of_texts(batch.column("text"))):
                runs, open_run, start = [], False, 0
                for at, (end, size) in enumerate(lines):
                    if open_run and 0 < size < min_words:
                        runs[-1][1:] = at, runs[-1][2] + size, runs[-1][3], end
                    elif size:
                        runs.append([at, at, size, start, end])
                    open_run, start = 0 < size < min_words, end + 1
                found += [(row, first, last, texts[row][start:end])
                          for first, last, size, start, end in runs if size >= min_words]
            rows, first, last, texts = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(first, pa.int32()),
                 pa.array(last, pa.int32()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "unit", "last_line", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id bigint, unit int, last_line int, text string")


def shared_windows(docs: DataFrame) -> DataFrame:
    """``window, doc_id, word``: windows of ``WINDOW`` words that stand in two places or more.

    Windows are placed by content, not by lines, so they find passages that start inside a line.
    ``window`` names the words, and ``word`` is the place of the first one, from 0.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            text, word, window = windows_of_texts(batch.column("text"), WINDOW, PASSAGE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window), batch.column("doc_id").take(pa.array(text)), pa.array(word.astype(np.int32))],
                ["window", "doc_id", "word"])

    placed = (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
              .mapInArrow(place, "window bigint, doc_id bigint, word int"))
    same = Window.partitionBy("window")
    several = F.lit(False)
    for c in ("doc_id", "word"):
        several |= F.min(c).over(same) < F.max(c).over(same)
    return stored(placed.repartition("window").withColumn("several", several).where("several")
                  .drop("several").distinct())


def shared_passages(windows: DataFrame) -> DataFrame:
    """``passage, doc_id, word, last_word``: runs of windows that always stand together.

    ``windows(window, doc_id, word)`` are those of ``shared_windows``. Two windows in a row belong to one
    passage if each of them has the other as its neighbour, at the same distance, wherever it stands. So a text
    that was copied as a whole is one passage, and all places of a passage hold the same words.
    """
    in_doc = Window.partitionBy("doc_id").orderBy("word")

    def neighbour(side: Callable[[str], Column]) -> Column:
        step = F.abs(side("word").over(in_doc) - F.col("word"))
        return F.when(step <= WINDOW, F.xxhash64(side("window").over(in_doc), step))

    beside = windows.withColumns({"before": neighbour(F.lag), "behind": neighbour(F.lead)})
    ends = beside.groupBy("window").agg(*[
        ((F.count(c) < F.count(F.lit(1))) | (F.min(c) < F.max(c))).alias(name)
        for c, name in (("before", "opens"), ("behind", "closes"))])
    opens = F.col("opens") | F.lag("closes", 1, True).over(in_doc)
    marked = windows.join(ends, "window").withColumn("opens", opens)
    return stored(marked.withColumn("run", F.sum(F.col("opens").cast("int")).over(in_doc)).groupBy("doc_id", "run")
                  .agg(F.min_by("window", "word").alias("passage"), F.min("word").alias("word"),
                       (F.max("word") + WINDOW - 1).alias("last_word"))
                  .select("passage", "doc_id", "word", "last_word"))


def _passage_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, unit, text`` of ``places(doc_id, word, last_word)``; ``unit`` is ``-1 - word``."""
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("word", "last_word")).alias("at"))
    found = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    texts = bind(words(F.col("text")), lambda every: F.transform("at", lambda place: F.struct(
        (-1 - place["word"]).alias("unit"), F.array_join(F.slice(
            every, place["word"] + 1, place["last_word"] - place["word"] + 1), " ").alias("text"))))
    return stored(found.select("doc_id", F.inline(texts)))


def _same_words(here: bytes, there: bytes) -> int:
    """How many words ``here`` and ``there`` have in common from their start on."""
    count = 0
    for one, other in zip(here.split(), there.split()):
        if one != other:
            break
        count += 1
    return count


def _reached(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``copies(doc_id, word, last_word, first_doc_id, first_word)`` made as long as their words repeat.

    Passages of ``PASSAGE`` words hold a window at most ``PASSAGE - WINDOW`` words from each end, so
    no more words are compared on either side.
    """
    most = PASSAGE - WINDOW
    kept = ["first_doc_id", "first_word", "length"]
    spans = copies.withColumn("length", F.col("last_word") - F.col("word") + 1)
    firsts = spans.select(*kept).distinct().select(
        F.col("first_doc_id").alias("doc_id"), F.col("first_word").alias("word"), *kept, F.lit(True).alias("keeps"))
    wanted = (spans.select("doc_id", "word", *kept, F.lit(False).alias("keeps")).unionByName(firsts)
              .groupBy("doc_id").agg(F.collect_set(F.struct("word", *kept, "keeps")).alias("at")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            doc, texts, at = batch.columns
            counts, places, before, after = at.value_lengths().to_numpy(), at.flatten().flatten(), [], []
            spans = zip(places[0].to_pylist(), places[3].to_pylist())
            for text, count in zip(texts.to_pylist(), counts.tolist()):
                every = text.lower().split()
                for start, length in islice(spans, count):
                    before.append(b" ".join(every[max(start - most, 0):start][::-1]))
                    after.append(b" ".join(every[start + length:start + length + most]))
            doc = doc.take(pa.array(np.repeat(np.arange(len(batch)), counts)))
            yield pa.RecordBatch.from_arrays(
                [doc, *places, pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                ["doc_id", "word", *kept, "keeps", "before", "after"])

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"),
                                                  F.col("text").cast("binary").alias("text"))
    beside = texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        read, "doc_id bigint, word int, first_doc_id bigint, first_word int, length int, keeps boolean, "
              "before binary, after binary")
    from_kept = (Window.partitionBy(*kept).orderBy(F.desc("keeps"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, word, first_doc, first_word, length, *sides = batch.columns
            left, right = (pa.array(map(_same_words, here.to_pylist(), there.to_pylist()), pa.int32())
                           for here, there in (sides[:2], sides[2:]))
            last = pc.subtract(pc.add(pc.add(word, length), right), pa.scalar(1, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [doc, pc.subtract(word, left), last, first_doc, pc.subtract(first_word, left)],
                ["doc_id", "word", "last_word", "first_doc_id", "first_word"])

    sides = ("before", "after")
    found = beside.withColumns({f"kept_{side}": F.first(side).over(from_kept) for side in sides}).where(~F.col("keeps"))
    return found.select("doc_id", "word", *kept, *[c for side in sides for c in (side, f"kept_{side}")]).mapInArrow(
        compare, "doc_id bigint, word int, last_word int, first_doc_id bigint, first_word int").distinct()


def _copied_passages(docs: DataFrame, places: DataFrame, named: DataFrame) -> DataFrame:
    """``doc_id, word, last_word, first_doc_id, first_word``: passages and the places that keep them.

    ``named(passage, doc_id, word, component)`` has the first place of each passage. Passages that lie
    equally far from their kept places and touch are one.
    """
    lead = named.groupBy("component").agg(F.min(F.struct("doc_id", "word")).alias("lead"))
    own = F.col("doc_id") == F.col("lead.doc_id")
    kept = named.join(lead, "component").select(
        "passage", F.when(own, F.struct("doc_id", "word")).otherwise(F.col("lead")).alias("first"))
    shift = F.col("word") - F.col("first.word")
    copies = (places.join(kept, "passage")
              .where((F.col("doc_id") != F.col("first.doc_id")) | (shift >= WINDOW))
              .groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), shift.alias("shift"))
              .agg(F.sort_array(F.collect_set(F.struct("word", "last_word"))).alias("at")))
    runs = bind(F.col("at"), lambda at: _runs(at, lambda a, b: b["word"] <= a["last_word"] + 1))
    copies = copies.select("doc_id", "first_doc_id", "shift", F.inline(runs)).select(
        "doc_id", "first.word", "last.last_word", "first_doc_id",
        (F.col("first.word") - F.col("shift")).alias("first_word"))
    return stored(_reached(docs, stored(copies)))


def repeated_paragraphs(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                        recall: float = 0.999) -> DataFrame:
    """The places of passages that repeat, each with the place that keeps its passage.

    Returns ``doc_id, paragraph, last_line, word, last_word, first_doc_id, first_paragraph, first_word,
    removed``. Two kinds of passages of ``docs(doc_id, text)`` are compared:

    * ``paragraphs`` of ``min_words`` words or more, from line ``paragraph`` to ``last_line``;
    * passages found by windows of ``WINDOW`` words that occur in several places, from ``word`` to
      ``last_word``. Any ``PASSAGE`` words that stand in two places hold such a window, also where
      they start and end inside lines, or stand in one document. A passage reaches as far as its
      words equal those at the kept place.

    All places count from 0, and those of the other kind are null. Two paragraphs or passages are
    linked when their 5-word shingles share ``percent`` of a hundred of the union, and links are
    followed through. Each group keeps its first paragraph (smallest ``doc_id``, then place) and the
    passages of its first document, each once, and has the others ``removed``. The number of bands
    follows from the ``recall`` wanted for pairs just at the threshold. Null texts, and rows without
    ``doc_id``, have no passages; rows that repeat a ``doc_id`` with the same text count as one.
    """
    copied = shared_passages(shared_windows(docs))
    named = copied.groupBy("passage").agg(F.min(F.struct("doc_id", "word", "last_word")).alias("one"))
    named = stored(named.select("passage", "one.*"))
    lines = paragraphs(docs, min_words)
    units = lines.drop("last_line").unionByName(_passage_texts(docs, named))
    found = similar_groups(units, MinHash(), percent, ROWS, bands_for(percent / 100, ROWS, recall))
    found = stored(found.where("doc_id is not null").select("doc_id", "unit", "component").distinct())

    places = found.where("unit >= 0")
    first = (places.groupBy("component").agg(F.min(F.struct("doc_id", "unit")).alias("first"),
                                             F.count(F.lit(1)).alias("n")).where("n > 1"))
    ends = lines.groupBy("doc_id", "unit").agg(F.max("last_line").alias("last_line"))
    none = F.lit(None).cast("int")
    whole = places.join(first, "component").join(ends, ["doc_id", "unit"]).select(
        "doc_id", F.col("unit").alias("paragraph"), "last_line", none.alias("word"), none.alias("last_word"),
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.unit").alias("first_paragraph"),
        none.alias("first_word"), (F.struct("doc_id", "unit") != F.col("first")).alias("removed"))

    copies = _copied_passages(docs, copied, named.drop("last_word").join(
        found.select("doc_id", (-1 - F.col("unit")).alias("word"), "component"), ["doc_id", "word"]))
    length = F.col("last_word") - F.col("word")
    kept = (copies.groupBy(F.col("first_doc_id").alias("doc_id"), F.col("first_word").alias("word"))
            .agg(F.max(F.col("first_word") + length).alias("last_word"))
            .select("*", F.col("doc_id").alias("first_doc_id"), F.col("word").alias("first_word")))
    inside = copies.withColumn("removed", F.lit(True)).unionByName(kept.withColumn("removed", F.lit(False)))
    return whole.unionByName(inside.select(
        "doc_id", none.alias("paragraph"), none.alias("last_line"), "word", "last_word", "first_doc_id",
        none.alias("first_paragraph"), "first_word", "removed"))


def repeated_document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that occurs again in another place, with the place that keeps it."""
    return repeated_paragraphs(spark.read.parquet(table_path(data_dir, "documents")))
