"""Timed-word lines (``yyyy-MM-dd HH:mm:ss,word``): parsing, windows, lateness and repeats.

The parse is a pure column expression, so the same functions serve tables and streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.errors import check_on_error, fail_on
from tallyflow.functions.once import with_computed
from tallyflow.functions.text import parse_timestamp_text
from tallyflow.functions.timecols import instant_to_wall_clock, micros_between, \
    micros_since_epoch, wall_clock_to_instant
from tallyflow.operators.sequence import prefix_max_before


def timed_word_fields(value: Column | str) -> Column:
    """``struct<ts: timestamp_ntz, word: string>`` of a line; both null when the line is invalid.

    Fields are split on ',' with trailing empty fields dropped. Field 1 must be a strict
    ``yyyy-MM-dd HH:mm:ss`` time, field 2 must exist and is the word, kept whole; further fields
    are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value

    def checked(fields: Column) -> Column:
        ts, word = parse_timestamp_text(F.get(fields, 0)), F.get(fields, 1)
        return F.struct(F.when(word.isNotNull(), ts).alias("ts"), F.when(ts.isNotNull(), word).alias("word"))

    # As a lambda's argument the fields are split once, not again for every use.
    fields = F.split(F.rtrim(value, F.lit(",")), ",", 3)
    return F.get(F.transform(F.array(fields), checked), 0)


def parse_timed_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ts`` and ``word`` to every line (null for lines that do not parse)."""
    return (with_computed(lines, _parsed=timed_word_fields(value_col))
            .withColumn("ts", F.col("_parsed.ts"))
            .withColumn("word", F.col("_parsed.word"))
            .drop("_parsed"))


def timed_words(lines: DataFrame, key_col: str = "seq", value_col: str = "value",
                on_error: str = "drop") -> DataFrame:
    """Valid lines as ``key_col, ts, word``; ``on_error="fail"`` stops at the first bad line."""
    check_on_error(on_error)
    parsed = parse_timed_words(lines, value_col)
    if on_error == "fail":
        parsed = fail_on(parsed, F.col("ts").isNull(),
                         F.concat(F.lit("not a timed word line: "), F.coalesce(value_col, F.lit(""))))
    return parsed.where(F.col("ts").isNotNull()).select(key_col, "ts", "word")


def rejected_lines(lines: DataFrame, key_col: str = "seq", value_col: str = "value") -> DataFrame:
    """Lines that do not parse, unchanged: ``key_col, value_col``."""
    return (parse_timed_words(lines, value_col).where(F.col("ts").isNull())
            .select(key_col, value_col))


def sliding_window_count(events: DataFrame, ts: str = "ts", key: str = "word",
                         size: str = "10 seconds", slide: str | None = "5 seconds",
                         name: str = "cnt") -> DataFrame:
    """Count rows per event-time window and key: ``window_start, window_end, key, cnt``.

    Windows are half-open and start at multiples of ``slide`` from the epoch, so a row lands in
    ``size / slide`` windows. Works on tables and streams (the state is then kept by Spark).
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (events.groupBy(win.alias("window"), key)
            .agg(F.count(F.lit(1)).alias(name))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), key, name))


def watermarked_window_count(events: DataFrame, ts: str = "ts", key: str = "word",
                             size: str = "10 seconds", slide: str = "5 seconds",
                             delay: str = "60 seconds", name: str = "cnt") -> DataFrame:
    """Sliding window counts under an event-time watermark, for append-mode streams.

    Each window is emitted once, after the watermark (greatest event time seen minus ``delay``)
    passes its end; Spark then drops its state, so memory stays bounded on endless streams.
    Wall-clock times are converted to instants for the watermark and back for the output.
    """
    instants = (events.withColumn("_event", wall_clock_to_instant(ts))
                .withWatermark("_event", delay))
    counted = (instants.groupBy(F.window("_event", size, slide).alias("window"), key)
               .agg(F.count(F.lit(1)).alias(name)))
    return counted.select(instant_to_wall_clock("window.start").alias("window_start"),
                          instant_to_wall_clock("window.end").alias("window_end"), key, name)


def mark_late(events: DataFrame, order: str = "seq", ts: str = "ts",
              allowed_seconds: int = 60, seen: Column | None = None) -> DataFrame:
    """Add ``max_before`` (greatest earlier time in arrival order) and ``lateness_seconds``.

    A row is late when ``lateness_seconds`` exceeds ``allowed_seconds``; the first row is never
    late. ``seen`` is the greatest time that arrived before ``events``. The running maximum is computed in range blocks (see ``prefix_max_before``).
    """
    marked = prefix_max_before(events, [order], ts, name="max_before")
    if seen is not None:
        marked = marked.withColumn("max_before", F.greatest("max_before", seen))
    lateness = F.floor(micros_between("max_before", ts) / 1_000_000)
    return (marked.withColumn("lateness_seconds", lateness.cast("bigint"))
            .withColumn("is_late", F.coalesce(F.col("lateness_seconds") > allowed_seconds,
                                              F.lit(False))))


def corrected_window_counts(marked: DataFrame, late_after: int = 60, size: str = "10 seconds",
                            slide: str = "5 seconds") -> DataFrame:
    """Finished windows of ``mark_late`` rows, late ones counted in.

    ``window_start, window_end, word, emitted_cnt, late_cnt, cnt``: lines in time, late lines and
    their sum. A window is finished when it ends ``late_after`` seconds before the greatest time.
    """
    counts = (marked.groupBy(F.window("ts", size, slide).alias("window"), "word")
              .agg(F.count_if(~F.col("is_late")).alias("emitted_cnt"),
                   F.count_if("is_late").alias("late_cnt"), F.count(F.lit(1)).alias("cnt")))
    latest = marked.agg(F.max("ts")).scalar()
    return (counts.where(F.col("window.end") <= latest - F.expr(f"INTERVAL {late_after} SECONDS"))
            .select("window.start", "window.end", "word", "emitted_cnt", "late_cnt", "cnt")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"}))


def word_bursts(events: DataFrame, factor: int = 5, least: int = 3) -> DataFrame:
    """Minutes in which a word occurs ``factor`` times as often as on average in the hour before.

    ``window_start, window_end, word, cnt, hour_cnt``; ``cnt`` is at least ``least``. Minutes less than
    an hour after the first line to arrive are left out. Lines are counted per minute first, so the
    window over a frequent word sees one row a minute.
    """
    first = events.agg(F.min_by("ts", F.struct("seq", "ts"))).scalar()
    counts = sliding_window_count(events, size="1 minute", slide=None)
    minute = F.round(micros_since_epoch("window_start") / 60_000_000).cast("bigint")
    hour = Window.partitionBy("word").orderBy(minute).rangeBetween(-60, -1)
    counts = counts.withColumn("hour_cnt", F.coalesce(F.sum("cnt").over(hour), F.lit(0)))
    return counts.where((F.col("cnt") >= least) & (60 * F.col("cnt") >= factor * F.col("hour_cnt"))
                        & (F.col("window_start") >= first + F.expr("INTERVAL 1 HOUR")))


def top_k_per_window(events: DataFrame, ts: str = "ts", key: str = "word",
                     size: str = "1 hour", k: int = 5) -> DataFrame:
    """The ``k`` most frequent keys of each tumbling window: ``window_start, rank, key, cnt``.

    Ties go to the smaller key. ``rank <= k`` over ``row_number`` is planned with a window group
    limit, so each task forwards at most k rows per window to the final ranking.
    """
    counts = (events.groupBy(F.window(ts, size).start.alias("window_start"), key)
              .agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("window_start").orderBy(F.desc("cnt"), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), key, "cnt"))


def repeated_values(lines: DataFrame, value_col: str = "value", seq_col: str = "seq") -> DataFrame:
    """Values occurring on two or more rows: ``value, copies, first_seq, last_seq``."""
    return (lines.groupBy(value_col)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(seq_col).alias("first_seq"), F.max(seq_col).alias("last_seq"))
            .where(F.col("copies") >= 2))


def fading_scores(events: DataFrame, points: int = 1000) -> DataFrame:
    """``window_start, word, score, cnt`` for every word and hour in which its score is above 0.

    At the end of an hour a word's score is half the one before, rounded down, plus ``points`` for each
    line of the hour. Lines are counted per word and hour first, so a frequent word is as little work
    as any other; the scores then follow from one walk over each word's hours.
    """
    start = F.window("ts", "1 hour").start.alias("window_start")
    hour = F.round(micros_since_epoch("window_start") / 3_600_000_000).cast("bigint").alias("hour")
    counts = events.groupBy(start, "word").agg(F.count(F.lit(1)).alias("cnt")).select("word", hour, "cnt")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word, hour, score = None, 0, 0
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                last, until = word, row.hour if row.word == word else None
                while score > 1 and (until is None or hour + 1 < until):  # hours without a line
                    hour, score = hour + 1, score // 2
                    found.append((last, hour, score, 0))
                gap = row.hour - hour if row.word == word else 64
                word, hour, score = row.word, row.hour, (score >> gap) + points * row.cnt
                found.append((word, hour, score, row.cnt))
            yield pd.DataFrame(found, columns=["word", "hour", "score", "cnt"])
        found = []
        while score > 1:
            hour, score = hour + 1, score // 2
            found.append((word, hour, score, 0))
        yield pd.DataFrame(found, columns=["word", "hour", "score", "cnt"])

    scores = counts.repartition("word").sortWithinPartitions("word", "hour").mapInPandas(
        walk, "word string, hour bigint, score bigint, cnt bigint")
    begin = F.timestamp_add("HOUR", F.col("hour"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return scores.select(begin.alias("window_start"), "word", "score", "cnt")


def trending(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the highest ``fading_scores`` of each hour that has lines."""
    hours = events.select(F.window("ts", "1 hour").start.alias("window_start")).distinct()
    order = Window.partitionBy("window_start").orderBy(F.desc("score"), "word")
    return (fading_scores(events).join(hours, "window_start", "left_semi")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), "word", "score", "cnt"))


def misspellings(events: DataFrame, factor: int = 10, least: int = 4) -> DataFrame:
    """Words one edit away from one that occurs ``factor`` times as often: ``word, correction, cnt, correction_cnt``.

    Two words are one edit apart if one of them becomes the other by leaving out a character, or both become
    the same by leaving out the one at the same place. So words meet through hashes of what is left
    of them, and no word is compared with all others. Both have ``least`` characters or more.
    """
    counts = (events.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
              .where(F.length("word") >= least).checkpoint())

    def cut(word: str | Column, at: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))

    def shortened(words: DataFrame) -> DataFrame:
        places = F.sequence(F.lit(0), F.length("word") - 1)
        return words.select("word", "cnt", F.posexplode(F.transform(
            places, lambda at: F.xxhash64(cut(F.col("word"), at)))).alias("at", "rest"))

    def whole(words: DataFrame) -> DataFrame:
        return words.select("word", "cnt", F.lit(-1).alias("at"), F.xxhash64("word").alias("rest"))

    often = counts.where(F.col("cnt") >= factor)
    # Leaving out each character of a very long word is costly, and only words of about its length can match.
    counts = counts.where(F.length("word") <= often.agg(F.max(F.length("word")) + 1).scalar())
    pairs = []
    for rare, frequent in ((shortened(counts), whole(often)), (whole(counts), shortened(often)),
                           (shortened(counts), shortened(often))):
        frequent = frequent.toDF("correction", "correction_cnt", "place", "other")
        same_place = (F.col("at") == F.col("place")) | (F.col("at") < 0) | (F.col("place") < 0)
        pairs.append(rare.join(frequent, (F.col("rest") == F.col("other")) & same_place
                               & (F.col("correction_cnt") >= factor * F.col("cnt"))))
    left = F.when(F.col("at") < 0, F.col("word")).otherwise(cut(F.col("word"), F.col("at")))
    right = F.when(F.col("place") < 0, F.col("correction")).otherwise(cut(F.col("correction"), F.col("place")))
    return (reduce(DataFrame.unionByName, pairs).where((left == right) & (F.col("word") != F.col("correction")))
            .select("word", "correction", "cnt", "correction_cnt").distinct())
