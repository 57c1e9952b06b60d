"""Quality ledger, line and document duplicates, paragraphs and components against plain versions.

All texts are made up for the tests.
"""

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

import corpus_pipeline
from tallyflow.llm import document_dedup, line_dedup, paragraph_dedup, quality
from tallyflow.llm.components import connected_components
from tallyflow.llm.shingles import Words, anchored_windows, lines_of_texts, shingle_set

DOCS = "doc_id bigint, text string"


def _words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def _measured(text):
    """Word count, word characters, symbols, repeated lines and repeated-window words, by loops."""
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_ledger_matches_loops(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "é|ü $1\n\né|ü $1\x0b",
             "\x0b\f\rone word ", "a a a a a a b", " ".join(_words(rng, 3000))]
    texts += [" ".join(_words(rng, rng.randrange(40), 4)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (3, "one")], DOCS)
    rows = quality.rule_ledger(docs).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in rows if r.doc_id is not None}
    assert got == {i: _measured(text) for i, text in enumerate(texts)}


def test_policies_and_ablation_read_only_bits(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, "again and " * 30),
                                  (4, " ".join(f"w{i} |" for i in range(30)))], DOCS)
    ledger = quality.rule_ledger(docs)
    assert {r.doc_id for r in ledger.where(quality.passes("base-1")).collect()} == {1, 4}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1}
    alone = {r.rule: (r.rejected, r.rejected_alone) for r in quality.ablation(ledger, "base-1").collect()}
    assert alone == {"few_words": (1, 1), "repeated_windows": (1, 1)}


def _without_repeats(texts):
    """Later copies of three worded lines go, except for lines inside a first copy of three lines."""
    places = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        worded = [k for k, line in enumerate(lines) if line.strip()]
        for three in zip(worded, worded[1:], worded[2:]):
            places.setdefault(tuple(lines[k] for k in three), []).append((i, three[0], three[2]))
    first, later = set(), set()
    for found in places.values():
        for n, (i, start, stop) in enumerate(found):
            if len(found) > 1:
                (later if n else first).update((i, k) for k in range(start, stop + 1))
    return {i: text and "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in later - first)
            for i, text in texts.items()}


def test_lines_with_overlapping_repeats_match_a_plain_version(spark):
    rng = random.Random(12)
    texts = {i: "\n".join(rng.choices("abcdefgh ", [3, 3, 2, 2, 1, 1, 1, 1, 1], k=rng.randrange(12)))
             for i in range(300)}
    texts |= {300: "a\na\na\na", 301: None, 302: texts[7], 303: "q\nr\ns", 304: "q\nr\ns\nt", 305: "x\nq\nr\ns\nt"}
    docs = spark.createDataFrame(list(texts.items()), DOCS).repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == _without_repeats(texts)

    def passages(found):
        lines = ([line for line in (text or "").split("\n") if line.strip()] for text in found.values())
        return Counter(three for some in lines for three in zip(some, some[1:], some[2:]))

    # No repeated passage is lost altogether.
    assert {three for three, n in passages(texts).items() if n > 1} <= set(passages(got))


def test_later_passages_of_three_lines_go(spark):
    docs = spark.createDataFrame([
        (1, "a\nb\nc\nd\nown"), (2, "x\nb\nc\n\nd\ny"), (3, "b\nc\nz"), (4, "p\nq\nr\np\nq\nr"),
        (5, None), (6, ""), (7, "a\nb\nc"), (None, "a\nb\nc")], DOCS).selectExpr(
        "*", "text AS row", "doc_id AS spans", "1 AS changed")
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    # The first copy of b, c, d stays whole, though b and c also belong to a later copy of a, b, c.
    assert got == {1: "b\nc\nd\nown", 2: "x\ny", 3: "b\nc\nz", 4: "p\nq\nr", 5: None, 6: "", 7: "",
                   None: "a\nb\nc"}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "p\nq\nr\ns")], DOCS)
    got = {tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {(1, "a\nb\nc"), (2, "d"), (2, "p\nq\nr\ns")}


def _plain_groups(texts, percent):
    """Smallest reachable id per text, from all pairs."""
    sets = {i: set(shingle_set(t).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in texts:
        for j in texts:
            shared, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if i < j and union and 100 * shared >= percent * union:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return {i: find(i) for i in texts}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_document_groups_match_all_pairs(spark, monkeypatch):
    from tallyflow.llm import similarity

    monkeypatch.setattr(similarity, "BLOCK", 16)
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "one two", 3: "ONE\ttwo", 4: "one two three four five"}
    base = [_words(rng, 120), _words(rng, 300)]
    for i in range(10, 130):
        texts[i] = _edited(rng, base[i % 2], rng.choice([0, 0, 1, 2, 3, 5]))
    texts |= {i: " ".join(_words(rng, 50)) for i in range(200, 240)}
    docs = spark.createDataFrame(list(texts.items()) + [(None, "one two")], DOCS)
    rows = document_dedup.near_duplicates(docs).collect()
    got = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert got == _plain_groups(texts, document_dedup.PERCENT)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)
    kept = {r.doc_id for r in document_dedup.keep_one_of_each(docs).collect()}
    assert kept == set(got.values())
    assert document_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(7)
    one, two, three, four = (" ".join(_words(rng, 40)) for _ in range(4))
    docs = spark.createDataFrame([(1, one), (1, one), (1, two), (2, two.upper()), (3, three), (None, three),
                                  (None, four), (None, four), (None, None), (4, " ")], DOCS)
    rows = [tuple(r) for r in document_dedup.keep_one_of_each(docs).collect()]
    assert len(rows) == 6
    assert set(rows) == {(1, one), (1, two), (3, three), (None, four), (None, None), (4, " ")}


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    # Two edits far apart change 10 of 100 shingles: 90 of 110 are shared, 82 percent.
    edited = words[:30] + ["new"] + words[31:70] + ["other"] + words[71:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], DOCS)
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
    assert document_dedup.keep_one_of_each(docs).count() == 2


def test_repeated_paragraphs_name_their_first_place(spark):
    rng = random.Random(3)
    shared = _words(rng, 60)
    own = [" ".join(_words(rng, 40)) for _ in range(6)]
    docs = spark.createDataFrame([
        (5, own[0] + "\n" + " ".join(shared)), (6, _edited(rng, shared, 1) + "\n" + own[1]), (7, own[2]),
        (8, "short line\n" * 3), (9, None)], DOCS)
    rows = {(r.doc_id, r.paragraph): (r.first_doc_id, r.first_paragraph, r.removed)
            for r in paragraph_dedup.repeated_paragraphs(docs).collect() if r.word is None}
    assert rows == {(5, 1): (5, 1, False), (6, 0): (5, 1, True)}


def test_repeated_passages_inside_lines_are_found(spark):
    rng = random.Random(4)
    passage = _words(rng, 50)
    inside = {2: " ".join(_words(rng, 70) + passage + _words(rng, 80)),
              4: " ".join(_words(rng, 33)) + "\n" + " ".join(_words(rng, 61) + passage[:20]) + "\n"
                 + " ".join(passage[20:] + _words(rng, 90)),
              9: " ".join(passage + _words(rng, 200))}
    clean = {i: " ".join(_words(rng, 150)) for i in (1, 3, 5)}
    odd = [(None, inside[2]), (2, inside[2]), (2, None), (6, None), (7, ""), (8, " ".join(passage[:20]))]
    docs = spark.createDataFrame([*inside.items(), *clean.items(), *odd], DOCS)
    rows = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in rows} == {(2, 2, False), (4, 2, True), (9, 2, True)}
    starts = {2: 70, 4: 33 + 61, 9: 0}
    assert all(0 <= r.word - starts[r.doc_id] <= 50 - paragraph_dedup.WINDOW for r in rows)
    assert len(rows) == len({(r.doc_id, r.word) for r in rows})
    assert paragraph_dedup.repeated_paragraphs(docs.limit(0)).count() == 0


def test_text_that_only_later_copies_hold_keeps_one_place(spark):
    rng = random.Random(6)
    common, own = _words(rng, 60), _words(rng, 400)
    # The later copies start with a passage of the earlier ones, then go on with text of their own.
    docs = spark.createDataFrame([(i, " ".join(common)) for i in (1, 2)]
                                 + [(i, " ".join(common[:58] + own)) for i in (3, 4)], DOCS)
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    rows = paragraph_dedup.repeated_paragraphs(docs).where("word is not null").collect()
    left = {i: set(range(len(text))) for i, text in texts.items()}
    for r in rows:
        if r.removed:
            left[r.doc_id] -= set(range(r.word, r.last_word + 1))
    assert set(own) <= {texts[i][at] for i in left for at in left[i]}
    assert any(r.removed for r in rows if r.doc_id == 4 and r.last_word > 60)


def test_passages_are_returned_from_end_to_end(spark):
    rng = random.Random(8)
    passage = _words(rng, 50)
    docs = spark.createDataFrame([
        (1, " ".join(_words(rng, 40) + passage + _words(rng, 45))),
        (2, " ".join(_words(rng, 63) + passage + _words(rng, 31)))], DOCS)
    rows = {(r.doc_id, r.word, r.last_word, r.first_doc_id, r.first_word, r.removed)
            for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert rows == {(1, 40, 89, 1, 40, False), (2, 63, 112, 1, 40, True)}


def test_passages_that_repeat_in_one_document_are_found(spark):
    rng = random.Random(10)
    twice = _words(rng, 70)
    docs = spark.createDataFrame([(3, " ".join(twice + _words(rng, 35) + twice))], DOCS)
    rows = {(r.doc_id, r.word, r.last_word, r.first_doc_id, r.first_word, r.removed)
            for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert rows == {(3, 0, 69, 3, 0, False), (3, 105, 174, 3, 0, True)}


def test_edited_paragraphs_of_short_lines_are_found(spark):
    rng = random.Random(9)
    shared = _words(rng, 60)
    edited = shared[:29] + ["new"] + shared[30:]

    def wrapped(words, width):
        return "\n".join(" ".join(words[i:i + width]) for i in range(0, len(words), width))

    docs = spark.createDataFrame([(1, " ".join(_words(rng, 40)) + "\n" + wrapped(shared, 12)),
                                  (2, wrapped(edited, 10) + "\n\n" + wrapped(_words(rng, 30), 10))], DOCS)
    rows = {(r.doc_id, r.paragraph, r.last_line, r.first_doc_id, r.first_paragraph, r.removed)
            for r in paragraph_dedup.repeated_paragraphs(docs).collect() if r.word is None}
    assert rows == {(1, 1, 5, 1, 1, False), (2, 0, 5, 1, 1, True)}


def test_repeated_paragraphs_leave_no_shuffles_on_disk(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return {f.getName(): f.length() for f in files if f.getName().endswith(".data")}

    rng = random.Random(12)
    texts = [" ".join(_words(rng, 300)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), DOCS)
    before = shuffled()
    found = paragraph_dedup.repeated_paragraphs(docs)
    for _ in range(50):  # Spark deletes them in the background
        left = sum(size for name, size in shuffled().items() if name not in before)
        if left < 50_000:
            break
        time.sleep(0.2)
    assert left < 50_000 < sum(map(len, texts))
    assert found.where("removed").select("doc_id").distinct().count() == 200


def test_texts_that_share_a_passage_share_a_window():
    rng = random.Random(5)
    for many in (1, 2, 1000):
        for _ in range(50):
            def some(most):
                return [f"w{rng.randrange(many)}" for _ in range(rng.randrange(most))]
            passage = [f"w{rng.randrange(many)}" for _ in range(50)]
            one, two = (anchored_windows(" ".join(some(90) + passage + some(90)), 30, 50)[1]
                        for _ in range(2))
            assert set(one) & set(two)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    edges = chain + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert got == want


def test_words_of_many_texts_are_hashed_as_one_by_one():
    rng = random.Random(3)
    parts = [" ", "\n", "\t", "\r\n", "\x0b\x0c", "\x1c", "A", "bc", "Def", "four", "É", "seven77", "eight888",
             "nine99999", "x" * 40]
    texts = [None, "", "\n", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)), "end", None]
    for found in (pa.array(texts), pa.array(texts).slice(5, 700), pa.array(texts[:2]), pa.array([], pa.string())):
        plain = [(text or "").encode() for text in found.to_pylist()]
        words = Words(found)
        assert words.hashes().tolist() == [
            xxhash.xxh3_64_intdigest(word) for text in plain for word in text.lower().split()]
        assert [[size for _, size in lines] for lines in lines_of_texts(found)] == [
            [len(line.split()) for line in text.split(b"\n")] for text in plain]
        assert [[text[:end].count(b"\n") for end, _ in lines] for text, lines in zip(plain, lines_of_texts(found))] == [
            [*range(text.count(b"\n") + 1)] for text in plain]


def test_hashing_texts_together_takes_less_time_than_word_by_word():
    rng = random.Random(4)
    some = ["".join(rng.choices("abcdefghij", k=rng.choice([2, 3, 4, 5, 6, 7, 8, 10]))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(some, k=500)) for _ in range(256)]
    column = pa.array(texts)

    def seconds(job):
        times = []
        for _ in range(7):
            start = time.process_time()
            job()
            times.append(time.process_time() - start)
        return min(times)

    one_by_one = seconds(lambda: [np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64)
                                  for text in texts])
    assert seconds(lambda: Words(column).hashes()) < one_by_one


def test_planted_passages_and_edited_paragraphs_are_recalled(spark):
    rng = random.Random(21)
    some = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(4000)]
    docs = {i: [rng.choices(some, k=rng.randrange(30, 80)) for _ in range(rng.randrange(2, 6))] for i in range(400)}
    planted, edited = [], set()
    for k in range(0, 200, 2):  # a passage that starts and ends inside lines of two documents
        passage = rng.choices(some, k=rng.randrange(51, 120))
        for i in (k, k + 1):
            line = rng.randrange(len(docs[i]))
            at = rng.randrange(1, len(docs[i][line]))
            docs[i][line][at:at] = passage
        planted.append((k + 1, sum(map(len, docs[k + 1][:line])) + at, len(passage)))
    for k in range(200, 400, 2):  # a paragraph, and the same with one word changed
        paragraph = rng.choices(some, k=60)
        changed = [*paragraph]
        changed[rng.randrange(60)] = "changed"
        docs[k].append(paragraph)
        docs[k + 1].insert(0, changed)
        edited.add((k + 1, 0))
    texts = [(i, "\n".join(map(" ".join, lines))) for i, lines in docs.items()]
    found = [r for r in paragraph_dedup.repeated_paragraphs(spark.createDataFrame(texts, DOCS).repartition(4)).collect()
             if r.removed]
    removed = {}
    for r in found:
        if r.word is not None:
            removed.setdefault(r.doc_id, set()).update(range(r.word, r.last_word + 1))
    whole = [set(range(at, at + size)) <= removed.get(i, set()) for i, at, size in planted]
    assert sum(whole) >= 0.98 * len(planted)
    assert all(words <= set().union(*(range(at, at + size) for j, at, size in planted if j == i))
               for i, words in removed.items() if i < 200)  # nothing else is removed
    assert len(edited & {(r.doc_id, r.paragraph) for r in found}) >= 0.98 * len(edited)


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert Counter(r.doc_id for r in pieces if r.piece == 0) == Counter(r.doc_id for r in kept.collect())
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset and len(r.tokens) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    for name, stage in corpus_pipeline.STAGES:  # tables without rows
        assert stage(spark, docs.limit(0), folder).count() == 0, name
