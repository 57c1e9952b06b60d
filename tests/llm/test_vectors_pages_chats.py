"""Vectors, web archives and conversations against plain versions on made-up rows."""

import base64
import hashlib
import io
import random

import numpy as np
import pytest

from tallyflow.llm import chat, embedding_dedup, quality, warc


def test_linked_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((30, 16))
    vectors = np.concatenate([rng.standard_normal((200, 16)),
                              centres[rng.integers(0, 30, 250)] + 0.12 * rng.standard_normal((250, 16)),
                              np.repeat(centres[:1], 60, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, []), (904, [1.0, None])]
    found = embedding_dedup.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        lower = np.minimum(group, np.where(linked, group[None, :], len(rows)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    want = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(rows))}
    assert got == want | {i: (0, i) for i, _ in odd}


def test_archives_round_trip_over_small_splits(spark, scratch):
    same = "<p>same</p>"
    pages = [(1, "http://a.example/ü x", "<html>" + "é" * 5000), (2, "http://b.example/", same), (3, None, same),
             (4, "http://c.example/", None), (5, "u", ""), (6, "http://d.example/\r\nX: y", "\x1f\u008b\x08 WARC/1.1")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    files = warc.write_archives(table, scratch + "/archives")
    for split in (100, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(files, split).collect()}
        assert len(got) == len(pages)
        for page_id, _, html in pages:
            record, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
            first = min(p for p, _, other in pages if (other or "") == (html or ""))
            assert record.payload_bytes == len(payload)
            assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert record.refers_to == (None if first == page_id else f"<urn:page:{first}>")
            assert record.payload == (payload if first == page_id else b"")


class Counted(io.BytesIO):
    """A file that counts the bytes read from it."""

    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def _archive(seed, records):
    rng = random.Random(seed)
    pages = ["".join(rng.choices("ab <p>\n", k=rng.choice([0, 50, 3000]))).encode() for _ in range(records)]
    packed = [warc.warc_record(i, "u", page, base64.b32encode(hashlib.sha1(page).digest()).decode(), None)
              for i, page in enumerate(pages)]
    return packed, [sum(map(len, packed[:i])) for i in range(records + 1)]


def test_every_byte_of_an_archive_is_read_about_once():
    packed, ends = _archive(1, 3000)
    split, taken, found = ends[-1] // 3 + 1, 0, []
    for start in range(0, ends[-1], split):
        file = Counted(b"".join(packed))
        found += [at for at, _ in warc.members(file, start, start + split)]
        taken += file.taken
    assert found == ends[:-1] and taken < 2 * ends[-1] + 3 * warc.CHUNK


def test_damage_anywhere_is_reported_once():
    packed, ends = _archive(2, 40)
    whole = b"".join(packed)
    places = [*range(ends[7], ends[9], 7), ends[20], ends[20] + 1, ends[-1] - 1]  # deliberately corrupted bytes
    for place in places:
        broken = whole[:place] + bytes([whole[place] ^ 0x55]) + whole[place + 1:]
        hit = max(i for i in range(40) if ends[i] <= place)
        for split in (700, len(whole)):
            read = [pair for start in range(0, len(whole), split)
                    for pair in warc.members(io.BytesIO(broken), start, start + split)]
            good = [at for at, content in read if isinstance(content, bytes)]
            bad = [at for at, content in read if not isinstance(content, bytes)]
            if bad:
                assert bad == [ends[hit]] and good == [end for end in ends[:-1] if end != ends[hit]]
            else:  # a byte of the gzip header that carries nothing, such as the time
                assert good == ends[:-1] and place - ends[hit] < 10


def test_damaged_archives_stop_the_job_or_are_listed(spark, scratch):
    pages = spark.createDataFrame([(i, "u", "page" * i) for i in range(50)] + [(49, "u", "page" * 49)],
                                  "page_id bigint, url string, html string").coalesce(1)
    (file,) = warc.write_archives(pages, scratch + "/archives").collect()
    path = file.path.removeprefix("file:")
    with open(path, "rb+") as archive:
        archive.truncate(file.size - 5)  # cut off for the test
    files = spark.createDataFrame([(file.path, file.size - 5)], "path string, size bigint")
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archives(files, 1000).collect()
    listed = warc.read_archives(files, 1000, list_damaged=True).groupBy("record_type").count().collect()
    assert dict(map(tuple, listed)) == {"response": 50, "damaged": 1}
    none = warc.write_archives(pages.limit(0), scratch + "/none")
    assert none.count() == 0 and warc.read_archives(none).count() == 0


def test_only_the_longest_snapshot_stays(spark):
    # Invented chat turns.
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    logs = {1: said[:1], 2: said[:2], 3: said, 4: said, 5: [("user", "other")], 6: [("user", None)],
            7: [("user", "hi"), ("assistant", "no")]}
    turns = [(c, i, role, text) for c, log in logs.items() for i, (role, text) in enumerate(log)]
    frame = spark.createDataFrame(turns + turns[:1] + [(None, 0, "user", "lost")],
                                  "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in rows.items()} == {3: (3, 2), 5: (1, 1), 6: (1, 1), 7: (2, 1)}
    assert rows[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                            "<|im_start|>user\nbye < |im_end|><|im_end|>\n")


def test_random_logs_match_plain_prefixes(spark):
    rng = random.Random(11)
    logs = {c: [(rng.choice("ua"), rng.choice(["x", "y", None])) for _ in range(rng.randrange(1, 5))] for c in range(150)}
    turns = [(c, i, role, text, "extra") for c, log in logs.items() for i, (role, text) in enumerate(log)]
    found = chat.maximal_conversations(spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string, n_turns string")).collect()
    want = {}
    for c, log in logs.items():
        if not any(len(other) > len(log) and other[:len(log)] == log for other in logs.values()):
            same = [other for other, said in logs.items() if said == log]
            want[min(same)] = (len(log), len(same))
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in found} == want


def test_tables_without_rows_give_none(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embedding_dedup.linked_vectors(vectors).count() == 0
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality.rule_ledger(docs).count() == 0 and quality.ablation(quality.rule_ledger(docs), "base-1").count() == 0
