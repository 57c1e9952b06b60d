"""Packing, sharding and mixing: exact round trips and plain versions on made-up rows."""

import os
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyflow.llm import mixing, packing, sharding

DOCS = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["", " \n", "It's HERE, isn't it? 'Tis 42%", "Straße ÉTÉ été ΟΔΟΣ İx ﬁ", "a b c\x1cd\x85e",
             "<|endoftext|> <|ENDOFTEXT|>", "弹幕 播放·万", "we'll they'RE x'''s", "́ a ̀b", "🎈🎈 ‍ ok",
             "Σ a\x1cb \x1f", "<| a\x1db\x85c", "e\u0301 a\x1eb"]
    whole = Tokenizer.from_file(path)
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == want


def test_pieces_restore_documents_and_fill_sequences(spark, tokenizer_file):
    rng = random.Random(4)
    texts = [None, "", "word"] + [" ".join(["ab", "cd"] * rng.randrange(1, 40)) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], DOCS + ", part int")
    rows = packing.pack(packing.tokenized_pieces(docs, tokenizer_file, capacity=32), 32).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert [r.start for r in pieces] == [32 * k for k in range(len(pieces))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 32 and len(ends) <= sum(ends.values()) / 32 * 1.1 + 1


def test_ids_of_random_characters_equal_those_of_whole_texts(tokenizer_file):
    rng = random.Random(9)
    some = [*"abc XYZ's 12.,#!\n\t\x1c", *map(chr, range(0x80, 0xd800, 7)), *map(chr, range(0xe000, 0x20000, 9))]
    texts = ["".join(rng.choices(some, [*[500] * 18, *[1] * (len(some) - 18)], k=rng.randrange(25)))
             for _ in range(20_000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    encoder.TOGETHER = 3000
    whole = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [one.ids for one in whole]


def _plain_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(i) if i < len(gaps) else capacity) - length)
    return len(gaps)


def test_packing_opens_no_more_sequences_than_plain_best_fit(spark):
    rng = random.Random(8)
    lengths = [min(100, int(rng.lognormvariate(2.5, 1)) + 1) for _ in range(3000)]
    rows = [(i % 2990 or None, 0, length, i % 3, "x") for i, length in enumerate(lengths)]  # ids repeat or are missing
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, part int, rank string").repartition(4)
    for part, groups in ((None, [lengths]), ("part", [lengths[k::3] for k in range(3)])):
        placed = packing.pack(pieces, 100, part).collect()
        assert sorted(r.length for r in placed) == sorted(lengths) and placed[0].rank == "x"
        ends = {}
        for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
            assert ends.get(r.sequence_id, 0) == r.offset
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 100
        assert len(ends) <= sum(_plain_best_fit(group, 100) for group in groups)
        if part:
            order = sorted({(r.sequence_id, r.part) for r in placed})
            assert [p for _, p in order] == sorted(p for _, p in order)
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_slices_share_gaps_and_fill_sequences_like_plain_best_fit(spark):
    rng = random.Random(5)
    lengths = [min(100, int(rng.lognormvariate(2.5, 1)) + 1) for _ in range(4000)] + [100, 100, 1, 1, 37] * 20
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id bigint, piece int, length int")
    room = {}
    for r in packing.pack(pieces, 100, slice_rows=500).collect():
        assert r.length == lengths[r.doc_id]
        lengths[r.doc_id] = None
        spots = room.setdefault(r.sequence_id, set())
        assert spots.isdisjoint(range(r.offset, r.offset + r.length))
        spots.update(range(r.offset, r.offset + r.length))
    assert set(lengths) == {None}
    assert all(spots == set(range(len(spots))) and len(spots) <= 100 for spots in room.values())
    assert len(room) <= -(-sum(map(len, room.values())) // 100) + 9  # nine slices may each end with a gap


def _smallest_capacity(sizes, shards):
    best = [0] + [10**9] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


def test_shards_are_as_equal_as_groups_allow(spark):
    rng = random.Random(6)
    texts = ["x" * rng.randrange(200) + str(rng.randrange(25)) for _ in range(60)] + ["copy" * 50] * 9
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), DOCS)
    rows = sharding.shard_documents(docs, 5).collect()
    groups, sizes = {}, {}
    for r in rows:
        groups.setdefault(r.key, set()).add(r.shard)
        sizes[r.key] = sizes.get(r.key, 0) + r.size
        assert r.text_crc32 == zlib.crc32((docs_text(texts, r.doc_id)).encode())
    assert all(len(shards) == 1 for shards in groups.values())
    totals = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(totals) == _smallest_capacity([sizes[k] for k in sorted(sizes)], 5)
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), 5).count() == 0


def test_the_search_for_cuts_ends_within_ten_passes():
    for seed in range(120):
        rng = np.random.default_rng(seed)
        sizes = rng.lognormal(rng.uniform(0, 8), rng.uniform(0, 2.5), int(rng.integers(20_000, 60_000))).astype(int) + 1
        if seed % 4 == 0:
            sizes[rng.integers(len(sizes))] = sizes.sum() // 3
        ends, passes = np.cumsum(sizes), []

        def look(gaps):
            passes.append(gaps)
            found = []
            for start, stop, width in sharding.sections(gaps):
                inside = ends[np.searchsorted(ends, start, "right"):np.searchsorted(ends, stop)]
                section = (inside - start - 1) // width
                edge = np.flatnonzero(np.diff(section))
                found += inside[[0, *edge, *(edge + 1), -1]].tolist()
            return [(end, int(np.searchsorted(ends, end)) + 1) for end in found]

        cuts = sharding.minimax_cuts((int(ends[-1]), len(ends)), 16, look)
        assert len(passes) <= 10

        def fits(capacity):
            at = 0
            for _ in range(16):
                i = np.searchsorted(ends, at + capacity, "right")
                at = int(ends[i - 1]) if i else 0
            return at == ends[-1]

        largest = int(np.diff([0, *cuts]).max())
        assert cuts[-1] == ends[-1] and set(cuts) <= set(ends.tolist()) | {0}
        assert fits(largest) and not fits(largest - 1)


def docs_text(texts, doc_id):
    return texts[doc_id] if doc_id < len(texts) else ""


def test_mix_meets_the_repetition_limit_and_loses_nothing(spark):
    text = " ".join(["word"] * 10)
    rows = [(i, "big", text) for i in range(800)] + [(1000 + i, "mid", text) for i in range(200)]
    rows += [(2000 + i, None, text) for i in range(50)] + [(3000, "tiny", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    limit = 1.5
    mixed = mixing.mixture(docs.where("doc_id < 3000"), max_passes=limit, block_tokens=1000)
    got = mixed.select("row.doc_id", "row.source", "copy", "mix_block").collect()
    seen = {}
    for r in got:
        seen.setdefault(r.source, []).append(r.doc_id)
    assert {k: len(set(v)) for k, v in seen.items()} == {"big": 800, "mid": 200, None: 50}
    assert len(seen["big"]) == 800 and abs(len(seen[None]) - 75) <= 1
    assert 200 < len(seen["mid"]) < 300
    half = max(r.mix_block for r in got) // 2
    early = sum(r.source == "big" for r in got if r.mix_block <= half)
    assert 0.35 < early / 800 < 0.65
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    place = {(r.doc_id, r["copy"]): (r.mix_block, r.mix_order) for r in mixing.mixture(docs, 1.5).select(
        "row.doc_id", "copy", "mix_block", "mix_order").collect()}
    assert [r.doc_id for r in mix.collect()] == [key[0] for key in sorted(place, key=place.get)]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_exponent_meets_an_entropy(spark):
    import math

    sizes = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens bigint")
    x = mixing.mixing_exponent(sizes, max_passes=1000, entropy=0.9)
    mass = sum(t ** x for t in (900, 90, 10))
    entropy = -sum(t ** x / mass * math.log(t ** x / mass) for t in (900, 90, 10))
    assert abs(entropy - 0.9) < 1e-4
