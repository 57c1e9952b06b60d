"""Clusters and codes of vectors against plain versions on made-up rows."""

import hashlib
import math

import numpy as np
import pytest

from tallyflow.llm import clustering, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string"


def floored(embedding, scale):
    return [math.floor(scale * float(np.float32(x))) for x in embedding]


def nearest(row, centres):
    return min((sum((a - b) ** 2 for a, b in zip(row, centre)), k) for k, centre in enumerate(centres))


def moved(rows, centres):
    groups = [[] for _ in centres]
    for row in rows:
        groups[nearest(row, centres)[1]].append(row)
    return [[sum(column) // len(group) for column in zip(*group)] if group else centre
            for group, centre in zip(groups, centres)]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.standard_normal(64) * 0.3 + i % 5).tolist(), i % 3 or None, "x") for i in range(90)]
    vectors += [(100 + i, vectors[7][1], 1, None) for i in range(40)]  # ties
    vectors += [(200, [3000.5] * 32 + [-3000.5] * 32, 9, ""), (None, vectors[3][1], 2, "")]
    odd = [(300, None, 1, ""), (301, [1.0] * 63, 1, ""), (302, [], 1, ""), (303, [1.0] * 63 + [None], 1, ""),
           (304, [float("nan")] + [1.0] * 63, 1, ""), (305, [float("-inf")] + [1.0] * 63, 1, "")]
    return vectors, odd


def test_bit_planes_hold_every_integer():
    rows = np.random.default_rng(1).integers(-1000, 1000, (50, 64))
    rows[0], rows[1], rows[2] = 0, -1, 1023
    planes = clustering.bit_planes(rows)
    assert (clustering.integers(planes) == rows).all()
    assert (clustering.dot_products(planes[:, None], planes[None, :]) == rows @ rows.T).all()


def test_clusters_match_a_plain_version(spark, table):
    vectors, odd = table
    placed, centroids = clustering.cluster_vectors(spark.createDataFrame(vectors + odd, SCHEMA).repartition(5))
    rows = {v: floored(e, 64) for v, e, _, _ in vectors}
    order = sorted(rows, key=lambda v: hashlib.sha256(f"1:{'' if v is None else v}".encode()).hexdigest())
    centres = [rows[v] for v in order[:16]]
    for _ in range(3):
        centres = moved(rows.values(), centres)
    assert centroids.tolist() == centres
    assert {r.vec_id: (r.distance, r.cluster) for r in placed.collect()} == {
        v: nearest(row, centres) for v, row in rows.items()}


def test_codes_match_a_plain_version(spark, table):
    vectors, odd = table
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(vectors + odd, SCHEMA).repartition(5))
    rows = {v: floored(e, 4096) for v, e, _, _ in vectors}
    first = sorted(v for v in rows if v is not None)[:16]
    want = {v: ["", 0] for v in rows}
    for part in range(8):
        cut = {v: row[8 * part:8 * part + 8] for v, row in rows.items()}
        book = [cut[v] for v in first]
        for _ in range(6):
            book = moved(cut.values(), book)
        assert books[part].tolist() == book
        for v, one in cut.items():
            distance, entry = nearest(one, book)
            want[v] = [want[v][0] + f"{entry:02x}", want[v][1] + distance]
    found = codes.collect()
    assert {r.vec_id: [r.code, r.error] for r in found} == want
    near = vector_codes.decode(found[0].code, books)
    original = np.array(rows[found[0].vec_id]) / 4096
    assert round(((near - original) ** 2).sum() * 4096 ** 2) == found[0].error


def test_search_by_sums_finds_the_first_of_equal_entries():
    rng = np.random.default_rng(5)
    parts, book = rng.integers(-3, 4, (3000, 8)), rng.integers(-3, 4, (16, 8))
    book[9] = book[2]
    index, distance = vector_codes.nearest_entries(parts, book)
    every = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_vector_jobs_on_tables_without_rows(spark, table, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/embeddings.parquet")
    spark.createDataFrame(table[1] + [(1, table[0][0][1], None, "")], SCHEMA).write.parquet(
        f"{scratch}/one/embeddings.parquet")
    for job in (clustering.embedding_clusters, vector_codes.embedding_codes):
        assert job(spark, f"{scratch}/none").collect() == []
        (row,) = job(spark, f"{scratch}/one").collect()
        assert row.vec_id == 1 and (row.asDict().get("inertia", 0), row.asDict().get("label_error", 0)) == (0, 0)
