"""Near duplicates, nearest vectors and packing against brute force on small rows."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from airtrend.llm.components import components
from airtrend.llm.nearest_vectors import nearest
from airtrend.llm.packing import pack_documents, plan_sequences, read_tokenizer
from airtrend.llm.simhash import close, fingerprint, near_duplicates, position_sets

DOCS = "doc_id long, text string, fingerprint string, length int"


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts: copies, near copies, texts without words, a null and a repeated row.
    rows = []
    for group in range(12):
        base = words(group, 300)
        for copy in range(1 + group):
            own = list(base)
            if copy % 2:
                own[copy * 7] = "changed"
            rows.append((len(rows), " ".join(own).upper() if copy == 2 else " ".join(own)))
    rows += [(len(rows), ""), (len(rows) + 1, None), (len(rows) + 2, " \n\t"), (len(rows) + 3, "one two")]
    rows.append(rows[5])
    return spark.createDataFrame([(*row, "clash", 7) for row in rows], DOCS)


def test_near_duplicates_match_brute_force(documents):
    found = near_duplicates(documents).toPandas()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    prints = {i: fingerprint(t.encode() if t else None, 4) & (2**64 - 1) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a in texts for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4):
            break
    assert len(found) == documents.count()
    for row in found.itertuples():
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == group[row.doc_id]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, documents):
    groups = {r["component_id"] for r in near_duplicates(documents).collect()}
    kept = drop_near_duplicates(spark, documents, "")
    assert kept.schema.names == documents.schema.names
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)
    assert drop_near_duplicates(spark, documents.limit(0), "").count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_told_apart(spark):
    # Made-up texts; the second of each pair differs from the first in one word.
    one, two, three, four = (" ".join(words(seed, 300)) for seed in range(50, 54))
    near = [text.replace(text.split()[150], "changed", 1) for text in (one, two)]
    rows = [(None, one), (None, near[0]), (None, two), (7, near[1]), (7, near[1]), (8, three), (8, three), (8, four), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and len({r for r in kept if r[0] is None and r[1]} & {(None, one), (None, near[0])}) == 1
    assert {r for r in kept if r[0]} == {(7, near[1]), (8, three), (8, four)}
    assert sum(not r[1] for r in kept) == 1


def test_any_close_pair_shares_a_position_set():
    rng = np.random.default_rng(3)
    one = rng.integers(-2**63, 2**63 - 1, 2000)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, 4, replace=False)) for _ in one])
    other = one ^ flips
    assert close(one, other, 4).all() and close(one, ~other, 4).sum() == 0
    same = ((one ^ other).view(np.uint8).reshape(-1, 8) == 0)
    assert np.any([same[:, list(s)].all(axis=1) for s in position_sets(4)], axis=0).all()


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(*np.unique(np.minimum(rng.lognormal(3, 1.2, 4000).astype(int) + 1, 100), return_counts=True))}
    runs = plan_sequences(counts, 100).tolist()
    held = {}
    for length, many in counts.items():
        own = [r for r in runs if r[0] == length]
        for run, until in zip(own, [r[1] for r in own[1:]] + [many]):
            for i in range(until - run[1]):
                held.setdefault(run[3] + i // run[2], []).append((run[4] + i % run[2] * length, length))
    assert sum(map(len, held.values())) == sum(counts.values())
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    assert len(held) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_packed_pieces_hold_the_tokenizer_ids(spark, documents):
    import zlib
    spec = read_tokenizer()
    odd = spark.createDataFrame([(900, "İstanbul ΑΣ, it's \x01 3.14!! <|endoftext|>　é"), (901, "lang " * 5000)], "doc_id long, text string")
    texts = documents.select("doc_id", "text").union(odd)
    found = pack_documents(texts, spec, capacity=256).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_str(spec)
    for row in texts.distinct().collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = found[found.doc_id == row["doc_id"]].drop_duplicates("piece")
        assert own.length.tolist() == [len(ids[i:i + 256]) for i in range(0, len(ids), 256)]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[i:i + 256].tobytes()) for i in range(0, len(ids), 256)]
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert pack_documents(texts.limit(0), spec).count() == 0


def test_nearest_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.standard_normal((600, 16)), 5 + 0.01 * rng.standard_normal((300, 16))])
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest(table, table.where("vec_id % 20 = 10")).toPandas().sort_values(["query_id", "rank"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        similar = unit @ unit[query]
        similar[query] = -2
        best = np.lexsort((np.arange(len(unit)), -np.round(similar, 12)))[:5]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == 45
    assert found[found.query_id == 50].vec_id.tolist() == [51, 52, 53, 54, 55]
    assert nearest(table.limit(0), table).count() == 0


def test_ties_go_to_the_smallest_ids(spark):
    # Every vector has the same cosine to the query: its first number and one other are set.
    rows = [(1000, [1.0] + [0.0] * 40)] + [(i, [1.0] + [float(j == i * 7 % 40) for j in range(40)]) for i in range(40)]
    table = spark.createDataFrame(rows[::-1], "vec_id long, vector array<double>")
    found = nearest(table, table.where("vec_id = 1000")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 3, 4]


def test_every_query_gets_its_neighbours(spark):
    # Made up so that the centre of a list lies where no vector is: most vectors stand on a sphere, one query in its middle.
    rng = np.random.default_rng(5)
    around = rng.normal(size=(400, 3))
    around = np.concatenate([around / np.linalg.norm(around, axis=1, keepdims=True), np.zeros((400, 1))], axis=1)
    rows = [(i, [*map(float, v + [0, 0, 0, 0.1])]) for i, v in enumerate(around)] + [(400, [0.01, 0.0, 0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    queries = vectors.where("vec_id in (0, 7, 400)")
    for lists in (None, 6):
        found = nearest(vectors, queries, lists=lists, copies=1, probes=1).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == {0: 5, 7: 5, 400: 5}
    few = nearest(vectors.where("vec_id < 3"), queries).collect()
    assert sorted((r["query_id"], r["rank"]) for r in few) == [(0, 1), (0, 2), (7, 1), (7, 2), (7, 3), (400, 1), (400, 2), (400, 3)]
