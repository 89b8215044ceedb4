"""Approximate nearest neighbours by cosine, with balanced posting lists.

A bounded sample is halved again and again, which gives lists of equal size and
their centroids. Every vector goes to its nearest list, and to others whose
centroid is almost as near, so that vectors at a boundary are found from either
side. Centroids are searched through a graph in memory. A query reads the lists
whose distance is within a ratio of the nearest one's. If they hold too few
vectors for it, it reads all lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrend.llm.storage import stored
from airtrend.sources.tables import read_table

#: Vectors and queries that one task compares at most, on average. They only bound memory.
LIST_BLOCK = 20_000
QUERY_BLOCK = 5_000

#: Pairs whose scores are computed at once. It only bounds memory.
PAIR_BLOCK = 1 << 15
#: Cosines that differ by less may be equal before rounding.
ROUNDING = 1e-12

#: Sampled vectors that a list's centroid stands for at least; fewer say little about their surroundings.
SMALLEST = 64
#: Centroids that a search keeps at least while it moves through the graph.
BEAM = 32


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class Centroids:
    """Centres of the posting lists and the graph that links each to its nearest others."""

    centres: np.ndarray
    near: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, links: int = 12) -> "Centroids":
        lists = min(lists, len(sample) // SMALLEST)
        parts = [np.arange(len(sample))]
        while len(parts) < lists and len(parts[0]) > 1:
            halves = []
            for part in parts:
                own = sample[part] - sample[part].mean(axis=0)
                along = np.random.default_rng(len(part)).standard_normal(sample.shape[1])
                for _ in range(8):  # towards the direction in which the part is widest
                    along = own.T @ (own @ along)
                    along /= max(np.linalg.norm(along), 1e-300)
                order = part[np.argsort(own @ along, kind="stable")]
                halves += [order[:len(order) // 2], order[len(order) // 2:]]
            parts = [p for p in halves if len(p)]
        centres = np.stack([sample[p].mean(axis=0) for p in parts])
        near = np.argsort(((centres[:, None] - centres) ** 2).sum(axis=2), axis=1, kind="stable")[:, 1:links + 1]
        # Halving put related lists side by side: a step at each level keeps all within reach.
        own = np.arange(len(parts))[:, None]
        across = own ^ (1 << np.arange(max(1, len(parts).bit_length() - 1)))
        return cls(centres, np.concatenate([near, np.where(across < len(parts), across, own)], axis=1))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centres found for each vector and their distances, nearest first.

        The search begins at centres spread over the graph and moves to the
        neighbours of the best found so far until nothing nearer turns up.
        """
        beam = min(max(width, BEAM), len(self.centres))
        start = np.linspace(0, len(self.centres) - 1, beam).astype(int)
        best = np.tile(start, (len(vectors), 1))
        while True:
            seen = np.zeros((len(vectors), len(self.centres)), dtype=bool)
            np.put_along_axis(seen, best, True, axis=1)
            np.put_along_axis(seen, self.near[best].reshape(len(vectors), -1), True, axis=1)
            row, centre = np.nonzero(seen)
            distance = np.full(seen.shape, np.inf)
            distance[row, centre] = np.linalg.norm(vectors[row] - self.centres[centre], axis=1)
            found = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            if (found == best).all():
                return found[:, :width], np.take_along_axis(distance, found, axis=1)[:, :width]
            best = found


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def with_lists(vectors: DataFrame, centroids: Centroids, width: int, ratio: float) -> DataFrame:
    """Add to each row of ``vectors`` (vec_id, vector) the ``lists`` within ``ratio`` of its nearest."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(column), 256):
            part = column.slice(i, 256)
            found, distance = shared.value.search(unit(matrix(part)), width)
            keep = distance <= ratio * distance[:, :1]
            out += [own[k].tolist() for own, k in zip(found, keep)]
        return pa.array(out, pa.list_(pa.int32()))

    return vectors.withColumn("lists", lists("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int | None = None, sample_rows: int = 20_000,
            copies: int = 4, boundary: float = 1.03, probes: int = 48, spread: float = 1.25) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each query by cosine, the query's own row left out.

    Both have vec_id and vector (array of numbers). Vectors that are null, zero,
    hold a null or a number that is not finite, or have another length than most
    take no part. Ties go to the smaller vec_id. By default the number of ``lists``
    grows with the root of the table. They are laid out on ``sample_rows`` different
    vectors, more if there are many lists, but hold all. Every query gets ``k``
    rows, or all candidates if there are fewer. Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    usable = (F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0))
    # Single precision stays as it is on the way to the tasks, at half the bytes.
    kind = "array<float>" if {df.schema["vector"].dataType.simpleString() for df in (vectors, queries)} == {"array<float>"} else "array<double>"
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("vector").cast(kind)).where(usable) for df in (vectors, queries))
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], RESULT)
    vectors, queries = (df.where(F.size("vector") == size["size"]) for df in (vectors, queries))
    # Of equal vectors only the smallest ids can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1), "vectors")
    different = distinct.where("copy = 1").select("vector")
    lists = lists or isqrt(different.count()) // 2
    sample = different.orderBy(F.xxhash64("vector")).limit(max(sample_rows, SMALLEST * lists)).collect()
    centroids = Centroids.fit(unit(np.array([r["vector"] for r in sample])), lists)

    # Lists are searched once, though they are both counted and compared.
    listed = stored(with_lists(distinct.drop("copy"), centroids, copies, boundary), "listed")

    def list_sizes(df: DataFrame) -> dict[int, int]:
        return {r["list"]: r["count"] for r in df.select(F.explode("lists").alias("list")).groupBy("list").count().collect()}

    listed_sizes = list_sizes(listed)

    def blocks_for(asked: DataFrame) -> DataFrame:
        """Large lists are split on both sides, and every block of queries meets every block of vectors."""
        sizes = list_sizes(asked)
        return spark.createDataFrame([(i, n // LIST_BLOCK + 1, sizes.get(i, 0) // QUERY_BLOCK + 1) for i, n in listed_sizes.items()],
                                     "list int, of_listed int, of_asked int")

    def blocked(df: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
        return (df.withColumn("list", F.explode("lists")).join(F.broadcast(blocks), "list")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"of_{own}")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"of_{other}") - 1)))
                .select("list", "listed", "asked", "vec_id", "vector").groupBy("list", "listed", "asked"))

    def compare(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        out: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids) and len(query_ids):
            own, asked = (matrix(t["vector"].combine_chunks()) for t in (rows, queries))
            lengths, asked_lengths = np.linalg.norm(own, axis=1), np.linalg.norm(asked, axis=1)
            order = np.argsort(ids, kind="stable")
            ids, own, lengths = ids[order], own[order], lengths[order]
            directions = (own / lengths[:, None]).T
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            # One more than asked for, as the query's own row may be among them.
            nth = max(0, len(starts) - k - 1)
            for i in range(0, len(asked), 256):
                similar = (asked[i:i + 256] / asked_lengths[i:i + 256, None]) @ directions
                of_id = similar if len(starts) == len(ids) else np.maximum.reduceat(similar, starts, axis=1)
                least = np.partition(of_id, nth, axis=1)[:, nth]
                # All that tie with the last one compete, so that the smallest ids win.
                query, at = np.nonzero(similar >= least[:, None] - ROUNDING)
                query += i
                # The same pair gets the same score in every list.
                score = np.concatenate([(asked[q] * own[v]).sum(axis=1) / (asked_lengths[q] * lengths[v])
                                        for q, v in ((query[j:j + PAIR_BLOCK], at[j:j + PAIR_BLOCK]) for j in range(0, len(at), PAIR_BLOCK))])
                found = ids[at]
                first = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1])))
                query, found, score = query[first], found[first], np.maximum.reduceat(score, first)
                other = found != query_ids[query]
                query, found, score = query[other], found[other], score[other]
                order = np.lexsort((found, -score, query))
                query, found, score = query[order], found[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                out.append((query_ids[query[best]], found[best], score[best]))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out))})

    def best_of(asked: DataFrame) -> DataFrame:
        blocks = blocks_for(asked)
        pairs = (blocked(listed, blocks, "listed", "asked").cogroup(blocked(asked, blocks, "asked", "listed"))
                 .applyInArrow(compare, "query_id long, vec_id long, score double")
                 .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return stored(ranked.select("query_id", "rank", "vec_id", "score"), "found")

    asked = stored(with_lists(queries, centroids, probes, spread), "asked")
    found = best_of(asked)
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    lacking = asked.join(served, "vec_id", "left_anti")
    if lacking.isEmpty():
        return found
    every = F.array(*[F.lit(i) for i in sorted(listed_sizes)])
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(best_of(lacking.withColumn("lists", every)))


RESULT = "query_id long, rank int, vec_id long, score double"


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest embeddings for every fiftieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
