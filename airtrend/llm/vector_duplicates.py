"""Near-duplicate vectors: all pairs within one label whose cosine reaches a threshold.

Vectors are compared in tiles. Each vector is rounded to one byte per entry, and
the length of what rounding took away is kept with it. From the product of two
rounded vectors and these two errors follow limits that the true cosine lies
between. Only where the threshold lies between them too is a pair computed in
full precision.

Tiles hold only what can be close. Space is cut into cells round sampled centres.
A pair within the threshold lies in one cell, or both lie next to the border of
their cells, so a vector visits just the cells whose border is near enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.components import components
from airtrend.llm.storage import stored
from airtrend.sources.tables import read_table

#: Vectors on one side of a tile on average, and rows of a tile that are multiplied at once.
TILE = 2048
ROWS = 256
#: Pairs computed in full precision at once. It only bounds memory.
PAIRS = 1 << 15
#: Sampled vectors for each centre.
PER_CENTRE = 32
#: What rounding in double precision can add to a limit.
SLACK = 1e-9

FOUND = "a long, b long, n long"


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def rounded(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of unit vectors as one-byte numbers, their scale, and the length of the error made."""
    scale = np.abs(directions).max(axis=1) / 127
    codes = np.rint(directions / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(directions - codes * scale[:, None], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows of one-byte numbers.

    Sums of 1,024 products of such numbers are below 2 ** 24 and so exact in
    single precision, which processors multiply fastest.
    """
    out = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], 1024):
        out += a[:, i:i + 1024].astype(np.float32) @ b[:, i:i + 1024].astype(np.float32).T
    return out


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """For each row of ``a`` and each row of ``b``, whether their cosine is at least ``threshold``."""
    one, other = unit(a), unit(b)
    (codes_a, scale_a, error_a), (codes_b, scale_b, error_b) = rounded(one), rounded(other)
    out = np.zeros((len(a), len(b)), dtype=bool)
    for i in range(0, len(a), ROWS):
        rows = slice(i, i + ROWS)
        about = products(codes_a[rows], codes_b) * scale_a[rows, None] * scale_b
        off = error_a[rows, None] + error_b + error_a[rows, None] * error_b + SLACK
        out[rows] = about - off >= threshold
        open_a, open_b = np.nonzero((about + off >= threshold) & ~out[rows])
        for j in range(0, len(open_a), PAIRS):
            x, y = open_a[j:j + PAIRS] + i, open_b[j:j + PAIRS]
            lengths = np.linalg.norm(a[x], axis=1) * np.linalg.norm(b[y], axis=1)
            out[x, y] = (a[x] * b[y]).sum(axis=1) / lengths >= threshold
    return out


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few links that connect the same nodes as the symmetric matrix ``linked``."""
    unseen = linked.any(axis=1)
    while unseen.any():
        waiting = [int(unseen.argmax())]
        unseen[waiting[0]] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(linked[at] & unseen)
            unseen[found] = False
            waiting += found.tolist()
            yield from ((at, i) for i in found.tolist())


def centres_of(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` centres of groups of the sampled unit vectors; a few rounds of averaging."""
    centres = sample[:count].copy()
    for _ in range(5):
        nearest = np.concatenate([(centres ** 2).sum(axis=1) - 2 * part @ centres.T for part in np.array_split(sample, -(-len(sample) // 4096))]).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=count)
        np.add.at(sums, nearest, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def cells(vectors: Column, centres: np.ndarray, threshold: float, spark: SparkSession) -> Column:
    """The cell each vector lies in, then the later cells in which a vector near it can lie.

    The nearer centre decides the cell, so two cells part at the plane midway
    between their centres. Vectors on either side of it are no closer to each other
    than each is to the plane.
    """
    shared = spark.sparkContext.broadcast(centres)
    reach = sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    @F.arrow_udf("array<int>")
    def of(column: pa.Array) -> pa.Array:
        own, out = shared.value, []
        apart = np.linalg.norm(own[:, None] - own, axis=2)
        for i in range(0, len(column), 1024):
            part = column.slice(i, 1024)
            if (np.diff(part.offsets.to_numpy()) != own.shape[1]).any():
                # Vectors of another length than the sampled ones share one cell.
                out += of_each(part, own, apart)
            else:
                out += placed(unit(matrix(part)), own, apart)
        return pa.array(out, pa.list_(pa.int32()))

    def placed(directions: np.ndarray, own: np.ndarray, apart: np.ndarray) -> list[list[int]]:
        squares = 1 + (own ** 2).sum(axis=1) - 2 * directions @ own.T
        home = squares.argmin(axis=1)
        close = squares - squares[np.arange(len(home)), home][:, None] <= 2 * reach * apart[home] + SLACK
        close &= np.arange(len(own)) > home[:, None]
        return [[h, *np.flatnonzero(c).tolist()] for h, c in zip(home.tolist(), close)]

    def of_each(part: pa.Array, own: np.ndarray, apart: np.ndarray) -> list[list[int]]:
        return [placed(unit(matrix(one)), own, apart)[0] if len(one[0]) == own.shape[1] else [0] for one in (part.slice(k, 1) for k in range(len(part)))]

    return of(vectors)


def compare(threshold: float):
    """Links and link counts within one tile: rows on side 1 against those on side 2, or all against all."""
    def tile(rows: pa.Table) -> pa.Table:
        side, nodes, copies = (rows[c].to_numpy() for c in ("side", "node", "copies"))
        vectors = matrix(rows["vector"].combine_chunks())
        one, other = (np.flatnonzero(side == s) for s in (1, 2))
        linked = np.zeros((len(side), len(side)), dtype=bool)
        if len(other) and len(one):
            found = similar(vectors[one], vectors[other], threshold)
            linked[np.ix_(one, other)] = found
            linked[np.ix_(other, one)] = found.T
        elif (side == 0).all():
            linked = similar(vectors, vectors, threshold)
            linked |= linked.T
            np.fill_diagonal(linked, False)
        at = np.flatnonzero(linked.any(axis=1))
        counts = np.array([copies[linked[i]].sum() for i in at], dtype=np.int64)
        links = np.array(list(forest(linked)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": np.concatenate([nodes[at], nodes[links[:, 0]]]),
                         "b": pa.concat_arrays([pa.nulls(len(at), pa.int64()), pa.array(nodes[links[:, 1]])]),
                         "n": np.concatenate([counts, np.zeros(len(links), np.int64)])})

    return tile


def tiles(nodes: DataFrame) -> DataFrame:
    """Spread ``nodes`` (label, size, cells, node, copies, vector) over tiles of bounded size.

    Large cells are cut into blocks. Every block of a cell's own vectors meets
    itself, each other one, and every block of visitors.
    """
    placed = nodes.select("label", "size", F.posexplode("cells").alias("visit", "cell"), "node", "copies", "vector").withColumn("visit", F.col("visit") > 0)
    blocks = placed.groupBy("label", "size", "cell").agg(F.count_if(~F.col("visit")).alias("own"), F.count_if("visit").alias("visiting"))
    blocks = blocks.where("own > 0").select("label", "size", "cell", *[F.ceil(F.col(c) / TILE).cast("int").alias(c) for c in ("own", "visiting")])
    rows = placed.join(blocks, ["label", "size", "cell"])
    block = F.pmod(F.xxhash64("node"), F.when(F.col("visit"), F.col("visiting")).otherwise(F.col("own"))).cast("int")

    def upto(column: str) -> Column:
        return F.when(F.col(column) > 0, F.sequence(F.lit(0), F.col(column) - 1)).otherwise(F.array().cast("array<int>"))

    def place(first: Column, second: Column, side: Column) -> Column:
        return F.struct(first.cast("int").alias("first"), second.cast("int").alias("second"), side.cast("int").alias("side"))

    mine = F.col("block")
    with_own = F.transform(upto("own"), lambda x: place(F.least(x, mine), F.greatest(x, mine), F.when(x == mine, 0).when(mine < x, 1).otherwise(2)))
    # Blocks of visitors have negative numbers.
    with_visitors = F.transform(upto("visiting"), lambda x: place(-1 - x, mine, F.lit(2)))
    visits = F.transform(upto("own"), lambda x: place(-1 - mine, x, F.lit(1)))
    spread = rows.withColumn("block", block).withColumn("at", F.explode(F.when(F.col("visit"), visits).otherwise(F.concat(with_own, with_visitors))))
    return spread.select("label", "size", "cell", "at.*", "node", "copies", "vector")


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, label and vector (array of numbers); other columns are
    ignored. Rows whose label or vector is null, or whose vector is zero or holds
    a null or a number that is not finite, link with nothing; nor do vectors of
    different lengths. Copies are compared once and count as links of each other.
    Returns one row per row of ``vectors``: vec_id, n_links, component_id (the
    smallest vec_id that links lead to) and kept (whether that is its own).
    """
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
              & F.exists("vector", lambda x: x != 0))
    usable = F.coalesce(usable, F.lit(False))
    rows = vectors.select("vec_id", "label", "vector")
    groups = rows.where(usable).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    # Written once, as a number can differ when it is made again.
    groups = stored(groups.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "distinct")

    size = groups.groupBy("size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if size is None:
        none = F.lit(0).cast("long")
        return rows.select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Cells grow with the root of the table, and so does the sample that lays them out.
    count = max(1, isqrt(size["n"]) // 4)
    sample = groups.where(F.col("size") == size["size"]).orderBy(F.xxhash64("node")).limit(count * PER_CENTRE).select("vector").collect()
    centres = centres_of(unit(np.array([r["vector"] for r in sample], dtype=np.float64)), min(count, len(sample)))

    placed = groups.withColumn("cells", cells(F.col("vector"), centres, threshold, spark))
    found = stored(tiles(placed).groupBy("label", "size", "cell", "first", "second").applyInArrow(compare(threshold), FOUND), "found")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    joined = groups.select("label", "vector", "node", "copies", "first").join(counts, "node", "left").join(
        components(found.where("b is not null").select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = stored(joined, "joined")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    known = joined.join(least, "component").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    back = rows.join(known, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return back.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, label by label."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector")))
