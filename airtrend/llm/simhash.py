"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d``
of their eight bytes, so they share at least ``8 - d`` bytes at the same
positions. Fingerprints are indexed under the bytes of a few position sets,
chosen so that any ``8 - d`` positions hold one of the sets whole. Within a
posting list the shared positional bytes of each pair are counted, pairs below
the guaranteed number are dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtrend.llm.components import components
from airtrend.llm.storage import stored
from airtrend.sources.tables import read_table

#: Longer posting lists are split into blocks of about this size, and all pairs of blocks compared.
BLOCK = 4096
#: Shingles whose bits are counted at once. It only bounds memory.
COUNTED = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased, words part at ASCII white space. A bit is set if more
    than half of the shingles' hashes have it, repeats counted.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of each text as a long."""
    @F.arrow_udf("long")
    def of(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in batch], pa.int64())

    return of(text.cast("binary"))


def position_sets(shared: int) -> list[tuple[int, ...]]:
    """Few sets of byte positions, one of which lies within any ``shared`` of the eight."""
    size = max(1, shared - 1)
    left = set(combinations(range(8), shared))
    sets = []
    while left:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(x) for x in left))
        sets.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return sets


def close(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few enough bits."""
    differ = np.atleast_1d(one ^ other)
    near = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= max_bits
    return near


def list_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is connected within one posting list, one less than its members at most."""
    unseen = np.arange(len(prints))
    waiting: list[int] = []
    while len(unseen):
        if not waiting:
            waiting, unseen = [int(unseen[0])], unseen[1:]
        at = waiting.pop()
        near = close(prints[at], prints[unseen], max_bits)
        found, unseen = unseen[near], unseen[~near]
        waiting += found.tolist()
        yield np.full(len(found), at), found


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` and a ``node`` for each. Not every close
    pair is returned, but close fingerprints are always connected.
    """
    spark = prints.sparkSession
    masks = [int.from_bytes(bytes(255 * (i in s) for i in range(8)), "little", signed=True) for s in position_sets(8 - max_bits)]
    postings = prints.select("fingerprint", "node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])).alias("list"))
    shared = (postings.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("list", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    members = (postings.join(shared, "list")
               .select("list", "fingerprint", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "fingerprint", "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
                whole = int(np.searchsorted(held[0], held[0][-1])) if held.shape[1] else 0
            else:
                whole = held.shape[1]
            (lists, prints, nodes), held = held[:, :whole], held[:, whole:]
            starts = np.flatnonzero(np.diff(lists, prepend=lists[:1] - 1)) if whole else np.empty(0, np.int64)
            sizes = np.diff(starts, append=whole)
            pairs = [(np.empty(0, np.int64),) * 2]
            for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
                pairs += [(start + a, start + b) for a, b in list_links(prints[start:start + size], max_bits)]
            # Short lists are compared together, at one distance within the list after another.
            place = np.arange(whole) - np.repeat(starts, sizes)
            size = np.repeat(sizes, sizes)
            for gap in range(1, 16):
                a = np.flatnonzero((size <= 16) & (place + gap < size))
                a = a[close(prints[a], prints[a + gap], max_bits)] if len(a) else a
                pairs.append((a, a + gap))
            a, b = (nodes[np.concatenate(x)] for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(parts, "list").sortWithinPartitions("list").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links lead to. Texts without words have fingerprint zero and
    are linked like others. Rows equal in doc_id stay as many as they are; an
    empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    of_doc = stored(documents.select(F.col("doc_id").cast("long"), fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    # Copies meet in one row before anything is compared.
    prints = stored(of_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    groups = components(links(prints, max_bits))
    groups = stored(prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return of_doc.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns.

    It is the row with the smallest doc_id, and one without an id only where no
    other is left. Rows are told apart by a key of their own, so ids may be null
    or repeated. Groups are those of ``near_duplicates``.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    # Written once, as a row's key can differ when it is made again.
    rows = stored(documents.select(F.struct("*").alias("document"), place.alias("place"), fingerprints(F.col("text"), shingle).alias("fingerprint")), "rows")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("place").alias("first")).select("fingerprint", "first", F.col("first.row").alias("node")), "distinct")
    groups = components(links(prints, max_bits))
    first = prints.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    return rows.withColumn("row", F.col("place.row")).join(first.select("first.row"), "row", "left_semi").select("document.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
