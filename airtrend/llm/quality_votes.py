"""Quality of texts by the votes of similar labelled texts.

A text is a vector of hashed byte triples and of marks for repeated words. A
truncated singular value decomposition of labelled texts gives a small latent
space; the labelled vectors in it are broadcast. Every text is projected into
that space, compared with all labelled vectors in blocks, and its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.sources.tables import read_table

#: Hash buckets for byte triples; the marks for repeated words come after them.
TRIPLES = 2048
MARKS = 2
#: Bytes of a text that are hashed at once, and texts compared at once. Both only bound memory.
STEP = 1 << 20
BLOCK = 512


def term_vector(text: bytes | None) -> np.ndarray:
    """Log counts of hashed byte triples at unit length, and shares of repeated words."""
    text = text or b""
    counts = np.zeros(TRIPLES, dtype=np.int64)
    for i in range(0, len(text), STEP):
        data = np.frombuffer(text[i:i + STEP + 2], dtype=np.uint8).astype(np.uint32)
        triples = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
        counts += np.bincount(triples >> np.uint32(21), minlength=TRIPLES)
    terms = np.log1p(counts)
    words = text.split()
    again = sum(map(eq, words, words[1:])) / (len(words) + 10)  # one repeat in a short text says little
    return np.concatenate([terms / max(np.linalg.norm(terms), 1e-9), [again, float(not words)]]).astype(np.float32)


@dataclass(frozen=True)
class Voters:
    """Labelled texts in the latent space; bounded by the sample they come from."""

    scale: np.ndarray     # weight of each term
    project: np.ndarray   # terms to latent dimensions
    vectors: np.ndarray   # one unit vector per labelled text
    labels: np.ndarray
    weights: np.ndarray   # how many labelled texts each one stands for
    neighbours: int

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the neighbours' votes, for each row of term vectors."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        latent = unit(terms * self.scale @ self.project)
        similar = latent @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, near, axis=1), 0.01) ** 8 * self.weights[near]
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_voters(terms: np.ndarray, labels: np.ndarray, weights: np.ndarray, dimensions: int, neighbours: int) -> Voters:
    """Place labelled term vectors in a latent space of their main directions."""
    if not len(labels):
        return Voters(np.ones(TRIPLES + MARKS), np.zeros((TRIPLES + MARKS, 1)), np.zeros((0, 1)), labels, weights, neighbours)
    seen = (terms > 0).sum(axis=0)
    scale = np.log((1 + len(terms)) / (1 + seen)) + 0.1
    scale[TRIPLES:] = scale[:TRIPLES].mean()
    scaled = terms * scale
    # Subspace iteration: a few products instead of a full decomposition.
    basis = np.random.default_rng(0).standard_normal((scaled.shape[1], min(dimensions, len(terms))))
    for _ in range(6):
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    project = basis.astype(np.float32)
    return Voters(scale.astype(np.float32), project, unit(scaled @ project).astype(np.float32), labels.astype(np.float32),
                  weights.astype(np.float32), neighbours)


def train_voters(documents: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 64, neighbours: int = 9) -> Voters:
    """Fit on up to ``per_label`` texts of each label, chosen by a hash of their id.

    ``documents`` has doc_id and text; ``labels`` has doc_id and label (0 or 1) of
    the rows to learn from. Rows with a null label or text are left out. The bound
    keeps the broadcast small; each text weighs as many as it stands for.
    """
    spark = documents.sparkSession
    known = labels.where("label in (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [r for label in sizes for r in known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()]
    sample = spark.createDataFrame(chosen, known.schema)

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([term_vector(x.as_py()).astype(np.float16).tobytes() for x in texts], pa.binary())

    # At most twice `per_label` rows of a few kilobytes, also where an id is repeated.
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "label", terms("text").alias("terms"))
    rows = found.groupBy("doc_id", "label").agg(F.min("terms").alias("terms")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["terms"]))
    marks = np.array([r["label"] for r in rows], dtype=np.int64)
    stands_for = np.array([sizes[label] / (marks == label).sum() for label in marks.tolist()])
    vectors = np.frombuffer(b"".join(r["terms"] for r in rows), dtype=np.float16).reshape(-1, TRIPLES + MARKS).astype(np.float32)
    return fit_voters(vectors, marks, stands_for, dimensions, neighbours)


def quality_score(text: Column, voters: Voters, spark: SparkSession) -> Column:
    """Score of each text from 0 to 1, higher where label 1 is likelier.

    Null and empty texts are scored like texts without words. Without any
    labelled text every score is 0.5.
    """
    shared = spark.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for i in range(0, len(texts), BLOCK):
            out.append(shared.value.scores(np.stack([term_vector(x.as_py()) for x in texts.slice(i, BLOCK)])))
        return pa.array(np.concatenate(out))

    return score(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, for measuring accuracy on it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def learned_quality(documents: DataFrame, all_documents: DataFrame, labels: DataFrame) -> Column:
    """Quality score for ``documents``, learned from labelled rows that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality_score(documents["text"], train_voters(all_documents, known), documents.sparkSession)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learned from two thirds of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = documents.select("doc_id", learned_quality(documents, documents, labels).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
