"""Score texts with an interpolated n-gram model that learns from the whole corpus.

The probability of a word after another is a mixture of three estimates: how
often the pair was seen after the first word, how often the word was seen at
all, and a uniform one. The weights depend on how often the first word was seen
and are learned by expectation-maximisation on training documents whose own
counts are left out (deleted interpolation).

Texts are numbered word by word in large chunks. Each chunk asks once for the
counts of its distinct words and pairs, which are summed where they meet, and
gets them back. So a frequent word costs one row per chunk, not one per use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.storage import stored
from airtrend.llm.words import groups
from airtrend.sources.tables import read_table

#: Tokens of one chunk, and distinct words and pairs summed in one task. Both only bound memory.
CHUNK_TOKENS = 2_000_000
TASK_KEYS = 4_000_000
GROUP_CHARS = 1 << 22
#: What a document is to the model: counted, used to learn the weights, or only scored.
COUNTED, TUNING, SCORED = 0, 1, 2
#: Tokens that every class of contexts is assumed to have seen besides its own, at the weights of all classes.
#: They keep an estimate from losing all weight where the tuning texts never needed it.
ASSUMED = 20
#: Stands for a missing id while documents are packed.
NO_ID = -(1 << 63)
#: The token after the last word; also the context of the first.
END = np.uint64(0x9E3779B97F4A7C15)

CHUNKS = "chunk long, role int, n_tokens long, doc_ids binary, ends binary, tokens binary, words binary"
REQUESTS = "bucket int, chunk long, role int, pairs boolean, keys binary, counts binary"
REPLIES = "chunk long, role int, pairs boolean, bucket int, total binary, counted binary, n_types long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of whole numbers, like bytes of all numbers together."""
    raw = np.ascontiguousarray(values, dtype="<i8")
    return len(raw).to_bytes(8, "little") + pa.compress(raw.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").ravel()


def pair_keys(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit key for each token with the one before it; the end comes before the first."""
    own = words[tokens]
    before = np.concatenate([[END], own[:-1]])
    mixed = (before * np.uint64(0xD6E8FEB86659FD93) + own) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)


def to_chunks(documents: DataFrame) -> DataFrame:
    """Number the words of ``documents`` (doc_id, text, role), many documents to a row."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple[int, np.ndarray]]] = {role: [] for role in (COUNTED, TUNING, SCORED)}
        sizes = dict.fromkeys(held, 0)

        def chunk(role: int) -> pa.RecordBatch:
            nonlocal made
            made += 1
            ids, hashes = zip(*held[role])
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            row = (made, role, len(tokens), packed(np.array(ids)), packed(np.array([len(h) for h in hashes])), packed(tokens),
                   packed(np.diff(words.view(np.int64), prepend=0)))
            held[role], sizes[role] = [], 0
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        names = [c.split()[0] for c in CHUNKS.split(", ")]
        kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
        schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CHUNKS.split(", ")])
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())
            for texts in groups(batch.column(1), GROUP_CHARS):
                parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
                distinct = parts.flatten().dictionary_encode()
                hashes = pd.util.hash_array(np.array(distinct.dictionary.to_pylist(), dtype=object), categorize=False)
                full = pc.not_equal(distinct.dictionary, "").to_numpy(zero_copy_only=False)
                codes = distinct.indices.to_numpy()
                offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
                for first, last, (doc_id, role) in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows):
                    own = codes[first:last]
                    held[role].append((doc_id, np.append(hashes[own[full[own]]], END)))
                    sizes[role] += last - first + 1
                    if sizes[role] >= CHUNK_TOKENS:
                        yield chunk(role)
        for role in held:
            if held[role]:
                yield chunk(role)

    return documents.mapInArrow(number, CHUNKS)


def read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and the numbered tokens of a chunk."""
    return np.cumsum(unpacked(row["words"])).view(np.uint64), unpacked(row["tokens"])


def requests(chunks: DataFrame, bits: int) -> DataFrame:
    """One row per chunk and key range: the distinct keys and how often the chunk has them."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = read_chunk(row)
                for pairs, keys, counts in ((False, words, np.bincount(tokens, minlength=len(words))),
                                            (True, *np.unique(pair_keys(words, tokens), return_counts=True))):
                    order = np.argsort(keys, kind="stable")
                    keys, counts = keys[order], counts[order]
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    found = [(i, row["chunk"], row["role"], pairs, packed(np.diff(keys[a:b].view(np.int64), prepend=0)), packed(counts[a:b]))
                             for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                        names=["bucket", "chunk", "role", "pairs", "keys", "counts"])

    return chunks.select("chunk", "role", "tokens", "words").mapInArrow(ask, REQUESTS)


def answer(asked: pa.Table) -> pa.Table:
    """Sum the counts of one key range over all chunks, and tell each chunk those of its keys."""
    rows = asked.to_pylist()
    for row in rows:
        row["keys"] = np.cumsum(unpacked(row["keys"])).view(np.uint64)
    learned = [row for row in rows if row["role"] != SCORED]
    keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *(row["keys"] for row in learned)]), return_inverse=True)
    sums = {role: np.zeros(len(keys) + 1, dtype=np.int64) for role in (COUNTED, TUNING)}
    start = 0
    for row in learned:
        own = at[start:start + len(row["keys"])]
        sums[row["role"]][own] += unpacked(row["counts"])
        start += len(own)
    total, out = sums[COUNTED] + sums[TUNING], []
    for i, row in enumerate(rows):
        own = np.searchsorted(keys, row["keys"])
        if len(keys):
            own[keys[np.minimum(own, len(keys) - 1)] != row["keys"]] = len(keys)  # never counted
        out.append({"chunk": row["chunk"], "role": row["role"], "pairs": row["pairs"], "bucket": row["bucket"], "total": packed(total[own]),
                    "counted": packed(sums[COUNTED][own]) if row["role"] == TUNING else None,
                    "n_types": len(keys) if i == 0 and not row["pairs"] else 0})
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("chunk", pa.int64()), ("role", pa.int32()), ("pairs", pa.bool_()), ("bucket", pa.int32()), ("total", pa.binary()),
        ("counted", pa.binary()), ("n_types", pa.int64())]))


def token_counts(chunk: dict, replies: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a chunk: the count of its pair, of the token before it, and its own."""
    words, tokens = read_chunk(chunk)
    rows = sorted(replies.select(["pairs", "bucket", column]).to_pylist(), key=lambda r: (r["pairs"], r["bucket"]))
    of_words, of_pairs = (np.concatenate([unpacked(r[column]) for r in rows if r["pairs"] == pairs]) for pairs in (False, True))
    own = of_words[tokens]
    at_end = of_words[np.searchsorted(words, END)]
    return of_pairs[np.unique(pair_keys(words, tokens), return_inverse=True)[1]], np.concatenate([[at_end], own[:-1]]), own


def context_class(count: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share their weights: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(count.astype(np.float64))[1]


def estimates(pair: np.ndarray, before: np.ndarray, own: np.ndarray, n: int, types: int) -> np.ndarray:
    """The three estimates that are mixed, one row each."""
    return np.stack([pair / np.maximum(before, 1), own / max(n, 1), np.full(len(own), 1 / (types + 1))])


def learn_weights(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixture weights per context class by expectation-maximisation.

    ``cells`` has context, p2, p1, p0 and n: how many held-out tokens had about
    these estimates. Each class starts from the weights of all classes together,
    which count like ``ASSUMED`` further tokens.
    """
    def fitted(own: pd.DataFrame, start: np.ndarray) -> np.ndarray:
        p, n, w = own[["p2", "p1", "p0"]].to_numpy(), own.n.to_numpy()[:, None], start
        for _ in range(rounds if len(own) else 0):
            share = p * w
            w = ((n * share / share.sum(axis=1, keepdims=True)).sum(axis=0) + ASSUMED * start) / (n.sum() + ASSUMED)
        return w

    overall = fitted(cells, np.full(3, 1 / 3))
    # Nothing is known after a word that was never seen.
    alone = overall * (0, 1, 1) / overall[1:].sum()
    return np.stack([fitted(cells[cells.context == context], overall if context else alone) for context in range(65)])


def score_texts(documents: DataFrame, trains: Column) -> DataFrame:
    """Log10 probability of each text under the model and under single words alone.

    ``documents`` has doc_id and text; ``trains`` says which rows the model learns
    from. Null and empty texts are the end token alone; ids may be null or repeated. Returns doc_id,
    n_tokens, n_known, train_tokens, base_score and score; an empty table gives
    an empty result, and without any training rows all tokens are unknown.
    """
    spark = documents.sparkSession
    role = F.when(~trains, SCORED).when(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0, TUNING).otherwise(COUNTED)
    chunks = stored(to_chunks(documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", role.cast("int").alias("role"))), "chunks")
    sizes = {r["role"]: r["n"] for r in chunks.groupBy("role").agg(F.sum("n_tokens").alias("n")).collect()}
    n_counted, n = sizes.get(COUNTED, 0), sizes.get(COUNTED, 0) + sizes.get(TUNING, 0)
    bits = max(0, (sum(sizes.values()) // TASK_KEYS).bit_length())
    asked = requests(chunks, bits).repartition(max(2 << bits, int(spark.conf.get("spark.sql.shuffle.partitions"))), "bucket", "pairs")
    replies = stored(asked.groupBy("bucket", "pairs").applyInArrow(answer, REPLIES), "replies")
    types = replies.agg(F.coalesce(F.sum("n_types"), F.lit(0))).first()[0]

    def cells(chunk: pa.Table, own: pa.Table) -> pa.Table:
        pair, before, word = token_counts(chunk.to_pylist()[0], own, "counted")
        p2, p1, _ = estimates(pair, before, word, n_counted, types)
        frame = pd.DataFrame({"context": context_class(before), "p2": p2, "p1": p1, "n": 1})
        with np.errstate(divide="ignore"):
            fine = [np.maximum(np.round(4 * np.log2(frame[p])), -400).astype(int) for p in ("p2", "p1")]
        out = frame.groupby([frame.context, *(f.rename(f"q{i}") for i, f in enumerate(fine))]).agg(p2=("p2", "sum"), p1=("p1", "sum"), n=("n", "sum"))
        return pa.Table.from_pandas(out.reset_index(), preserve_index=False).cast(pa.schema(
            [("context", pa.int32()), ("q0", pa.int32()), ("q1", pa.int32()), ("p2", pa.float64()), ("p1", pa.float64()), ("n", pa.int64())]))

    tuning = F.col("role") == TUNING
    held_out = (chunks.where(tuning).groupBy("chunk").cogroup(replies.where(tuning).groupBy("chunk"))
                .applyInArrow(cells, "context int, q0 int, q1 int, p2 double, p1 double, n long")
                .groupBy("context", "q0", "q1").agg(F.sum("p2").alias("p2"), F.sum("p1").alias("p1"), F.sum("n").alias("n")))
    # Bounded by the grid of rounded estimates, not by the corpus.
    grid = pd.DataFrame([r.asDict() for r in held_out.collect()], columns=["context", "q0", "q1", "p2", "p1", "n"])
    weights = learn_weights(grid.assign(p2=grid.p2 / grid.n, p1=grid.p1 / grid.n, p0=1 / (types + 1)))

    def scores(chunk: pa.Table, own: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        pair, before, word = token_counts(row, own, "total")
        mixed = (estimates(pair, before, word, n, types) * weights[context_class(before)].T).sum(axis=0)
        lengths = unpacked(row["ends"])
        starts = np.cumsum(lengths) - lengths
        per_doc = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (n + types + 1)), np.log10(mixed))]
        return pa.Table.from_arrays([pa.array(x) for x in (unpacked(row["doc_ids"]), lengths, *per_doc)],
                                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(scores, SCORES)
            .withColumns({"doc_id": F.nullif("doc_id", F.lit(NO_ID)), "train_tokens": F.lit(n).cast("long")}))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from those whose id's checksum is not 2 modulo 7."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
