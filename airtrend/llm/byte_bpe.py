"""Byte-level BPE: text to token ids and back.

A text is split by a pattern, and every piece is merged on its own. Pieces that
were not seen before are merged together in numpy matrices: one row per piece,
rows of similar length in one matrix. In each round every row merges its
leftmost pair of lowest rank, so every row shrinks by one column and the matrix
is compacted by a mask. Pair ranks come from a hash table held in two arrays.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.words import groups, ids_by_word
from airtrend.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces up to these many bytes share a matrix; longer ones are merged with a heap.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
#: Cells of one matrix, and pieces remembered per worker. Both only bound memory.
MATRIX_CELLS = 1 << 20
REMEMBERED = 300_000
#: Characters of text whose pieces are looked up together.
GROUP_CHARS = 1 << 22

#: Finds a space with white space before it and white space or the end after it.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)").search
#: A character that no text should hold; it marks a part with no space before it.
FIRST = "\ufdd0"

NO_RANK = np.int32(2**31 - 1)


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        keys = (left.astype(np.int64) << 32) | right
        values = merged.astype(np.int32)
        self.probes = 0
        while len(keys):
            at = self._slot(keys, self.probes)
            free = self.keys[at] == -1
            # Of several pairs that want one free slot, the last written stays.
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or NO_RANK where the pair has none."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        out = np.full(len(keys), NO_RANK, dtype=np.int32)
        open_ = np.arange(len(keys))
        for probe in range(self.probes):
            at = self._slot(keys[open_], probe)
            found = self.keys[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (found != -1)]
            if not len(open_):
                break
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings.

    A token's rank is its id. Pickled without the remembered pieces, so it can
    be broadcast; its size is bounded by the vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.pairs = PairTable(left, right, merged)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.known: dict[str, bytes] = {}
        self.decimals = [b"%d" % i for i in range(len(self.tokens))]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "known", "decimals")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Read a rank file: a base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encode_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as int32; a null text is empty."""
        for group in groups(texts, GROUP_CHARS):
            own = [text or "" for text in group.to_pylist()]
            # Between single spaces a text is split alike wherever the part stands: no
            # match crosses a space unless that space lies within longer white space.
            by_word = [self.pattern == SPLIT_PATTERN and FIRST not in t and not INNER_SPACE(t) for t in own]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            plain = pa.array([FIRST + t for t, ok in zip(own, by_word) if ok], pa.string())
            ids, ends = ids_by_word(plain, self._ids_of)
            spans = zip(ends[:-1].tolist(), ends[1:].tolist())
            for text, ok in zip(own, by_word):
                if ok:
                    first, last = next(spans)
                    yield ids[first:last]
                else:
                    yield np.frombuffer(b"".join(self._ids_of([FIRST + x for x in self.split(text)])), dtype=np.int32)

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        self._learn([chunk for chunk in chunks if chunk not in self.known])
        return list(map(self.known.__getitem__, chunks))

    def _learn(self, chunks: list[str]) -> None:
        flat: list[str] = []
        ends = [0]
        for chunk in chunks:
            flat += self.split(chunk[1:] if chunk[:1] == FIRST else " " + chunk)
            ends.append(len(flat))
        pieces = list(set(flat))
        encoded = [p.encode("utf-8", "surrogatepass") for p in pieces]
        ids: dict[str, bytes] = {}
        by_width: dict[int, list[int]] = {w: [] for w in WIDTHS}
        for i, (piece, data) in enumerate(zip(pieces, encoded)):
            whole = self.ranks.get(data)
            if whole is not None:
                ids[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(data) > WIDTHS[-1]:
                ids[piece] = self._merge_long(data)
            else:
                by_width[WIDTHS[bisect_left(WIDTHS, len(data))]].append(i)
        for width, items in by_width.items():
            step = MATRIX_CELLS // width
            for i in range(0, len(items), step):
                part = items[i:i + step]
                ids.update(zip([pieces[k] for k in part], self._merge_matrix([encoded[k] for k in part], width)))
        found = list(map(ids.__getitem__, flat))
        self.known.update(zip(chunks, [found[a] if b == a + 1 else b"".join(found[a:b]) for a, b in pairwise(ends)]))

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.of_byte[data], -1)
        merged = self._pair_ranks(ids)
        rows = np.arange(len(pieces))
        out: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = merged.argmin(axis=1)  # the leftmost of equal ranks
            best = merged[np.arange(len(rows)), at]
            done = best == NO_RANK
            if done.any():
                for row, line in zip(rows[done], ids[done]):
                    out[row] = line[:lengths[row]].tobytes()
                rows, ids, merged, at, best = (x[~done] for x in (rows, ids, merged, at, best))
                if not len(rows):
                    break
            line = np.arange(len(rows))
            ids[line, at] = best
            keep = np.ones(ids.shape, dtype=bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            # The merged pair's own rank goes; its two neighbours are looked up again.
            keep = np.ones(merged.shape, dtype=bool)
            keep[line, at] = False
            merged = merged[keep].reshape(len(rows), -1)
            lengths[rows] -= 1
            for shift in (-1, 0):
                left = at + shift
                ok = (left >= 0) & (left < merged.shape[1])
                merged[line[ok], left[ok]] = self._ranks_at(ids, line[ok], left[ok])
            if not merged.shape[1]:
                merged = np.full((len(rows), 1), NO_RANK, dtype=np.int32)
        return out

    def _pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        left, right = ids[:, :-1].ravel(), ids[:, 1:].ravel()
        out = np.full(len(left), NO_RANK, dtype=np.int32)
        both = right >= 0
        out[both] = self.pairs.merged(left[both], right[both])
        return out.reshape(len(ids), -1)

    def _ranks_at(self, ids: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        left, right = ids[rows, at], ids[rows, at + 1]
        out = np.full(len(left), NO_RANK, dtype=np.int32)
        both = right >= 0
        out[both] = self.pairs.merged(left[both], right[both])
        return out

    def _merge_long(self, data: bytes) -> bytes:
        """The same merges for one long piece, in n log n steps."""
        ranks, parts = self.ranks, [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(ranks[p + q], i, len(p) + len(q)) for i, (p, q) in enumerate(zip(parts, parts[1:])) if p + q in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, size = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(parts) or len(parts[i]) + len(parts[j]) != size or ranks.get(parts[i] + parts[j]) != rank:
                continue  # one side has been merged since
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts):
                    both = parts[a] + parts[after[a]]
                    if both in ranks:
                        heapq.heappush(heap, (ranks[both], a, len(both)))
        return np.array([ranks[p] for p in parts if p], dtype=np.int32).tobytes()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of the ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


def token_ids(text: Column, codec: Broadcast) -> Column:
    """Ids of each text as ``array<int>``; null texts give an empty array."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = list(codec.value.encode_texts(batch))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decoded(ids: Column, codec: Broadcast) -> Column:
    """The bytes that each array of ids stands for; cast to string for text."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([codec.value.decode(x.as_py() or ()) for x in batch], pa.binary())

    return decode(ids)


def round_trip(text: Column, codec: Broadcast) -> Column:
    """Digest of each text's ids and of the bytes decoded from them.

    Struct of ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256``. The ids of one text at a time are held, never a batch.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec.value
        for batch in batches:
            rows = []
            for ids in bpe.encode_texts(batch):
                ids = ids.tolist()
                rows.append((len(ids), hashlib.sha256(b",".join(map(bpe.decimals.__getitem__, ids))).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            count, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(count, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def byte_bpe_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of both directions.

    Null texts count as empty: no tokens, and the digests of an empty string.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = spark.sparkContext.broadcast(ByteBpe.from_file(path))
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", round_trip(F.col("text"), codec).alias("r")).select("doc_id", "r.*")
