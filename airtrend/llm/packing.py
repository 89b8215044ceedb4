"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made on that histogram, which has at most ``capacity`` entries however many
documents there are. Pieces above a third of the capacity fit at most two to a
sequence and are matched greedily, the longest with the longest that fits; the
others fill the remaining gaps best-fit. Every piece then looks its place up by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtrend.llm.storage import stored
from airtrend.llm.words import groups, ids_by_word
from airtrend.sources.tables import read_table

#: Words remembered per worker, and characters looked up together. Both only bound memory.
REMEMBERED = 350_000
GROUP_CHARS = 1 << 21
#: New words that are tokenized in one call, as one text and each by itself. A call holds all its tokens' texts and places.
TOGETHER = 20_000
ALONE = 1_000
#: Marks that the vocabulary always parts from letters before them.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORD_END = "</w>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


class WordIds:
    """Token ids of texts, as the given tokenizer file makes them.

    The vocabulary splits at white space, so what stands between two spaces has
    the same ids in every text and is tokenized once. Pickled without the
    tokenizer and the remembered words.
    """

    def __init__(self, spec: str):
        self.spec = spec
        self._start()

    def _start(self) -> None:
        self.tokenizer: Tokenizer | None = None
        self.known: dict[str, bytes] = {"": b""}
        self.ends: np.ndarray | None = None

    def __getstate__(self) -> str:
        return self.spec

    def __setstate__(self, spec: str) -> None:
        self.spec = spec
        self._start()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.spec)
        return ids_by_word(pc.replace_substring(texts, "\n", " "), self._ids_of)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a word is letters and marks, or it is tokenized alone."""
        stems, others = {}, []
        for word in words:
            if word not in self.known:
                stem = word.rstrip(MARKS)
                if stem.isalpha() and stem.lower().isalpha():
                    stems[word] = stem.lower() if stem.isascii() else stem
                else:
                    others.append(word)
        tails = {word[len(stem):] for word, stem in stems.items()}
        self._tokenize([x for x in (*others, *tails) if x not in self.known])
        self._tokenize_letters([x for x in set(stems.values()) if x not in self.known])
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]
        found = list(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:
            # Frequent words are among the latest ones.
            self.known = {"": b""} | dict(zip(words, found))
        return found

    def _tokenize(self, words: list[str]) -> None:
        for i in range(0, len(words), ALONE):
            found = self.tokenizer.encode_batch_fast(words[i:i + ALONE], add_special_tokens=False)
            self.known.update((word, np.array(e.ids, dtype="<u4").tobytes()) for word, e in zip(words[i:], found))

    def _tokenize_letters(self, words: list[str]) -> None:
        """Tokenize many words in one call, and tell them apart by the ids that end a word."""
        if self.ends is None:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        for i in range(0, len(words), TOGETHER):
            part = words[i:i + TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(cuts) == len(part):
                data = ids.tobytes()
                self.known.update(zip(part, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
            else:  # lower case can part a word in two
                self._tokenize(part)


def cut_pieces(documents: DataFrame, words: Broadcast, capacity: int, end_id: int) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and cut only those longer than ``capacity``.

    ``part`` and ``place`` number the pieces of each length within a task.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in groups(batch.column(1), GROUP_CHARS):
                ids, ends = words.value.encode_texts(pc.fill_null(texts, ""))
                rows = []
                for first, last, doc_id in zip(ends[:-1].tolist(), ends[1:].tolist(), doc_ids):
                    tokens = ids[first:last].tobytes() + end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[at:at + 4 * capacity]
                        size = len(own) // 4
                        rows.append((doc_id, piece, at // 4, size, zlib.crc32(own), part, seen[size]))
                        seen[size] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), COLUMN_TYPES)], names=COLUMN_NAMES)
                # What Arrow has freed would otherwise stay with the worker, beside the next group's.
                pa.default_memory_pool().release_unused()

    return documents.mapInArrow(cut, PIECES)


COLUMN_NAMES = [field.split()[0] for field in PIECES.split(", ")]
COLUMN_TYPES = [{"long": pa.int64(), "int": pa.int32()}[field.split()[1]] for field in PIECES.split(", ")]


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Returns runs as rows (length, first_number, per_sequence, first_sequence,
    offset), ordered by length and number: piece ``first_number + i`` of a run
    is in sequence ``first_sequence + i // per_sequence``. The number of runs
    depends on the capacity, not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    numbered = dict.fromkeys(counts, 0)
    gaps: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), smallest gap first
    used = 0

    def place(length: int, per: int, sequence: int, offset: int, pieces: int) -> None:
        runs.append((length, numbered[length], per, sequence, offset))
        numbered[length] += pieces

    left = {n: c for n, c in counts.items() if 3 * n > capacity}
    large = sorted(left)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - longest + 1) - 1
        while fits >= 0 and left[large[fits]] < (2 if large[fits] == longest else 1):
            fits -= 1
        if fits < 0:
            many, free = left[longest], capacity - longest
            place(longest, 1, used, 0, many)
            left[longest] = 0
        else:
            mate = large[fits]
            many = left[longest] // 2 if mate == longest else min(left[longest], left[mate])
            place(longest, 1, used, 0, many)
            place(mate, 1, used, longest, many)
            left[longest] -= many
            left[mate] -= many
            free = capacity - longest - mate
        if free:
            insort(gaps, (free, used, many))
        used += many

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                need = -(-todo // (capacity // length))
                gaps.append((capacity, used, need))
                used += need
            free, sequence, many = gaps.pop(at)
            # A sequence just filled has the tightest gap, so it is filled on.
            per = min(free // length, todo)
            full = min(many, todo // per)
            place(length, per, sequence, capacity - free, per * full)
            todo -= per * full
            if free > per * length:
                insort(gaps, (free - per * length, sequence, full))
            if many > full:
                insort(gaps, (free, sequence + full, many - full))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Give every piece of every document its place in a sequence.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is the end token alone. Each document is its tokens and
    ``end_id``; only one longer than ``capacity`` is cut. An empty table gives
    an empty result. Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    words = spark.sparkContext.broadcast(WordIds(tokenizer_json))
    pieces = stored(cut_pieces(documents.select(F.col("doc_id").cast("long"), "text"), words, capacity, end_id), "pieces")
    in_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # At most `capacity` rows.
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        runs, length, number = plan.value, length.to_numpy(), number.to_numpy()
        shift = np.int64(40)
        run = runs[np.searchsorted((runs[:, 0] << shift) + runs[:, 1], (length << shift) + number, side="right") - 1]
        nth = number - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + nth // run[:, 2]), pa.array(run[:, 4] + nth % run[:, 2] * length)],
                                          ["sequence_id", "offset"])

    return (pieces.join(offsets, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", placed("length", F.col("place") + F.col("before")).alias("at"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.*"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_path))


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as spec:
        return spec.read()
