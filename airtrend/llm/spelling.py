"""Group spelling variants: words one edit apart, with a frequent form as their head.

Words are looked up through an index of grams of variable length. A gram that
occurs too often is extended by the next letter until it is rare or has the
greatest length, so posting lists stay short. A gram depends on its own letters
alone, so one edit affects just the grams that cover its place. For every word the
two rarest grams that no single edit can affect together are chosen: each near word
has one of them, and merging their two lists finds it. What is found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.storage import stored
from airtrend.llm.words import groups

SHORTEST, LONGEST = 3, 6
#: Grams in more words than this are extended, as long as the dictionary keeps its bound.
COMMON = 48
#: Bound of the dictionary for each gram length; an entry takes twelve bytes at most.
DICTIONARY = 4_000_000
#: Longer posting lists are split into parts of about this size, and searched part by part.
BLOCK = 4096
#: Letters, and pairs of words, that are handled at once. They only bound memory.
LETTERS_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 20
#: Lists with fewer words are searched together.
SHORT = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word in a list, or one that searches it (``search`` 1 or 2, with the place of its first gram).
POSTING = "list long, search int, word string, n long, first int, past int"
POSTING_NAMES = [field.split()[0] for field in POSTING.split(", ")]
NEAR = "word string, n_near long, near string, near_n long"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters with A-Z in lower case; none for a null text."""
    return F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("([a-zÀ-ÿ]+)"), F.lit(1)))


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's first place and length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype="<u4")
    return points, np.cumsum(lengths) - lengths, lengths


def grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed grams of every allowed length at every place, and the word of each place.

    Words are padded, so that their first and last letters stand in as many grams as others.
    """
    points, starts, lengths = letters(words)
    places = lengths + SHORTEST - 1
    first = np.cumsum(places + LONGEST - 1) - (places + LONGEST - 1)
    padded = np.zeros(int((places + LONGEST - 1).sum()), dtype=np.uint64)
    word = np.repeat(np.arange(len(lengths)), lengths)
    padded[first[word] + SHORTEST - 1 + np.arange(len(points)) - starts[word]] = points
    word = np.repeat(np.arange(len(places)), places)
    at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(places) - places, places)
    hashed, own = [], np.zeros(len(at), dtype=np.uint64)
    for length in range(1, LONGEST + 1):
        own = (own + padded[at + length - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        own ^= own >> np.uint64(29)
        if length >= SHORTEST:
            hashed.append((own >> np.uint64(32)).astype(np.uint32))
    return np.stack(hashed), word


def look_up(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the letters of their first column."""
    for batch in batches:
        done = 0
        for piece in groups(batch.column(0), LETTERS_AT_ONCE):
            yield batch.slice(done, len(piece))
            done += len(piece)


@dataclass(frozen=True)
class Dictionary:
    """Grams in too many words, sorted, for each length, and how many words have the longest ones."""

    common: list[np.ndarray]
    counts: np.ndarray
    limit: int

    @classmethod
    def of(cls, words: DataFrame) -> "Dictionary":
        """Count the grams of all words. The limit rises with them, so that no length has more than ``DICTIONARY``."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches):
                for length, own in enumerate(grams(batch.column(0))[0]):
                    gram, n = np.unique(own, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), length, np.int32)), pa.array(gram.astype(np.int64)), pa.array(n)],
                                                     names=["length", "gram", "n"])

        total = words.agg(F.sum(F.length("word") + SHORTEST - 1)).first()[0] or 0
        limit = max(COMMON, total // DICTIONARY)
        counted = words.select("word").mapInArrow(count, "length int, gram long, n long").groupBy("length", "gram").agg(F.sum("n").alias("n"))
        # Each gram that is left has more than total / DICTIONARY places, which bounds their number.
        kept = counted.where(F.col("n") > limit).orderBy("length", "gram").toArrow()
        length, gram, n = kept["length"].to_numpy(), kept["gram"].to_numpy().astype(np.uint32), kept["n"].to_numpy()
        return cls([gram[length == i] for i in range(LONGEST - SHORTEST + 1)], n[length == LONGEST - SHORTEST], limit)

    def decompose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The gram at every place of all words: its word, hash and length, and how many words have it."""
        hashed, word = grams(words)
        size = np.zeros(len(word), dtype=np.int64)
        for length in range(LONGEST - SHORTEST):
            size += (size == length) & look_up(hashed[length], self.common[length])[1]
        gram = hashed[size, np.arange(len(word))]
        at, often = look_up(gram, self.common[-1])
        often &= size == LONGEST - SHORTEST
        count = np.full(len(word), self.limit // 2)
        count[often] = self.counts[at[often]]
        return word, gram, size + SHORTEST, count


def two_grams(word: np.ndarray, size: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the places of two grams without a common letter whose lists are short.

    The first one ends where the second begins, or before. Places are rows of the
    decomposition; the best gram up to and from each place is carried along a word.
    """
    row, low = np.arange(len(word)), np.int64(1) << 32
    key = (np.log2(1 + count) * 8).astype(np.int64) * low + row
    far = low << 9  # sets the words apart, so that nothing is carried from one to the next
    ends = row + size
    within = ends < np.searchsorted(word, word, side="right")
    before = np.full(len(word), far - 1)
    np.minimum.at(before, ends[within], key[within])
    before = np.minimum.accumulate(before - word * far) + word * far
    after = (np.minimum.accumulate((key + word * far)[::-1])[::-1]) - word * far
    both = (before // low + after // low) * low + row
    best = np.minimum.reduceat(both, np.flatnonzero(np.diff(word, prepend=-1))) % low
    return before[best] % low, after[best] % low


def postings(words: pa.RecordBatch, dictionary: Dictionary) -> Iterator[pa.RecordBatch]:
    """Index rows of some words (word, n), one for each gram, and the two searches of each word."""
    word, gram, size, count = dictionary.decompose(words.column(0))
    starts = np.searchsorted(word, np.arange(len(words)))
    pieces = np.where(count > BLOCK, -(-count // BLOCK), 1)

    def rows(at: np.ndarray, piece: np.ndarray, search: int, first: np.ndarray, past: np.ndarray) -> pa.RecordBatch:
        own = pa.array(word[at])
        return pa.RecordBatch.from_arrays([
            pa.array((gram[at].astype(np.int64) << 24) + piece), pa.array(np.full(len(at), search, np.int32)), words.column(0).take(own), words.column(1).take(own),
            pa.array(first.astype(np.int32)), pa.array(past.astype(np.int32))], names=POSTING_NAMES)

    # Equal grams of a word count once.
    order = np.lexsort((gram, word))
    once = order[np.append(True, (np.diff(word[order]) != 0) | (np.diff(gram[order].astype(np.int64)) != 0))]
    none = np.zeros(len(once), dtype=np.int64)
    yield rows(once, starts[word[once]] * 7919 % pieces[once], 0, none, none)
    first, second = two_grams(word, size, count)
    # Where the first gram stands in the word itself, without the padding.
    begin = first - starts - (SHORTEST - 1)
    for search, at in ((1, first), (2, second)):
        every = np.repeat(np.arange(len(at)), pieces[at])
        piece = np.arange(len(every)) - np.repeat(np.cumsum(pieces[at]) - pieces[at], pieces[at])
        yield rows(at[every], piece, search, begin[every], (begin + size[first])[every])


def edits(one: tuple, other: tuple, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of words differ by one inserted, deleted or replaced letter, and where the first difference is."""
    (points_a, starts_a, lengths_a), (points_b, starts_b, lengths_b) = one, other
    shorter, longer = np.minimum(lengths_a[a], lengths_b[b]), np.maximum(lengths_a[a], lengths_b[b])
    same = []
    for first_a, first_b, step in ((starts_a[a], starts_b[b], 1), ((starts_a + lengths_a)[a] - 1, (starts_b + lengths_b)[b] - 1, -1)):
        equal, left, k = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), 0
        while len(left):
            left = left[k < shorter[left]]
            left = left[points_a[first_a[left] + step * k] == points_b[first_b[left] + step * k]]
            equal[left] += 1
            k += 1
        same.append(equal)
    return (sum(same) >= longer - 1) & (same[0] < longer), same[0]


class Words:
    """Rows of posting lists with the letters of their words."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.combine_chunks()
        self.list = self.rows["list"].to_numpy()
        self.letters = letters(self.rows["word"].combine_chunks() if len(rows) else pa.array([], pa.string()))
        # A letter more, less or another changes two of these bits at most. Repeated letters have bits of their own.
        points, starts, lengths = self.letters
        word = np.repeat(np.arange(len(lengths)), lengths)
        key = np.sort((word << 32) | points)
        new = np.diff(key, prepend=-1) != 0
        nth = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        bit = ((key & 0xFFFFFFFF) * 31 + nth * 17) & 63
        self.bits = np.bitwise_or.reduceat(np.uint64(1) << bit.astype(np.uint64), starts) if len(rows) else np.zeros(0, np.uint64)


def candidates(asking: Words, held: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of asking and held words of the same list whose letters differ little enough."""
    def chosen(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        close = np.bitwise_count(asking.bits[a] ^ held.bits[b]) <= 2
        return a[close], b[close]

    begin, end = (np.searchsorted(held.list, asking.list, side=side) for side in ("left", "right"))
    sizes = end - begin
    # Long lists are compared as a whole, short ones all together.
    starts = np.flatnonzero(np.diff(asking.list, prepend=asking.list[0] - 1))
    for first, last in zip(starts.tolist(), np.append(starts[1:], len(sizes)).tolist()):
        if sizes[first] >= SHORT:
            own = held.bits[begin[first]:end[first]]
            step = max(1, PAIRS_AT_ONCE // len(own))
            for i in range(first, last, step):
                a, b = np.nonzero(np.bitwise_count(asking.bits[i:min(i + step, last), None] ^ own) <= 2)
                yield a + i, b + begin[first]
    short = np.flatnonzero((sizes < SHORT) & (sizes > 0))
    for i in range(0, len(short), PAIRS_AT_ONCE // SHORT):
        rows = short[i:i + PAIRS_AT_ONCE // SHORT]
        a = np.repeat(rows, sizes[rows])
        yield chosen(a, np.arange(len(a)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows]) + begin[a])


def gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer and larger groups."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= PAIRS_AT_ONCE // 4:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def search(asking: Words, held: Words) -> Iterator[pa.RecordBatch]:
    """For each asking word, how many near words its list holds, and the most frequent ones."""
    which, first, past = (asking.rows[c].to_numpy() for c in ("search", "first", "past"))
    counts = held.rows["n"].to_numpy()
    for a, b in gathered(candidates(asking, held)):
        apart = asking.letters[2][a] - held.letters[2][b]
        close = np.abs(apart) <= 1
        a, b, apart = a[close], b[close], apart[close]
        near, place = edits(asking.letters, held.letters, a, b)
        # An inserted letter stands before the place, so a gram that begins there stays whole.
        hit = (place >= first[a] + (apart < 0)) & (place < past[a])
        # A near word counts in the list of the first gram, unless the edit affects that one.
        near &= hit == (which[a] == 2)
        order = np.flatnonzero(near)[np.argsort(a[near], kind="stable")]
        a, b = a[order], b[order]
        if len(a):
            starts = np.flatnonzero(np.diff(a, prepend=-1))
            found = np.diff(starts, append=len(a))
            most = np.repeat(np.maximum.reduceat(counts[b], starts), found)
            best = np.flatnonzero(counts[b] == most)
            n_near = np.zeros(len(best), dtype=np.int64)
            n_near[np.searchsorted(best, starts)] = found
            yield pa.RecordBatch.from_arrays([
                asking.rows["word"].take(pa.array(a[best])).combine_chunks(), pa.array(n_near),
                held.rows["word"].take(pa.array(b[best])).combine_chunks(), pa.array(counts[b[best]])], names=["word", "n_near", "near", "near_n"])


def merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search posting lists that arrive in order, each with its own words before those that search it."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        own = pc.equal(rows["search"], 0)
        words = rows.filter(own)
        held = words if held is None else pa.concat_tables([held, words])
        asking = rows.filter(pc.invert(own))
        if len(asking) and len(held):
            yield from search(Words(asking), Words(held))
        # Only the last list can go on in the next batch.
        held = held.filter(pc.equal(held["list"], rows["list"][-1])) if len(rows) else held


def near_words(words: DataFrame) -> DataFrame:
    """Near words of each of the distinct ``words`` (word, n; at least five letters).

    Returns rows of word, n_near, near and near_n. A word's numbers add up to how
    many near words it has, and its most frequent ones are among ``near``.
    """
    spark = words.sparkSession
    dictionary = spark.sparkContext.broadcast(Dictionary.of(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield from postings(batch, dictionary.value)

    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = words.select("word", "n").mapInArrow(index, POSTING)
    return rows.repartition(count, "list").sortWithinPartitions("list", "search").mapInArrow(merge_lists, NEAR)


def spelling_groups(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Give every frequent enough word its near words' count, its form and its root.

    ``occurrences`` has one ``word`` per row; nulls and other columns are ignored.
    Words of at least ``min_length`` code points and ``min_count`` occurrences (n)
    take part. A word's form is its near word of largest n (ties: the smallest),
    if that is at least ``ratio`` times its own n. The root is where following the
    forms ends. An empty table gives an empty result. Returns word, form, root, n,
    n_near and form_n.
    """
    if min_length < LONGEST - 1:
        raise ValueError(f"words need at least {LONGEST - 1} letters")
    words = stored(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    headed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n"))
    far = F.col("form_n") >= ratio * F.col("n")
    formed = stored(headed.select("word", "n", "n_near", F.when(far, F.col("form")).alias("form"), F.when(far, F.col("form_n")).alias("form_n")), "forms")
    # Each step doubles the way, and n grows with every form, so few steps reach the end.
    links = stored(formed.where("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "links")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(documents: DataFrame) -> DataFrame:
    """Every run of letters of ``documents`` (text), one per row."""
    return documents.select(letter_runs(F.col("text")).alias("word"))
