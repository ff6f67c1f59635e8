"""Pack tokenized documents into training sequences of one length, with little padding.

Documents are first cut at every full window, so only their ends are left to
combine. How many ends there are of each length is all that the plan needs: it
lists pairs and triples of lengths that fill a window exactly, finds by
non-negative least squares how often to repeat each of them to use the ends up,
rounds those numbers, and packs what is left greedily, the longest end first.
The plan has the size of the window, not of the corpus. Each end then finds its
sequence by its rank among the ends of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.words import slices

#: Of the combinations that fill a window, so many are tried: those whose lengths are the most frequent.
MOST_COMBINATIONS, SWEEPS = 20_000, 200
#: A gap of so many tokens or fewer is padded; a longer one takes the start of another end, which is cut for it.
MOST_PADDING = 16
#: Ends of one length are ranked in so many parts, so that a frequent length doesn't meet in one task.
PARTS = 1024
#: Tokens of so many different words are kept in each Python worker (about 100 MB). The frequent ones come early.
MOST_KEPT = 1 << 19
STOPS = (",", ".")
#: Words encoded at a time, as the tokenizer's own results take far more memory than the ids.
ENCODED = 8192

_PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary"


def _combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths, 0 for none, that add up to the window and that the ends could fill at least once."""
    window = len(counts) - 1
    held = np.flatnonzero(counts[:window])
    found = [np.zeros((0, 3), np.int64)]
    for longest in held[held >= window / 3]:
        second = held[(held <= longest) & (2 * held >= window - longest)]
        third = window - longest - second
        fits = (third == 0) | ((third > 0) & (counts[third] > 0))
        found.append(np.column_stack([np.full(fits.sum(), longest), second[fits], third[fits]]))
    rows = np.concatenate(found)
    frequent = np.where(rows > 0, counts[rows], counts.max(initial=0)).min(axis=1)
    return rows[np.argsort(-frequent, kind="stable")[:MOST_COMBINATIONS]]


def _repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each combination so that, by least squares, the ends of every length are used up."""
    wanted = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    times = np.ones(len(combinations))
    for _ in range(SWEEPS if len(combinations) else 0):
        used = np.bincount(combinations.ravel(), np.repeat(times, 3), len(counts))
        used[0] = 0
        times *= wanted[combinations].sum(axis=1) / np.maximum(used[combinations].sum(axis=1), 1e-12)
    return times


class Plan:
    """Which sequence and offset the ends of each length and rank get; an end that is cut has several places."""

    def __init__(self, counts: dict[int, int], window: int) -> None:
        self.window, self.sequences = window, 0
        # For each length, the ends not placed yet: original length, first rank, how many, tokens cut off before, and in how many cuts.
        self._left: dict[int, list[tuple[int, ...]]] = {length: [(length, 0, n, 0, 0)] for length, n in counts.items()}
        self._number = Counter(counts)
        self._lengths = sorted(counts)
        # For each number of cuts: original length, first rank, how many, tokens before, size, first sequence, offset.
        self._places: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        held = np.zeros(window + 1, np.int64)
        held[list(counts)] = list(counts.values())
        combinations = _combinations(held)
        times = np.rint(_repeats(combinations, held)).astype(np.int64)
        for row in np.argsort(-times, kind="stable"):
            if times[row] == 0:
                break
            lengths = [int(n) for n in combinations[row] if n]
            self._fill([(n, n) for n in lengths], min(int(times[row]), self._possible(lengths)))
        while self._lengths:
            self._fill_greedily()
        self._levels = [np.array(sorted(rows), np.int64).T for rows in self._places.values()]

    def _possible(self, lengths: list[int]) -> int:
        return min(self._number[n] // k for n, k in Counter(lengths).items())

    def _take(self, length: int, n: int) -> list[tuple[int, ...]]:
        """Take ``n`` ends of this length from those not placed yet."""
        taken = []
        self._number[length] -= n
        if not self._number[length]:
            self._lengths.remove(length)
        while n:
            origin, first, held, before, cuts = self._left[length].pop()
            if held > n:
                self._left[length].append((origin, first + n, held - n, before, cuts))
            taken.append((origin, first, min(n, held), before, cuts))
            n -= taken[-1][2]
        return taken

    def _give_back(self, length: int, ends: tuple[int, ...]) -> None:
        if not self._number[length]:
            insort(self._lengths, length)
            self._left[length] = []
        self._left[length].append(ends)
        self._number[length] += ends[2]

    def _fill(self, slots: list[tuple[int, int]], times: int) -> None:
        """Fill ``times`` sequences alike: for each slot (length, size), with the first ``size`` tokens of an end of that length."""
        offset = 0
        for length, size in slots if times else []:
            sequence = self.sequences
            for origin, first, n, before, cuts in self._take(length, times):
                self._places[cuts].append((origin, first, n, before, size, sequence, offset))
                sequence += n
                if size < length:
                    self._give_back(length - size, (origin, first, n, before + size, cuts + 1))
            offset += size
        self.sequences += times

    def _fill_greedily(self) -> None:
        lengths, room, spent = [], self.window, Counter()
        while room:
            at = bisect_right(self._lengths, room) - 1
            while at >= 0 and spent[self._lengths[at]] == self._number[self._lengths[at]]:
                at -= 1
            if at < 0:
                break
            lengths.append(self._lengths[at])
            spent[lengths[-1]] += 1
            room -= lengths[-1]
        longer = [n for n in self._lengths[bisect_right(self._lengths, room):] if self._number[n] > spent[n]] if room > MOST_PADDING else []
        slots = [(n, n) for n in lengths] + [(n, room) for n in longer[-1:]]
        self._fill(slots, self._possible([length for length, _ in slots]))

    def places(self, length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Row numbers of the ends, tokens before the piece, its length, sequence and offset; each end is met once for every piece."""
        for origin, first, n, before, size, sequence, offset in self._levels:
            # Ranges of one level don't overlap, so the last one that starts at or before an end is the only one to hold it.
            key = lambda lengths, ranks: (lengths.astype(np.int64) << 40) + ranks
            at = np.searchsorted(key(origin, first), key(length, rank), side="right") - 1
            rows = np.flatnonzero((at >= 0) & (origin[at] == length) & (rank < first[at] + n[at]))
            at = at[rows]
            yield rows, before[at], size[at], sequence[at] + rank[rows] - first[at], offset[at]


@cache
def _encoder(path: str, number: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as numbers of the numpy type ``number``.

    Where the tokenizer drops blanks, texts are encoded word by word and the
    tokens of words are kept, as most of them come again and again.
    """
    # Spark runs a task on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), ENCODED):
            for encoding in tokenizer.encode_batch_fast(texts[at : at + ENCODED], add_special_tokens=False):
                yield np.array(encoding.ids, number).tobytes()

    def encode_words(texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = {w for of_text in words for w in of_text if w not in known}
        # A word before a comma or full stop is the same word.
        stopped = {w for w in new if w[-1:] in STOPS and w[-2:-1].isalpha()}
        plain = list((new - stopped | {w[:-1] for w in stopped} | {*STOPS}) - known.keys())
        surplus = [*plain, *stopped][max(MOST_KEPT - len(known), 0):]
        known.update(zip(plain, encode(plain), strict=True))
        known.update({w: known[w[:-1]] + known[w[-1]] for w in stopped})
        ids = [b"".join([known[w] for w in of_text]) for of_text in words]
        for word in surplus:
            del known[word]
        return ids

    a, b, comma, stop, all_of_them = encode(["a", "b", *STOPS, "a b,\nb a."])
    return encode_words if all_of_them == a + b + comma + b + a + stop else lambda texts: list(encode(texts))


def _tokenized(documents: DataFrame, tokenizer: str, number: str, window: int, end_id: int) -> DataFrame:
    """The token ids of every document, cut at each full window."""
    end = np.array([end_id], number).tobytes()
    width = len(end)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer, number)
        for batch in batches:
            for part in slices(batch, 1):
                rows = [
                    (doc_id, at // width, min(window, (len(ids) - at) // width), len(ids) // width, ids[at : at + width * window])
                    for doc_id, text in zip(part.column(0).to_pylist(), encode(part.column(1).fill_null("").to_pylist()), strict=True)
                    for ids in [text + end] for at in range(0, len(ids), width * window)
                ]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                columns = [pa.array(values, t) for values, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECE)


def packed_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all documents and where they lie in sequences of at most ``window`` tokens.

    ``documents`` has doc_id and text; other columns are ignored. A document
    is its token ids by the ``tokenizer`` file, then ``end_id``; a null or
    empty text is ``end_id`` alone. Rows that repeat a doc_id are documents of
    their own. Each row is a piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset, and its ids as
    unsigned 32-bit numbers, low byte first. The pieces of a sequence follow
    each other without gaps from offset 0. Only the last sequence may need
    more than ``MOST_PADDING`` tokens of padding.
    """
    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id)
    number = "<u2" if largest < 1 << 16 else "<u4"
    ends = _tokenized(documents, tokenizer, number, window, end_id).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(PARTS)).cast("int")
    ).checkpoint()
    counts = ends.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    plan = Plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, window)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids")
    ranked = ends.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, ids = batch.column(1).to_numpy(), [np.frombuffer(i, number).astype("<u4") for i in batch.column(4).to_pylist()]
            for rows, before, size, sequence, offset in plan.places(batch.column(2).to_numpy(), batch.column(5).to_numpy()):
                pieces = [ids[row][b : b + n].tobytes() for row, b, n in zip(rows, before, size, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array(start[rows] + before), pa.array(size),
                    batch.column(3).take(pa.array(rows)), pa.array(sequence), pa.array(offset), pa.array(pieces, pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return ranked.select("doc_id", "start", "length", "doc_tokens", "ids", (F.col("first") + F.col("rank")).alias("rank")).mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
