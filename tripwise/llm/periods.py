"""Find and collapse stretches of text that repeat with a period, by matching a text within itself.

If a stretch repeats every q words at least four times, then some block of a
power of two words, no shorter than q, lies in it at a multiple of half its
length, and the same words follow again q words later.  So for each such block
the next place where its words occur tells a candidate period: the first step
of the progression in which a repeated block occurs in the window after it.

A suffix array built by doubling holds all occurrences of a block in one range.
A wavelet tree over the array finds the next one after a given position without
looking at the others.  Blocks that occur once, nearly all in ordinary text,
cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.hashing import RangeHash, byte_values, ranges, text_slices, words

#: A run has at least this many words and this many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of the shortest blocks.
FIRST_BLOCK = 4


def _renumber(rank: np.ndarray, among: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Refine the ranks of the positions ``among`` by a second key; returns new ranks and which still tie.

    A rank is the number of suffixes that come before all that share it.
    """
    order = np.lexsort((second, rank[among]))
    first, then = rank[among][order], second[order]
    group = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    head = np.append(True, (first[1:] != first[:-1]) | (then[1:] != then[:-1]))
    at = np.arange(len(order))
    within = np.maximum.accumulate(np.where(head, at, 0)) - np.repeat(group, np.diff(group, append=len(order)))
    fresh, ties = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=bool)
    fresh[order] = first + within
    ties[order] = ~(head & np.append(head[1:], True))
    return fresh, ties


def repeated_blocks(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of all texts' words, and the aligned blocks that recur within their text.

    Each entry holds a block length, the positions of blocks, and the range of
    the suffix array with all their occurrences.  Texts never share a range.
    """
    n = len(names)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    rank, among, length, found = np.zeros(n, dtype=np.int64), np.arange(n), 1, []
    rank[:], ties = _renumber(first[:-1][text], among, names)
    among = among[ties]
    while len(among):
        beyond = among + length
        second = np.where(beyond < end[among], rank[np.minimum(beyond, n - 1)], -1)
        fresh, ties = _renumber(rank, among, second)
        rank[among] = fresh
        among, length = among[ties], 2 * length
        if length >= FIRST_BLOCK and len(among):
            size = np.bincount(rank[among], minlength=0)
            blocks = among[among % (length // 2) == 0]
            found.append((length, blocks, rank[blocks], rank[blocks] + size[rank[blocks]]))
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, found


class WaveletTree:
    """Answers for many ranges of an array at once: which is the smallest value above a given one?"""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range((int(values.max(initial=0)) + 1).bit_length())):
            ones = (values >> bit) & 1 == 1
            self._levels.append((bit, np.append(0, np.cumsum(~ones)), int((~ones).sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def next_above(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value above ``value`` among the places ``low`` to ``high``; -1 if there is none."""
        wanted, a, b = np.zeros(len(low), dtype=np.int64), low, high
        for bit, zeros, n_zeros in self._levels:  # count what is not above
            left, right = zeros[a], zeros[b]
            up = ((value + 1) >> bit) & 1 == 1
            wanted += np.where(up, right - left, 0)
            a, b = np.where(up, n_zeros + a - left, left), np.where(up, n_zeros + b - right, right)
        none, above = wanted >= high - low, np.zeros(len(low), dtype=np.int64)
        for bit, zeros, n_zeros in self._levels:  # the value with that many before it
            left, right = zeros[low], zeros[high]
            up = wanted >= right - left
            wanted = np.where(up, wanted - (right - left), wanted)
            above |= up.astype(np.int64) << bit
            low, high = np.where(up, n_zeros + low - left, left), np.where(up, n_zeros + high - right, right)
        return np.where(none, -1, above)


def _common(same, most: np.ndarray) -> np.ndarray:
    """The largest length up to ``most`` for which ``same`` holds, given that it then holds for all shorter ones."""
    length, step = np.zeros(len(most), dtype=np.int64), 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = np.minimum(length + step, most)
        length = np.where(same(longer), longer, length)
        step >>= 1
    return length


def find_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run among the words of some texts, in order.

    A run is as long as its period allows within its text.  ``names`` are
    64-bit hashes of the words; texts begin at the word indexes ``first``.
    """
    suffixes, blocks = repeated_blocks(names, first)
    if not blocks:
        return (np.zeros(0, dtype=np.int64),) * 3
    # only suffixes that begin with a recurring block can be asked for
    recurring = np.zeros(len(names) + 1, dtype=np.int64)
    for _, _, low, high in blocks:
        recurring += np.bincount(low, minlength=len(recurring)) - np.bincount(high, minlength=len(recurring))
    held = np.cumsum(recurring[:-1]) > 0
    place = np.append(0, np.cumsum(held))
    tree = WaveletTree(suffixes[held])
    at, period = [], []
    for length, where, low, high in blocks:
        ahead = tree.next_above(place[low], place[high], where) - where
        near = (ahead > 0) & (ahead <= length)
        at.append(where[near])
        period.append(ahead[near])
    at, period = np.concatenate(at), np.concatenate(period)
    text = np.searchsorted(first, at, side="right") - 1
    spans = RangeHash(names)
    right = _common(lambda n: spans(at, at + n) == spans(at + period, at + period + n), first[text + 1] - at - period)
    left = _common(lambda n: spans(at - n, at) == spans(at + period - n, at + period), at - first[text])
    start, length = at - left, left + right + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs = np.unique(np.stack([start[long], period[long], length[long]], axis=1), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def join_words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that ``kept`` marks, joined by single spaces within each text, and the texts' offsets."""
    starts, ends, first = words(data, offsets)
    starts, ends = starts[kept], ends[kept]
    bounds = np.append(0, np.cumsum(kept))[first]
    follows = np.ones(len(starts), dtype=np.int64)
    follows[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    lengths = ends - starts + follows
    joined = np.append(data, np.uint8(0))[ranges(starts, lengths)]
    stops = np.cumsum(lengths)
    joined[stops[follows == 1] - 1] = 0x20
    return joined, np.append(0, stops)[bounds]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            starts, ends, first = words(data, offsets)
            start, length, period = find_runs(RangeHash(byte_values(data))(starts, ends), first)
            n_words = len(starts)
            change = np.bincount(start + period, minlength=n_words + 1) - np.bincount(start + length, minlength=n_words + 1)
            text, bounds = join_words(data, offsets, np.cumsum(change[:n_words]) <= 0)
            owner = np.searchsorted(first, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            per_text = np.append(0, np.cumsum(np.bincount(owner, minlength=len(rows)))).astype(np.int32)
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(per_text), runs), texts.cast(pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"],
            )


def collapse_periods(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and keep only the first period of each.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``
    as a word number from 0, ``length`` and ``period`` in words, in that order)
    and ``text``, the kept words joined by one space.  Words are runs free of
    ASCII white space and count as equal only if written alike.  Overlapping
    runs are all reported, and a word goes if any of them drops it.  Null and
    empty texts have no words; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and of what is left."""
    most = F.array_max(F.transform("runs", lambda run: F.struct((run["length"] / run["period"]).alias("times"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_periods(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.expr("(1000 * most.length) div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
