"""Find stretches of text that repeat the same words over and over, and collapse them.

The words of a batch of texts become ids and the ids a grammar: pairs of neighbouring
symbols that recur are replaced by a new symbol, in turns, until each stretch is one
symbol. A run of repeated words lies across the middle of the smallest symbol that
holds it, so runs are looked for once per symbol, there only, and carried over to every
place where the symbol stands. Copies of a text thus cost little more than one.

Only words whose triples occur three times in a text can be part of a run; the grammar
is built over those stretches alone.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loglens.llm.common import MIX, WordHashes, byte_texts, ngram_hashes, slices

#: A run has at least so many words, and repeats its period at least so often.
MIN_WORDS = 6
MIN_TURNS = 4
GRAM = 3

RUN_COLUMNS = ("start", "length", "period", "exponent_milli")


class Stretches:
    """Finds how far two places of one word sequence agree, by hashes of 1, 2, 4, ... words."""

    LONGEST = 1024

    def __init__(self, words: np.ndarray):
        self.sizes, self.hashes = [1], [words]
        while 2 * self.sizes[-1] <= min(len(words), self.LONGEST):
            size, last = self.sizes[-1], self.hashes[-1]
            mixed = (last[:-size] ^ last[:-size] >> np.uint64(31)) * MIX + last[size:]
            self.hashes.append((mixed ^ mixed >> np.uint64(29)) * MIX)
            self.sizes.append(2 * size)

    def agree(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, or before them, ``room`` at most."""
        got = np.zeros(len(a), np.int64)
        for size, hashes in zip(reversed(self.sizes), reversed(self.hashes), strict=True):
            open_ = np.arange(len(a))
            while len(open_):
                open_ = open_[got[open_] + size <= room[open_]]
                shift = -got[open_] - size if back else got[open_]
                open_ = open_[hashes[a[open_] + shift] == hashes[b[open_] + shift]]
                got[open_] += size
                if size < self.sizes[-1]:  # smaller sizes fit once at most
                    break
        return got


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, value) of all numbers from each start on, ``sizes`` of them."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


class _Crossing:
    """Runs across given borders of a word sequence."""

    def __init__(self, words: np.ndarray, part: np.ndarray):
        self.stretches, self.n = Stretches(words), len(words)
        self.pair = np.full(self.n, -1)
        inside = np.flatnonzero(part[1:] == part[:-1])
        self.pair[inside] = np.unique(ngram_hashes(words, 2)[inside], return_inverse=True)[1]
        self.sorted = np.sort(self.pair * self.n + np.arange(self.n))

    def runs(self, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """(border's number, run's start, end, period); runs are cut off at ``start`` and ``end``.

        The two words at the border must occur a period away, and once more another
        period on, so only distances between equal pairs are tried.
        """
        at = border - 1
        low = np.searchsorted(self.sorted, self.pair[at] * self.n + start)
        high = np.searchsorted(self.sorted, self.pair[at] * self.n + end - 1)
        owner = np.flatnonzero((high - low >= MIN_TURNS - 1) & (end - start >= MIN_WORDS))
        which, place = _ranges(low[owner], (high - low)[owner])
        owner = owner[which]
        i, first, last = at[owner], start[owner], end[owner] - 2
        step = self.sorted[place] % self.n - i
        period = np.abs(step)

        def same(j):
            return (j >= first) & (j <= last) & (self.pair[np.clip(j, 0, self.n - 1)] == self.pair[i])

        keep = (step != 0) & (MIN_TURNS * period <= last + 2 - first)
        keep &= same(i + 2 * step) | (step > 0) & same(i - step)
        owner, i, period = owner[keep], np.minimum(i, i + step)[keep], period[keep]
        after = self.stretches.agree(i, i + period, end[owner] - i - period)
        before = self.stretches.agree(i, i + period, i - start[owner], back=True)
        begin, stop = i - before, i + period + after
        long = stop - begin >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        return owner[long], begin[long], stop[long], period[long]


def _recurring(left: np.ndarray, name: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` neighbouring pairs to replace: recurring ones, of two that overlap the more frequent.

    In a chain of one symbol every other pair is taken.
    """
    rank = np.full(n, -1)
    rank[left] = np.where(count > 1, count << 32 | name * 0x9E3779B1 & 0xFFFFFFFF, -1)
    begin = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
    value = np.r_[-1, rank[begin], -1]
    peak = (value[1:-1] >= 0) & (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    chain = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, n]))
    return np.flatnonzero(peak[chain] & ((np.arange(n) - begin[chain]) % 2 == 0))


def find_runs(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start, in word sequences laid end to end.

    ``words`` are 64-bit hashes; ``part`` numbers the sequence that each belongs to.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    crossing, found = _Crossing(words, part), []
    symbol = np.unique(words, return_inverse=True)[1]
    start, known = np.arange(len(words)), len(words)
    size = np.ones(len(words), np.int64)
    while True:
        left = np.flatnonzero(part[start[1:]] == part[start[:-1]])
        if not len(left):
            break
        _, name, count = np.unique(symbol[left] * known + symbol[left + 1], return_inverse=True, return_counts=True)
        names = np.zeros(len(symbol), np.int64)
        names[left] = name
        if count.max() > 1:
            taken = _recurring(left, name, count[name], len(symbol) - 1)
        else:  # nothing recurs: join neighbours until one symbol is left
            head = np.flatnonzero(np.r_[True, part[start[1:]] != part[start[:-1]]])
            taken = left[(left - head[np.searchsorted(head, left, "right") - 1]) % 2 == 0]
        _, example, group, copies = np.unique(names[taken], return_index=True, return_inverse=True, return_counts=True)
        one = taken[example]
        owner, begin, stop, period = crossing.runs(start[one], start[one + 1], start[one + 1] + size[one + 1])
        which, place = _ranges((np.cumsum(copies) - copies)[owner], copies[owner])
        shift = start[taken[np.argsort(group, kind="stable")[place]]] - start[one[owner[which]]]
        found.append((begin[which] + shift, stop[which] + shift, period[which]))
        symbol[taken] = known + group
        size[taken] += size[taken + 1]
        stay = np.ones(len(symbol), bool)
        stay[taken + 1] = False
        symbol, start, size, known = symbol[stay], start[stay], size[stay], known + len(one)
    return _maximal(*(np.concatenate(column) for column in zip(*found, strict=True))) if found else (start[:0],) * 3


def _maximal(begin: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs that no other one of their period holds, each with its smallest period."""
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (stop.max(initial=0) + 1))
    whole = np.r_[True, reach[1:] > reach[:-1]] if len(reach) else np.zeros(0, bool)
    begin, stop, period = begin[whole], stop[whole], period[whole]
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    new = np.r_[True, (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])] if len(begin) else np.zeros(0, bool)
    return begin[new], stop[new], period[new]


def _possible(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of words that may lie in a run: whose triples occur three times in their text.

    Triples are counted by a part of their hash, so a few more may pass.
    """
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.int64)
    grams = (ngram_hashes(words, GRAM) + text[:1 - GRAM].astype(np.uint64) * MIX) * MIX
    short = (grams >> np.uint64(64 - max(16, 2 + len(words).bit_length()))).astype(np.int64)
    often = (np.bincount(short)[short] >= MIN_TURNS - 1) & (text[:1 - GRAM] == text[GRAM - 1:])
    edges = np.flatnonzero(np.diff(np.r_[False, often, False]))
    begin, sizes = edges[::2], edges[1::2] - edges[::2]
    long = sizes + GRAM - 1 >= MIN_WORDS
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, (begin + sizes + GRAM - 1)[long], -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def runs_of_texts(texts: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """(text, start, end, period) of all runs in texts given as lists of words, in order."""
    sizes = np.array([len(words) for words in texts], np.int64)
    words = np.concatenate([np.zeros(0, np.uint64), *(hashes.of(w) for w in texts)])
    text = np.repeat(np.arange(len(texts)), sizes)
    places = _possible(words, text)
    gap = np.r_[False, (places[1:] != places[:-1] + 1) | (text[places[1:]] != text[places[:-1]])][:len(places)]
    begin, stop, period = find_runs(words[places], np.cumsum(gap))
    first = places[begin]
    owner = text[first]
    start = first - (np.cumsum(sizes) - sizes)[owner]
    return owner, start, start + stop - begin, period


def _described(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """Number of runs, the most repetitive one, and digests of all runs and of the collapsed text."""
    listed, kept, upto = hashlib.sha256(), [], 0
    for start, end, period in runs:
        listed.update(b"%d,%d,%d\n" % (start, end - start, period))
    for start, end in sorted((start + period, end) for start, end, period in runs):
        kept += words[upto:start]
        upto = max(upto, end)
    best = max(runs, key=lambda r: (Fraction(r[1] - r[0], r[2]), -r[0], -r[2]), default=None)
    top = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
    return len(runs), *top, listed.hexdigest(), hashlib.sha256(b" ".join(kept + words[upto:])).hexdigest()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each row of ``docs`` (doc_id, text).

    A run is a stretch of words in which words a period apart are equal; it repeats its
    smallest period four times or more, has six words or more, and neither neighbour
    continues it. ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of turns) are those of the run with the most turns; of equals, the first, then the
    one of smaller period. They are null without a run. ``runs_sha256`` is the digest of
    all runs as lines of start, length and period. ``collapsed_sha256`` is that of the
    text with each run cut down to its first turn and single spaces between words.

    Words are what stands between ASCII white space. Null and empty texts have none.
    Repeated rows each give a row; other columns are not read.
    """
    names = ["n_runs", *RUN_COLUMNS]

    def read(batches):
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            texts = [(text or b"").split() for text in byte_texts(batch.column("text"))]
            runs: list[list[tuple]] = [[] for _ in texts]
            for owner, *run in zip(*(c.tolist() for c in runs_of_texts(texts, hashes)), strict=True):
                runs[owner].append(tuple(run))
            rows = list(zip(*map(_described, texts, runs), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in rows[:5]),
                 *(pa.array(c, pa.string()) for c in rows[5:])], ["doc_id", *names, "runs_sha256", "collapsed_sha256"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(c, T.LongType()) for c in names),
        T.StructField("runs_sha256", T.StringType()), T.StructField("collapsed_sha256", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(read, schema)
