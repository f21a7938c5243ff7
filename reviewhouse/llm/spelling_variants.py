"""Spelling variants: which rare words are one edit away from a much more frequent one.

Two words are near if exactly one inserted, deleted or replaced character turns one into the other. Such words share one of their halves:
if the edit is in the second half of a word, the first half is untouched, and the other way round. Every word
is therefore sent to the tasks of its halves, forwards and backwards, and each task builds an FM-index over its words, separated by
delimiters, in both reading directions. A search starts at a delimiter, narrows an interval of suffix ranks by the
untouched half exactly, and goes on through the other half allowing one edit; what ends at a delimiter is a near word.
No pair of words is compared that doesn't share a half, and words are never listed pair by pair to be filtered.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]"


def document_words(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """(doc_id, word) for each run of Latin letters with at least ``shortest`` characters in ``text``, A-Z in lower case.

    A NULL or empty text has no words; repeated rows give repeated words.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))).alias("word"))


class SuffixRanks:
    """FM-index over words between delimiters; a search reads words from their first character on."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.symbols, codes = np.unique(points, return_inverse=True)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)
        # Read backwards, each word follows its delimiter: searches extend to the left, so they read words forwards.
        text = np.zeros(ends[-1] + 1, np.int64)
        owner = np.repeat(np.arange(len(words)), lengths + 1)
        text[:-1][np.delete(np.arange(ends[-1]), ends - 1)] = codes + 1
        text, owner = text[::-1], np.append(owner, -1)[::-1]
        n = len(text)
        delimiters = np.flatnonzero(text == 0)
        rank = text + len(delimiters)
        rank[delimiters] = np.arange(len(delimiters))  # all different, so that no comparison runs beyond a word
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-width] = rank[width:] + 1
            values, rank = np.unique(rank * (2 * n + 2) + following, return_inverse=True)
            if len(values) == n:
                break
            width *= 2
        order = np.argsort(rank)
        before = text[order - 1]  # the symbol before each suffix; the first suffix is preceded by the last delimiter
        self.n, self.words, self.owner = n, len(delimiters), owner[order]
        by_symbol = np.argsort(before, kind="stable")
        self.places = before[by_symbol] * n + by_symbol
        self.delimited = by_symbol[:len(delimiters)]

    def extend(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where suffixes of rank ``rank`` and beyond go when ``symbol`` is put before them."""
        return np.searchsorted(self.places, symbol * self.n + rank)

    def near(self, words: list[str], exact: np.ndarray, at_once: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(number in ``words``, number of the indexed word) of all pairs one edit apart, the edit beyond ``exact[i]`` characters."""
        for lo in range(0, len(words), at_once):
            some = words[lo:lo + at_once]
            points = np.frombuffer("".join(some).encode("utf-32-le"), "<u4")
            code = np.append(np.searchsorted(self.symbols, points) + 1, 0)
            start = np.concatenate([[0], np.cumsum(np.fromiter(map(len, some), np.int64, len(some)))])
            pattern = np.arange(len(some))
            found = [self.finish(code, start, *s) for s in self.edits(code, start, pattern, exact[lo:lo + at_once])]
            pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(p * self.words + w for p, w in found)]))
            yield pairs // self.words + lo, pairs % self.words

    def edits(self, code, start, pattern, exact) -> Iterator[tuple[np.ndarray, ...]]:
        """(pattern, next place in it, interval) after each possible edit."""
        at, low, high = start[:-1].copy(), np.zeros(len(pattern), np.int64), np.full(len(pattern), self.words)
        symbols = np.arange(1, len(self.symbols) + 1)
        while len(pattern):
            open_to_edits = at - start[pattern] >= exact[pattern]
            p, i, a, b = (x[open_to_edits] for x in (pattern, at, low, high))
            if len(p):
                ended = i == start[p + 1]
                own = np.where(ended, 0, code[i])
                yield p[~ended], i[~ended] + 1, a[~ended], b[~ended]  # left out
                new_a, new_b = (self.extend(symbols, x[:, None]) for x in (a, b))
                row, column = np.nonzero((new_a < new_b) & (symbols != own[:, None]))
                p, i, a, b = p[row], i[row], new_a[row, column], new_b[row, column]
                yield p, i, a, b  # put in between
                replaced = ~ended[row]
                yield p[replaced], i[replaced] + 1, a[replaced], b[replaced]
            pattern, at, low, high = self.step(code, start, pattern, at, low, high)

    def step(self, code, start, pattern, at, low, high) -> tuple[np.ndarray, ...]:
        """Read one more character of each pattern that has one; patterns that nothing matches any more are left out."""
        more = at < start[pattern + 1]
        pattern, at, low, high = pattern[more], at[more], low[more], high[more]
        low, high = self.extend(code[at], low), self.extend(code[at], high)
        alive = low < high
        return pattern[alive], at[alive] + 1, low[alive], high[alive]

    def finish(self, code, start, pattern, at, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Read patterns to their ends; (pattern, indexed word) where a delimiter follows."""
        patterns, words = [], []
        while len(pattern):
            ended = at == start[pattern + 1]
            first, last = self.extend(0, low[ended]), self.extend(0, high[ended])
            whole = first < last  # at most one, as indexed words differ
            patterns.append(pattern[ended][whole])
            words.append(self.owner[self.delimited[first[whole]]])
            pattern, at, low, high = self.step(code, start, pattern, at, low, high)
        return np.concatenate([np.zeros(0, np.int64), *patterns]), np.concatenate([np.zeros(0, np.int64), *words])


def near_words(counts: DataFrame, shortest: int, words_at_once: int = 150_000) -> DataFrame:
    """(word, near, near_n) for all pairs of near words in ``counts`` (word, n), whose words are distinct and have
    at least ``shortest`` characters, two or more. ``words_at_once`` is about how many words a task indexes for each direction."""
    length = F.length("word")

    def sent(backwards: bool) -> Column:
        """The word under each half that a near word may look for; it searches under its own half itself."""
        half = (lambda n: n - F.floor(n / 2)) if backwards else (lambda n: F.floor(n / 2))
        text = F.reverse("word") if backwards else F.col("word")
        return F.transform(F.array_distinct(F.array(*[half(length + d).cast("int") for d in (-1, 0, 1)])), lambda n: F.struct(
            F.lit(backwards).alias("backwards"), F.left(text, n).alias("half"), text.alias("text"),
            F.when(n == half(length), n).alias("exact")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for backwards in (False, True) if table else ():
            rows = table.filter(pa.array(np.asarray(table["backwards"]) == backwards))
            if not rows.num_rows:
                continue
            asking = rows.filter(rows["exact"].is_valid())
            known = rows.group_by("text").aggregate([("n", "max")])
            index, words = SuffixRanks(known["text"].to_pylist()), asking["text"]
            for asked, found in index.near(words.to_pylist(), asking["exact"].to_numpy()):
                if len(asked):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(asked), backwards)), words.take(pa.array(asked)).combine_chunks(),
                         known["text"].take(pa.array(found)).combine_chunks(), known["n_max"].take(pa.array(found)).combine_chunks()],
                        ["backwards", "word", "near", "near_n"])

    parts = max(1, ceil(counts.count() / words_at_once * 2))
    placed = counts.select("n", F.explode(F.concat(sent(False), sent(True))).alias("s")).select("s.*", "n")
    found = placed.repartition(parts, "backwards", "half").drop("half").mapInArrow(
        search, "backwards boolean, word string, near string, near_n bigint")
    read = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    # Pairs that share their first half have been found forwards already.
    return found.select("backwards", *read, "near_n").where(
        ~F.col("backwards") | ~F.col("near").startswith(F.left("word", F.floor(length / 2).cast("int")))).drop("backwards")


def spelling_variants(words: DataFrame, shortest: int = 7, at_least: int = 2, ratio: int = 10) -> DataFrame:
    """The frequent spelling of each word in ``words`` (word, one row for each time it occurs).

    Returns a row for each distinct word with at least ``shortest`` characters (two or more) that occurs ``at_least`` times: word, form (the
    most frequent near word, of equally frequent ones the first in code-point order, if it occurs ``ratio`` times as often; else
    NULL), root (the end of the chain of forms; the word itself if it has no form), n, n_near (near words) and form_n.
    NULL words are left out, as are other columns; an empty table gives no rows.
    """
    counts = stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least))
    best = near_words(counts, shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    named = stored(counts.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")))
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the chain; each round doubles the steps taken.
    steps = log((named.agg(F.max("n")).first()[0] or 1)) / log(ratio)
    for _ in range(ceil(log2(max(1, steps)))):
        roots = stored(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
