"""Finding benchmark items that leaked into training documents.

The benchmark is the index and the corpus is the stream of queries. Items are posted under their words with
BM25 weights, divided by the item's own full score, so one threshold suits items of all lengths. Every
document is cut into overlapping passages that are long enough to hold any item whole. A passage is
compared with blocks of items first: if the highest weights of its words in a block cannot add up to the threshold, no item of
the block is scored (block-max WAND). Every item above the threshold is kept and verified word by word against the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.pieces import split_pieces
from reviewhouse.llm.tables import read_table, sent_if_small, stored

EDGES = ".,;:!?\"'()[]{}|*%&$#。，、；：！？「」『』（）《》"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each of their characters counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
SHINGLE = 5
BLOCK_ITEMS = 8
FOUND = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, first_word bigint"
# Turns other ASCII white space into spaces.
FOLD = np.array([32 if b in b"\t\n\v\f\r" else b for b in range(256)], np.uint8)


def words_of(text: str) -> list[str]:
    """Words of a lower-case text without punctuation at their edges; see ``UNSPACED`` for scripts without spaces."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return [w for w in [x.strip(EDGES) for x in text.split()] if w]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


class ItemIndex:
    """BM25 postings of benchmark items, in blocks with their highest weights."""

    def __init__(self, items: list[tuple[int, str, str]], k1: float = 1.2, b: float = 0.75):
        split = [(i, words_of(question.lower()), words_of(answer.lower())) for i, question, answer in items]
        split = sorted((x for x in split if x[1]), key=lambda x: len(x[1]))  # items of a block are alike in length
        self.ids = [i for i, _, _ in split]
        self.questions = [shingles(q) for _, q, _ in split]
        self.answers = [set(a) for _, _, a in split]
        self.longest = max((len(question.split()) for _, question, _ in items), default=0) or 1
        counts = [Counter(q + a) for _, q, a in split]
        holding = Counter(w for c in counts for w in c)
        mean = sum(c.total() for c in counts) / max(1, len(counts))
        postings = defaultdict(list)
        for k, c in enumerate(counts):
            norm = k1 * (1 - b + b * c.total() / mean)
            weights = {w: math.log(1 + (len(counts) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (k1 + 1) / (n + norm)
                       for w, n in c.items()}
            whole = sum(weights.values())
            for w, x in weights.items():
                postings[w].append((k, x / whole))
        self.terms = {w: t for t, w in enumerate(postings)}
        self.items = [np.array([k for k, _ in p]) for p in postings.values()]
        self.weights = [np.array([x for _, x in p]) for p in postings.values()]
        # The highest weight of each term in each block of items.
        self.tops = np.zeros((len(self.ids) // BLOCK_ITEMS + 1, len(self.terms)), np.float32)
        for t, (items_of, weights) in enumerate(zip(self.items, self.weights)):
            np.maximum.at(self.tops[:, t], items_of // BLOCK_ITEMS, weights)

    def open_blocks(self, terms: np.ndarray, cuts: np.ndarray, threshold: float) -> np.ndarray:
        """(block, passage) table of where an item may reach ``threshold``; ``cuts`` says where a passage's terms begin."""
        if not len(cuts):
            return np.zeros((len(self.tops), 0), bool)
        return np.stack([np.add.reduceat(top[terms], cuts) >= threshold - 1e-4 for top in self.tops])

    def search(self, terms: np.ndarray, open_blocks: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """(item, score) of the items in open blocks that score ``threshold`` or more for a passage's distinct terms."""
        scores = np.zeros(len(self.ids))
        for t in terms:
            inside = open_blocks[self.items[t] // BLOCK_ITEMS]
            scores[self.items[t][inside]] += self.weights[t][inside]
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= threshold)]


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.75, overlap: float = 0.8,
               index_bytes: int = 1 << 20) -> DataFrame:
    """Pairs of a document and a benchmark item it holds, with the score and the verified overlaps.

    ``items`` has item_id, question and answer; ``docs`` has doc_id and text. A pair is reported once, from its
    best passage, if ``overlap`` of the question's five-word runs and of the answer's words are in the
    passage. NULL and empty texts match nothing. The index is sent to the tasks in parts of about
    ``index_bytes`` of item text, each searched by all documents.
    """
    items = items.where(F.length(F.trim("question")) > 0).select(
        F.col("item_id").cast("bigint"), F.col("question").cast("string"), F.coalesce(F.col("answer").cast("string"), F.lit("")))
    size = items.select(F.sum(F.octet_length("question"))).first()[0] or 0
    parts = size // index_bytes + 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [texts.mapInArrow(passage_search(ItemIndex(sorted(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()), key=repr)),
                                             threshold, overlap), FOUND) for part in range(parts)]
    best = F.max_by(F.struct("score", "question_overlap", "answer_overlap", "first_word"), F.struct("question_overlap", "score", -F.col("first_word")))
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def passage_search(index: ItemIndex, threshold: float, overlap: float):
    """The function that searches the documents of Arrow batches for the items of ``index``."""
    names = [f.split()[0] for f in FOUND.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(pc.fill_null(batch.column("text"), ""))
            folded = texts.buffers()[2] and pa.py_buffer(FOLD[np.frombuffer(texts.buffers()[2], np.uint8)])
            texts = pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], folded], offset=texts.offset)
            pieces, codes, bounds = split_pieces(texts)
            # A piece is one word, or several in scripts without spaces or with a space of their own.
            parts = [words_of(p.decode()) for p in pieces.to_pylist()]
            known = [[index.terms[w] for w in ws if w in index.terms] for ws in parts]
            held = np.array([len(ts) for ts in known] or [0])
            flat, first = np.fromiter(chain.from_iterable(known), np.int64), np.cumsum(held) - held
            # One entry for each indexed word of the texts: its term, its document and its place there.
            at = np.repeat(np.arange(len(codes)), held[codes])
            nth = np.arange(len(at)) - np.repeat(np.cumsum(held[codes]) - held[codes], held[codes])
            terms = flat[first[codes[at]] + nth]
            doc = np.repeat(np.arange(len(texts)), np.diff(bounds))[at]
            width, rows = 2 * index.longest, []
            for shift in (0, index.longest):  # two rows of passages, so that any item is whole in one
                passages = (np.diff(bounds) + shift) // width + 1
                base = np.cumsum(passages) - passages
                owner = np.repeat(np.arange(len(texts)), passages)
                keys = np.sort((base[doc] + (at - bounds[doc] + shift) // width) * (len(index.terms) + 1) + terms)
                keys = keys[np.diff(keys, prepend=-1) != 0]
                passage, distinct = np.divmod(keys, (len(index.terms) + 1))
                cut = np.flatnonzero(np.diff(passage, prepend=-1))
                passage = passage[cut]
                cuts = [*cut.tolist(), len(distinct)]
                blocks = index.open_blocks(distinct, cut, threshold)
                for k in np.flatnonzero(blocks.any(axis=0)):
                    hits = index.search(distinct[cuts[k]:cuts[k + 1]], blocks[:, k], threshold)
                    if hits:
                        d = owner[passage[k]]
                        lo = bounds[d] + (passage[k] - base[d]) * width - shift
                        lo, hi = max(lo, bounds[d]), min(lo + width, bounds[d + 1])
                        words = [w for c in codes[lo:hi].tolist() for w in parts[c]]
                        runs, single = shingles(words), set(words)
                        for item, score in hits:
                            question, answer = index.questions[item], index.answers[item]
                            if len(next(iter(question))) < SHINGLE:
                                whole = next(iter(question))
                                runs = runs | {tuple(words[i:i + len(whole)]) for i in range(len(words))}
                            shares = len(question & runs) / len(question), len(answer & single) / max(1, len(answer))
                            if shares[0] >= overlap and (shares[1] >= overlap or not answer):
                                rows.append((batch.column("doc_id")[int(d)].as_py(), index.ids[item], score, *shares, int(lo - bounds[d])))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=pa.schema(
                    [(n, pa.int64() if n in ("doc_id", "item_id", "first_word") else pa.float64()) for n in names]))

    return search


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) of a table (item_id, text) that may have an answer column; without one, the text alone counts."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    return benchmark.select("item_id", F.col("text").alias("question"), answer.alias("answer"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``; rows without doc_id are judged together."""
    leaks = sent_if_small(stored(find_leaks(docs, benchmark_items(benchmark)).select(F.col("doc_id").alias("leaking")).distinct()))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaking"]), "left_anti")


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, source_dir, "documents"), benchmark_items(read_table(spark, source_dir, "benchmark")))
