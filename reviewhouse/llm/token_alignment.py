"""Which tokens of two tokenizers cover the same bytes, and how many documents share each such pair.

A text is encoded by a byte-level vocabulary (A) and by a sentence-piece vocabulary (B). Both token sequences cut the same
bytes, so between two neighbouring cuts lies exactly one link: one A token and one B token that overlap. Where both cut, a
group of tokens ends.

The links of all documents are counted by external merging. Each slice of texts is a chunk; its pair-document records are reduced
to one document count a pair, sorted by the A id, dealt to buckets by the A id and compressed, which gives one sorted run for each
chunk and bucket. Spark's shuffle stores the runs. A bucket merges its runs through a heap keyed by A id, so all partners of an A id
meet at once: their totals and the highest of them are known before the next A id is looked at, and each run gets its answers as soon
as it is used up. The answers return to the chunks. A pair that every document holds is one record a chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest, xxh32_intdigest

from reviewhouse.llm.byte_bpe import SHUFFLED, bytes_of, pack, rows, unpack
from reviewhouse.llm.pieces import binary_array, gather, rows_by, split_pieces, text_slices
from reviewhouse.llm.tables import read_table

SPACE_MARK = "▁"  # stands for a space in sentence-piece tokens
ID_BITS = 22  # room for token ids in a pair's sort key
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches of the given lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``."""
    return np.diff(starts_of(values)[starts])


class PairedTokenizers:
    """Links and groups of pieces of text under two tokenizers."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        vocab = self.a.get_vocab(with_added_tokens=False)
        self.a_length = np.zeros(max(vocab.values()) + 1, np.int64)
        self.a_length[list(vocab.values())] = list(map(len, vocab))  # one character for each byte
        tokens = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE_MARK, " ").encode()
                  for i in range(self.b.get_piece_size())]
        self.b_length = np.array(list(map(len, tokens)))
        self.b_bytes = pa.array(tokens, pa.large_binary())

    def align(self, pieces: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Tokens, groups and links of pieces that each start with a space; a piece that B doesn't give back has none (``whole``)."""
        words = [w.decode() for w in pieces.to_pylist()]
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        whole = np.ones(len(words), bool)
        if any(SPACE_MARK in w for w in words):
            whole = np.array([w.encode() == b"".join(self.b_bytes.take(pa.array(ids, pa.int32())).to_pylist()) for w, ids in zip(words, b)], bool)
            a, b = ([ids if ok else [] for ids, ok in zip(side, whole)] for side in (a, b))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_cuts, b_cuts = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        ends = starts_of(self.a_length[a])[starts_of(n_a)]
        if not np.array_equal(ends, starts_of(self.b_length[b])[starts_of(n_b)]):
            raise ValueError("the two tokenizers give texts of different length")
        cuts, shared = np.union1d(a_cuts, b_cuts), np.intersect1d(a_cuts, b_cuts, assume_unique=True)
        sides = []
        for ids, side_cuts in ((a, a_cuts), (b, b_cuts)):
            bounds = np.concatenate([[0], np.searchsorted(side_cuts, shared) + 1])
            sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pc.cast(pa.array(ids), pa.string())), ","))
        groups = np.searchsorted(shared, ends, "right")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pc.binary_join_element_wise(*sides, "|")), ";")
        return {
            "whole": whole, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups), "links": np.searchsorted(cuts, ends, "right"),
            "a": a[np.searchsorted(a_cuts, cuts)], "b": b[np.searchsorted(b_cuts, cuts)],
            "groups": pc.binary_join_element_wise(joined, "", ";").cast(pa.large_binary()),
        }


@lru_cache(maxsize=1)
def worker_tokenizers(byte_file: str, piece_file: str) -> PairedTokenizers:
    """The tokenizers of this Python process, kept between tasks."""
    return PairedTokenizers(byte_file, piece_file)


def documents_with(pair: np.ndarray, links: np.ndarray, codes: np.ndarray, bounds: np.ndarray, n_pairs: int,
                   at_once: int = 1 << 20) -> np.ndarray:
    """How many documents hold each pair.

    ``pair`` lists the pairs of each piece (from ``links[i]`` to ``links[i + 1]``), ``codes`` the pieces of each document
    (from ``bounds[i]`` to ``bounds[i + 1]``).
    """
    counts, length = np.zeros(n_pairs, np.int64), np.diff(links)
    held = starts_of(length[codes])[bounds]  # links before each document
    lo = 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(held, held[lo] + at_once, "right")) - 1)
        some = codes[bounds[lo]:bounds[hi]]
        repeats = length[some]
        place = np.arange(repeats.sum()) + np.repeat(links[some] - starts_of(repeats)[:-1], repeats)
        document = np.repeat(np.arange(hi - lo), np.diff(held[lo:hi + 1]))
        records = np.sort(document * n_pairs + pair[place])
        counts += np.bincount(records[np.diff(records, prepend=-1) > 0] % n_pairs, minlength=n_pairs)
        lo = hi
    return counts


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of a run, total of each of its pairs, whether that is the highest of its A id) as runs are used up.

    A run is (A ids in ascending order, B ids, document counts), without repeated pairs.
    """
    cuts = [np.append(np.flatnonzero(np.diff(a, prepend=-1)), len(a)) for a, _, _ in runs]
    totals, best = [np.empty(len(a), np.int64) for a, _, _ in runs], [np.empty(len(a), bool) for a, _, _ in runs]
    heap = [(int(a[0]), r, 0) for r, (a, _, _) in enumerate(runs)]
    heapify(heap)
    while heap:
        a, parts, done = heap[0][0], [], []
        while heap and heap[0][0] == a:
            _, r, k = heappop(heap)
            parts.append((r, slice(cuts[r][k], cuts[r][k + 1])))
            if k + 2 < len(cuts[r]):
                heappush(heap, (int(runs[r][0][cuts[r][k + 1]]), r, k + 1))
            else:
                done.append(r)
        partners, place = np.unique(np.concatenate([runs[r][1][s] for r, s in parts]), return_inverse=True)
        total = np.zeros(len(partners), np.int64)
        np.add.at(total, place, np.concatenate([runs[r][2][s] for r, s in parts]))
        highest, at = total.max(), 0
        for r, s in parts:
            own = total[place[at:at + s.stop - s.start]]
            totals[r][s], best[r][s] = own, own == highest
            at += s.stop - s.start
        for r in done:
            yield r, totals[r], best[r]
            totals[r] = best[r] = None


def linked_tokens(docs: DataFrame, byte_file: str, piece_file: str, buckets: int | None = None) -> DataFrame:
    """Tokens, groups and links of each text of ``docs`` (doc_id, text) under two tokenizers.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links that no other link of their A id surpasses in the number
    of documents), count_sum (those numbers added over all links) and groups: ``a1,a2|b1;a3|b2``, ids in text order. A and B
    encode a space and the text. A NULL or empty text, and one that B doesn't give back byte for byte, has zeros and ''. Every row is
    kept, repeated and NULL doc_ids too; each row counts as a document. Other columns are left out. ``buckets`` is the
    number of parts that the A ids are dealt to, by default the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 22):
                text, ids = part.column("text"), part.column("doc_id")
                filled = pc.greater(pc.binary_length(text).fill_null(0), 0)
                pieces, codes, bounds = split_pieces(pc.if_else(filled, pc.binary_join_element_wise("", text, " "), ""), single_spaces=True)
                found = worker_tokenizers(byte_file, piece_file).align(pieces)
                lost = sums(~found["whole"][codes], bounds) > 0
                if lost.any():
                    length = np.diff(bounds)
                    codes, bounds = codes[np.repeat(~lost, length)], starts_of(np.where(lost, 0, length))
                a, b = found["a"], found["b"]
                keys, pair = np.unique((a % buckets) << 2 * ID_BITS | a << ID_BITS | b, return_inverse=True)
                a, b, bucket = keys >> ID_BITS & (1 << ID_BITS) - 1, keys & (1 << ID_BITS) - 1, keys >> 2 * ID_BITS
                counts = documents_with(pair, found["links"], codes, bounds, len(keys))
                own = pack(codes, bounds, found["links"], pair.astype(np.int32), found["n_a"], found["n_b"], found["n_groups"],
                           *bytes_of(found["groups"]), np.asarray(ids.is_valid()).astype(np.uint8), ids.fill_null(0).to_numpy())
                chunk = xxh3_128_hexdigest(own)
                yield rows([xxh32_intdigest(chunk) % buckets], [chunk], [-1], [own])
                used = np.unique(bucket)
                ends = np.searchsorted(bucket, used, "right")
                data = [pack(a[lo:hi].astype(np.int32), b[lo:hi].astype(np.int32), counts[lo:hi]) for lo, hi in zip([0, *ends], ends)]
                yield rows(used.tolist(), [chunk] * len(used), used.tolist(), data)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, found in rows_by(batches, "bucket"):
            if bucket < 0:
                for row in found:
                    yield rows([row["place"]], [row["chunk"]], [bucket], [row["data"]])
                continue
            chunks, runs = zip(*((row["chunk"], unpack(row["data"])) for row in found))
            for r, totals, best in merge_runs(runs):
                yield rows([bucket], [chunks[r]], [bucket], [pack(totals, best.astype(np.uint8))])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in rows_by(batches, "chunk"):
            own, answers = [], {}
            for row in found:  # equal chunks have equal answers
                if row["bucket"] < 0:
                    own.append(row["data"])
                else:
                    answers[row["bucket"]] = row["data"]
            codes, bounds, links, pair, n_a, n_b, n_groups, lengths, joined, known, ids = unpack(own[0])
            answers = [unpack(answers[b]) for b in sorted(answers)]
            totals, best = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in answers)]).astype(np.int64) for i in (0, 1))
            columns = [sums(x[codes], bounds) for x in (n_a, n_b, n_groups, np.diff(links), sums(best[pair], links), sums(totals[pair], links))]
            data, starts = gather(binary_array(lengths, joined), codes, bounds)
            ends = np.maximum(starts[1:] - 1, starts[:-1])  # without the last separator
            groups = pa.array([data[lo:hi].tobytes().decode() for lo, hi in zip(starts, ends)], pa.string())
            result = pa.RecordBatch.from_arrays([pa.array(ids, mask=known == 0), *map(pa.array, columns), groups],
                                                [f.split()[0] for f in RESULT.split(", ")])
            yield from [result] * len(own)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(split, SHUFFLED)
            .repartition("place").sortWithinPartitions("bucket").mapInArrow(count, SHUFFLED)
            .repartition("chunk").sortWithinPartitions("chunk", "bucket").mapInArrow(assemble, RESULT))


def token_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between a byte-level and a sentence-piece vocabulary over all documents, with a digest of the groups ('' without tokens)."""
    folder = os.environ["TOKENIZER_DIR"]
    linked = linked_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return linked.withColumn("groups_sha256", digest).drop("groups")
