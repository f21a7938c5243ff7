"""BPE encoding and decoding with a vocabulary whose tokens mark word ends.

A word starts as a doubly linked list of symbols, and a priority queue holds the merge rank of each adjacent pair. The
best pair is merged in place and only its two neighbours are looked up again; queue entries whose pair has changed since
are skipped. Long words therefore cost n log n, not n squared. Python workers remember a bounded number of words from
task to task, so most words are merged once per worker, nothing is shuffled and a lost task is simply repeated.

Decoding looks up the vocabulary string of each id and joins them with single spaces, as the tokenizers library
does for vocabularies without a decoder.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewhouse.llm.pieces import binary_array, gather, slices, split_pieces, text_slices
from reviewhouse.llm.tables import read_table

# The vocabulary's split pattern for printable ASCII text in lower case; other texts are split by the tokenizer file's own rules.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")
ID = np.dtype("<i4")


class WordEncoder:
    """Merges the symbols of words by the ranks of a tokenizer file (JSON)."""

    def __init__(self, tokenizer_file: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.rules = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        self.vocab = content["model"]["vocab"]
        self.end = content["model"]["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.rank, self.merged = {}, []
        for left, right in content["model"]["merges"]:
            self.rank[self.vocab[left], self.vocab[right]] = len(self.merged)
            self.merged.append(self.vocab[left + right])
        self.words: dict[str, list[int]] = {}
        self.remembered = remembered

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, given as the vocabulary's characters for its bytes."""
        vocab, pairs, merged = self.vocab, self.rank, self.merged
        ids = [vocab[c] for c in word[:-1]]
        ids.append(vocab[word[-1] + self.end])
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        wanted = [pairs.get(pair, -1) for pair in zip(ids, ids[1:])]  # rank of the pair that starts at each symbol
        wanted.append(-1)
        queue = [rank * n + at for at, rank in enumerate(wanted) if rank >= 0]  # by rank, then by place
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            if wanted[at] != rank:
                continue
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at] = new = merged[rank]
            ids[gone] = wanted[gone] = wanted[at] = -1
            after[at] = right
            if right < n:
                before[right] = at
                rank = pairs.get((new, ids[right]))
                if rank is not None:
                    wanted[at] = rank
                    heappush(queue, rank * n + at)
            if left >= 0:
                rank = pairs.get((ids[left], new), -1)
                wanted[left] = rank
                if rank >= 0:
                    heappush(queue, rank * n + left)
        return [i for i in ids if i >= 0]

    def split(self, text: str) -> list[str]:
        """The words of ``text``, which holds no added token."""
        if text.isascii() and text.isprintable():
            return ASCII_WORD.findall(text.lower())
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def piece(self, text: str) -> list[int]:
        """Token ids of a piece of text."""
        if self.added_pattern and self.added_pattern.search(text):
            parts = self.added_pattern.split(text)
            return [i for p in parts if p for i in ([self.added[p]] if p in self.added else self.piece(p))]
        ids = []
        for word in self.split(text):
            known = self.words.get(word)
            if known is None:
                known = self.merge(word)
                if len(self.words) < self.remembered:
                    self.words[word] = known
            ids += known
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts joined, start of each text in them plus the end)."""
        pieces, codes, bounds = split_pieces(texts)
        ids = [self.piece(p.decode()) for p in pieces.to_pylist()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) * ID.itemsize
        flat = np.fromiter(chain.from_iterable(ids), ID)
        data, starts = gather(binary_array(lengths, flat.view(np.uint8)), codes, bounds)
        return data.view(ID), starts // ID.itemsize


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process, kept between tasks."""
    return WordEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of ``docs`` (doc_id, text): the token ids of each whole text, without added start or end tokens.

    Every row is kept, repeated and NULL doc_ids too; other columns are left out. A NULL or empty text has no ids. The
    strings of special tokens inside a text become those tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 23):
                ids, starts = worker_encoder(tokenizer_file).encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (ids, ...) with the column ``decoded``: the vocabulary strings of its ids, special tokens included.

    No ids give an empty text; NULL ids give NULL.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = None
        for batch in batches:
            if strings is None:
                from tokenizers import Tokenizer

                vocab = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
                by_id = dict(zip(vocab.values(), vocab))
                strings = pa.array([by_id.get(i) for i in range(max(by_id) + 1)])
            for part in slices(batch, pc.list_value_length(batch.column("ids")), 1 << 21):
                ids = part.column("ids")
                starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), strings.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pc.if_else(ids.is_valid(), text, pa.scalar(None, pa.string()))], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def word_bpe_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each row of ``docs``."""
    return decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document with a lower-case word vocabulary; digests of both results."""
    return word_bpe_digests(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
