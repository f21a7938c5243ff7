"""Token ids as flat binary files that training jobs map into memory.

A data set is a folder with ``manifest.json`` and, for each shard ``NNNNN``:

* ``tokens-NNNNN.bin``: token ids, little-endian unsigned 16-bit if the vocabulary fits, else 32-bit;
* ``offsets-NNNNN.bin``: unsigned 64-bit start of each document in the shard, then the shard's length;
* ``docs-NNNNN.bin``: signed 64-bit document ids (the smallest value stands for NULL).

Shards hold ascending document ids. A shard's base, the number of tokens in all shards before it, is a
prefix sum over the shards' lengths, so no task ever needs another shard's content. Rows that share a
document id are ordered by a hash of their text. A NULL or empty text is a document of its end id alone; an empty table gives a data set without shards.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.pieces import binary_array, gather, split_pieces, text_slices
from reviewhouse.llm.tables import read_table
from reviewhouse.session import shared_scratch

NULL_ID = np.iinfo(np.int64).min
PARTS = ("tokens", "offsets", "docs")


class PieceEncoder:
    """Encodes distinct pieces with a tokenizer of the tokenizers library and remembers a bounded number of them."""

    def __init__(self, tokenizer_file: str, dtype: np.dtype, remembered: int = 700_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.dtype = Tokenizer.from_file(tokenizer_file), dtype
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts joined, start of each text in them plus the end)."""
        pieces, codes, bounds = split_pieces(texts)
        words = pieces.to_pylist()
        ids = [self.known.get(w) for w in words]
        new = [i for i, x in enumerate(ids) if x is None]
        encoded = self.tokenizer.encode_batch_fast([words[i].decode() for i in new], add_special_tokens=False)
        found = [e.ids for e in encoded]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) * self.dtype.itemsize
        joined, start = np.fromiter(chain.from_iterable(found), self.dtype).tobytes(), 0
        for i, end in zip(new, ends.tolist()):
            ids[i], start = joined[start:end], end
            if len(self.known) < self.remembered:
                self.known[words[i]] = ids[i]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        data, starts = gather(binary_array(lengths, np.frombuffer(b"".join(ids), np.uint8)), codes, bounds)
        return data.view(self.dtype), starts // self.dtype.itemsize


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, dtype: str) -> PieceEncoder:
    """The encoder of this Python process, kept between tasks so that frequent pieces are encoded once per worker."""
    return PieceEncoder(tokenizer_file, np.dtype(dtype))


def file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``folder`` and the path there. Spark's names for S3 (``s3a``, ``s3n``) are understood too."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> dict:
    """Encode ``docs`` (doc_id, text) into a data set in the new folder ``folder``; returns its manifest.

    ``folder`` must be reachable by all executors (a shared file system, hdfs, s3 or gs URI). Tasks write
    under a name of their own and rename at the end, so a repeated task leaves one whole shard.
    """
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    dtype = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    store, path = file_system(folder)
    store.create_dir(path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, store = task.partitionId(), file_system(folder)
        names = {part: (f"{store[1]}/_{part}-{shard:05d}-{task.taskAttemptId()}", f"{store[1]}/{part}-{shard:05d}.bin")
                 for part in PARTS}
        out, n_docs, n_tokens = {}, 0, 0
        with ExitStack() as files:
            for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 23)):
                if not out:
                    out = {part: files.enter_context(store[0].open_output_stream(own))
                           for part, (own, _) in names.items()}
                ids, starts = worker_encoder(tokenizer_file, dtype.str).encode(batch.column("text"))
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts)) + n_tokens
                out["tokens"].write(ids)
                out["offsets"].write(starts[:-1].astype("<u8"))
                out["docs"].write(batch.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
            if out:
                out["offsets"].write(np.array([n_tokens], "<u8"))
        if out:
            for own, final in names.values():
                store[0].move(own, final)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    )
    written = ordered.mapInArrow(write_shard, "shard bigint, n_docs bigint, n_tokens bigint").collect()
    shards, base = [], 0
    for row in sorted(written):
        shards.append(row.asDict() | {"base": base})
        base += row.n_tokens
    manifest = {"dtype": dtype.str, "end_id": end_id, "n_tokens": base, "shards": shards}
    store, path = file_system(folder)
    with store.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from the files of a data set.

    ``start`` counts the ids of all documents before it; the checksum is the unsigned CRC-32 of its ids
    as little-endian unsigned 32-bit integers.
    """
    store, path = file_system(folder)
    with store.open_input_stream(f"{path}/manifest.json") as f:
        manifest = json.loads(f.read())
    dtype = np.dtype(manifest["dtype"])

    def mapped(kind: str, shard: int, dtype: np.dtype) -> np.ndarray:
        store, path = file_system(folder)
        name = f"{path}/{kind}-{shard:05d}.bin"
        if isinstance(store, pyarrow.fs.LocalFileSystem):
            return np.memmap(name, dtype, "r")
        with store.open_input_file(name) as f:
            return np.frombuffer(f.read_buffer(), dtype)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, docs = (
                    mapped(kind, row["shard"], d) for kind, d in (("tokens", dtype), ("offsets", "<u8"), ("docs", "<i8")))
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=np.asarray(docs == NULL_ID)), pa.array((offsets[:-1] + row["base"]).astype("i8")),
                     pa.array(np.diff(offsets).astype("i8")), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.createDataFrame([(s["shard"], s["base"]) for s in manifest["shards"]], "shard int, base bigint")
    return shards.repartition(max(1, len(manifest["shards"]))).mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files for a lower-case word vocabulary and report each document from them."""
    folder = shared_scratch(spark, "token-files")
    if "://" not in folder and not folder.startswith("/"):
        folder = folder.removeprefix("file:")
    write_token_files(read_table(spark, source_dir, "documents"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder)
