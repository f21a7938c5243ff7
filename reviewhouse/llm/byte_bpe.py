"""Byte-level BPE encoding and decoding of whole corpora by a global distinct-word shuffle.

Each task splits its texts into words with their positions and keeps, per chunk of texts, the distinct words and
the sequence of their codes. The distinct words of all chunks are shuffled by word, so each is encoded once
however often it occurs and whichever chunk holds it; a word carried by every text is one row per
chunk. The ids return to the chunks and are put back by position. Decoding joins each id
with its bytes in the token table.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128, xxh32_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from reviewhouse.llm.pieces import binary_array, gather, rows_by, split_pieces
from reviewhouse.llm.tables import read_table

# The published split pattern of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHUFFLED = "place bigint, chunk string, bucket int, data binary"
ID = np.dtype("<u4")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (a base64 token and its id per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays in few bytes: byte by byte in planes, so that the mostly empty high bytes compress away."""
    press = ZstdCompressor(level=3)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([press.compress(a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes())], pa.binary()) for a in arrays],
        [a.dtype.str for a in arrays])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays given to :func:`pack`."""
    batch = pa.ipc.open_stream(data).read_next_batch()
    planes = [np.frombuffer(ZstdDecompressor().decompress(c[0].as_py()), np.uint8) for c in batch.columns]
    return [p.reshape(np.dtype(n).itemsize, -1).T.copy().view(n).ravel() for n, p in zip(batch.schema.names, planes)]


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, joined bytes) of a binary array that starts at its buffers' start."""
    kind = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], kind)[:len(values) + 1]
    data = values.buffers()[2]
    return np.diff(offsets).astype(np.int32), np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.zeros(0, np.uint8)


def rows(place: list[int], chunk: list[str], bucket: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(place, pa.int64()), pa.array(chunk, pa.string()), pa.array(bucket, pa.int32()), pa.array(data, pa.binary())],
        ["place", "chunk", "bucket", "data"])


def token_table(rank_file: str) -> pa.Array:
    """The bytes of each token, in order of the ids."""
    ranks = read_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def joined_tokens(table: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The tokens of each stretch of ``ids``, joined."""
    data, bounds = gather(table, ids, starts)
    return binary_array(np.diff(bounds), data).cast(pa.binary())


def encode_texts(docs: DataFrame, rank_file: str, buckets: int | None = None, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of ``docs`` (doc_id bigint, text); ``ids`` are little-endian unsigned 32-bit integers.

    With ``decoded``, the column of that name has the bytes that each row's ids stand for, as from :func:`decode_ids`.

    Every row is kept: repeated and NULL doc_ids too. A NULL or empty text has no ids. ``buckets`` is the
    number of parts that the distinct words are dealt to, by default the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, bounds = split_pieces(batch.column("text"))
            order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable").astype(np.int32)
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order), dtype=np.int32)
            words, codes = words.take(pa.array(order)), rank[codes]  # small codes for frequent words pack best
            ids = batch.column("doc_id")
            bucket = np.fromiter((xxh32_intdigest(w) % buckets for w in words.to_pylist()), np.int32, len(words))
            known = np.asarray(ids.is_valid()).astype(np.uint8)
            own = pack(codes, bucket, bounds, known, ids.fill_null(0).to_numpy())
            used = np.unique(bucket).tolist()
            data = [pack(*bytes_of(words.filter(pa.array(bucket == b)))) for b in used]
            name = xxh3_128(own)  # by content, so that a repeated task names its chunks alike
            for d in data:
                name.update(d)
            chunk = name.hexdigest()
            yield rows([xxh32_intdigest(chunk) % buckets], [chunk], [-1], [own])
            yield rows(used, [chunk] * len(used), used, data)
            del words, codes
            pa.default_memory_pool().release_unused()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        tokenizer = None
        for bucket, found in rows_by(batches, "bucket"):
            if bucket < 0:
                for row in found:
                    yield rows([row["place"]], [row["chunk"]], [bucket], [row["data"]])
                continue
            tokenizer = tokenizer or tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
            chunks, data = zip(*((row["chunk"], row["data"]) for row in found))
            words = [binary_array(*unpack(d)) for d in data]
            coded = pa.concat_arrays(words).dictionary_encode()
            ids = [tokenizer.encode_ordinary(w.decode()) for w in coded.dictionary.to_pylist()]
            encoded = binary_array(np.fromiter(map(len, ids), np.int64, len(ids)) * ID.itemsize,
                                   np.fromiter(chain.from_iterable(ids), ID).view(np.uint8))
            at = 0
            for chunk, own in zip(chunks, words):
                lengths, joined = bytes_of(encoded.take(coded.indices.slice(at, len(own))))
                at += len(own)
                yield rows([0], [chunk], [bucket], [pack(lengths, joined.view(ID))])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(rank_file) if decoded else None
        for _, found in rows_by(batches, "chunk"):
            own, parts = [], {}
            for row in found:  # equal chunks have equal answers
                if row["bucket"] < 0:
                    own.append(row["data"])
                else:
                    parts[row["bucket"]] = row["data"]
            codes, bucket, bounds, known, doc_ids = unpack(own[0])
            encoded = [unpack(parts[b]) for b in sorted(parts)]
            empty = [np.zeros(0, np.int32)]
            words = binary_array(np.concatenate([e[0] for e in encoded] or empty),
                                 np.concatenate([e[1] for e in encoded] or empty).view(np.uint8))
            position = np.empty(len(bucket), np.int64)
            position[np.argsort(bucket, kind="stable")] = np.arange(len(bucket))
            for lo in [lo for _ in own for lo in range(0, len(doc_ids), 1000)]:
                some = bounds[lo:lo + 1001]
                data, starts = gather(words, position[codes[some[0]:some[-1]]], some - some[0])
                columns = {"doc_id": pa.array(doc_ids[lo:lo + 1000], mask=known[lo:lo + 1000] == 0),
                           "ids": binary_array(np.diff(starts), data).cast(pa.binary())}
                if decoded:
                    columns["decoded"] = joined_tokens(table, data.view(ID), starts // ID.itemsize)
                yield pa.RecordBatch.from_pydict(columns)
            del own, parts, row, codes, bucket, encoded, words, position  # before the next chunk is unpacked
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(split, SHUFFLED).repartition("place").sortWithinPartitions("bucket").mapInArrow(encode, SHUFFLED)
            .repartition("chunk").sortWithinPartitions("chunk", "bucket")
            .mapInArrow(assemble, "doc_id bigint, ids binary" + (", decoded binary" if decoded else "")))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of each row's ``ids`` joined."""
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table if table is not None else token_table(rank_file)
            lengths, ids = bytes_of(pa.concat_arrays([batch.column("ids")]))
            bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) // ID.itemsize
            yield pa.RecordBatch.from_arrays([*batch.columns, joined_tokens(table, ids.view(ID), bounds)], [*names, "decoded"])

    return encoded.mapInArrow(decode, encoded.select("*", F.lit(b"").alias("decoded")).schema)


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document with a multilingual byte-level vocabulary; digests of both results."""
    return byte_bpe_digests(read_table(spark, source_dir, "documents"))


def byte_bpe_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each row of ``docs``."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, rank_file, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
