"""BPE encoding through a table of distinct words, and decoding through an id-to-piece join.

Documents are cut into words block by block. Each block keeps, for every position, the
number of the word there, and hands its distinct words to the word table, where a word of
the whole corpus is encoded once. The ids come back to each block by word number and are
laid out by position. What moves between tasks is the distinct words of each block and the
word numbers, not one row per word of the corpus.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.llm.batches import memory_returned, text_column, text_slices
from cachewise.llm.words import cut_words, spread
from cachewise.shipping import ensure_importable
from cachewise.sources.tables import read_table

BLOCK_BYTES = 8 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer without padding and truncation; one thread, as Spark runs many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def encode_words(tokenizer, words: list[str], step: int = 20_000) -> list[bytes]:
    """The ids of each word as 32-bit integers."""
    return [
        array("I", e.ids).tobytes()
        for i in range(0, len(words), step)
        for e in tokenizer.encode_batch_fast(words[i : i + step], add_special_tokens=False)
    ]


def _pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Compressed with equal byte positions together, which suits small numbers."""
    planes = np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T)
    return zstandard.compress(planes.tobytes())


def _unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _cut(buckets: int, block_bytes: int, with_words: bool):
    """Rows of either the distinct words of each block by bucket, or its word numbers."""

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "text", block_bytes)):
            words, codes, ends = cut_words(text_column(batch, "text"))
            values = words.to_pylist()
            # Words lie in buckets by hash, so that a word of any block meets its copies; inside a
            # bucket the commonest come first, which keeps the numbers small.
            bucket = np.fromiter((hash_word(w) % buckets for w in values), np.int64, len(values))
            order = np.argsort(-np.bincount(codes, minlength=len(values)), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            numbered = rank[codes]
            by_bucket = order[np.argsort(bucket[order], kind="stable")]
            edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
            # Both passes give a block the same name only if they cut the same rows alike.
            packed = _pack(numbered)
            block = f"{part}-{number}-{xxhash.xxh3_64_hexdigest(packed)}"
            if with_words:
                rows = [
                    {"block": block, "bucket": int(b), "numbers": _pack(rank[by_bucket[edges[b] : edges[b + 1]]]),
                     "words": _column_bytes(words.take(pa.array(by_bucket[edges[b] : edges[b + 1]])))}
                    for b in np.flatnonzero(np.diff(edges))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=WORD_ROWS)
            else:
                row = {"block": block, "numbers": packed, "ends": _pack(ends, "<u8"), "doc_ids": _column_bytes(batch.column("doc_id"))}
                yield pa.RecordBatch.from_pylist([row], schema=NUMBER_ROWS)

    return run


WORD_ROWS = pa.schema([("bucket", pa.int32()), ("block", pa.string()), ("words", pa.binary()), ("numbers", pa.binary())])
NUMBER_ROWS = pa.schema([("block", pa.string()), ("numbers", pa.binary()), ("doc_ids", pa.binary()), ("ends", pa.binary())])


def hash_word(word: str) -> int:
    """Equal in every process, unlike Python's own hash of a string."""
    return xxhash.xxh3_64_intdigest(word.encode("utf-8"))


def _column_bytes(values: pa.Array) -> bytes:
    """An Arrow column as compressed bytes."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([values], names=["values"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _column(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all()["values"].combine_chunks()


def _encode(definition):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        known: dict[str, bytes] = {}  # every word that hashes to this partition
        for batch in batches:
            for block, words, numbers in zip(*(batch.column(n) for n in ("block", "words", "numbers"))):
                values = _column(words.as_py()).to_pylist()
                new = [w for w in values if w not in known]
                known.update(zip(new, encode_words(tokenizer, new)))
                ids = [known[w] for w in values]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                packed = _pack(np.frombuffer(b"".join(ids), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([numbers.as_py()]), pa.array([_pack(lengths)]), pa.array([packed])],
                    names=["block", "numbers", "lengths", "ids"],
                )

    return run


@memory_returned
def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            parts = row["parts"].as_py()
            numbers = np.concatenate([_unpack(p["numbers"]) for p in parts])
            lengths = np.concatenate([_unpack(p["lengths"]) for p in parts]).astype(np.int64)
            ids = np.concatenate([_unpack(p["ids"]) for p in parts]).astype(np.int32)
            place = np.empty(len(numbers), np.int64)
            place[numbers] = np.arange(len(numbers))
            codes, ends = place[_unpack(row["numbers"].as_py())], _unpack(row["ends"].as_py(), "<u8").astype(np.int64)
            docs = _column(row["doc_ids"].as_py())
            start = 0
            while start < len(docs):  # some hundred thousand words at a time
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + 250_000, side="right")) - 1)
                flat, after = spread(ids, lengths, codes[ends[start] : ends[stop]])
                bounds = np.concatenate([[0], after])[ends[start : stop + 1] - ends[start]]
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(start, stop - start), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(flat))],
                    names=["doc_id", "ids"],
                )
                start = stop


def encode_documents(documents: DataFrame, definition: str, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, ids)``: each row's whole text as the tokenizer of ``definition`` encodes it.

    ``definition`` is the text of a tokenizer file whose tokens never reach across a space that
    follows a letter, digit or sign, as with byte-level and word-end BPE. Special tokens are not
    added, though their names in a text get their ids. Null and empty texts have no ids; repeated
    rows and null ``doc_id`` stay as they are; other columns are ignored. The input is read twice and
    must give its rows in the same order, as files do; else the job fails with a message."""
    spark = documents.sparkSession
    ensure_importable(spark)
    slim = documents.select("doc_id", "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(definition)
    encoded = (
        slim.mapInArrow(_cut(buckets, block_bytes, True), "bucket int, block string, words binary, numbers binary")
        .repartition(buckets, "bucket")
        .mapInArrow(_encode(shared), "block string, numbers binary, lengths binary, ids binary")
    )
    parts = encoded.groupBy("block").agg(F.collect_list(F.struct("numbers", "lengths", "ids")).alias("parts"))
    numbers = slim.mapInArrow(_cut(buckets, block_bytes, False), "block string, numbers binary, doc_ids binary, ends binary")
    found = F.coalesce("parts", F.raise_error(F.lit("rows changed their order between two reads; store the input first")))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return (
        numbers.join(parts, "block", "left").withColumn("parts", found)
        .mapInArrow(_lay_out, f"doc_id {kind}, ids array<int>")
    )


def _join_pieces(pieces):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.string())
        for batch in batches:
            ids = batch.column("ids")
            ends, start = ids.offsets.to_numpy(), 0
            while start < batch.num_rows:  # some hundred thousand ids at a time
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + 500_000, side="right")) - 1)
                part = ids.slice(start, stop - start)
                named = pa.ListArray.from_arrays(pa.array(ends[start : stop + 1] - ends[start]), table.take(part.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, stop - start).columns, pc.binary_join(named, " ")],
                    names=[*batch.schema.names, "decoded"],
                )
                start = stop

    return run


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds ``decoded``, the pieces of ``ids`` with a space between them, special tokens included.

    That is how a tokenizer file without a decoder section decodes; others are refused. The
    vocabulary is the joined table: its size is fixed by the file, so every task holds it."""
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder section are supported")
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    ensure_importable(encoded.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_join_pieces(encoded.sparkSession.sparkContext.broadcast(pieces)), f"{fields}, decoded string")


def encoded_and_decoded(documents: DataFrame, definition: str) -> DataFrame:
    """Per document its number of ids and the digests of its ids and of the decoded text."""
    return decode_documents(encode_documents(documents, definition), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the word-end BPE vocabulary and decoded again."""
    return encoded_and_decoded(
        read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
