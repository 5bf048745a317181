"""Token ids in binary files with the fewest whole bits per id.

File layout, all numbers little-endian: blocks of packed ids one after the other; then the
footer with the document ids, the position of each document's first id and the end of the
last (64-bit each), and the byte offset of each block and the end of the last; then five
64-bit numbers: bits per id, ids per block, ids, documents, and the magic number. Eight ids
fill a whole number of bytes, so numpy packs and unpacks a block in a few array operations,
and any id is found from its position alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachewise.llm.batches import memory_returned, text_column, text_slices
from cachewise.llm.bpe import encode_words, load_tokenizer, tokenizer_file
from cachewise.llm.words import cut_words, spread
from cachewise.operators.materialize import delete_at_exit, materialize, scratch_path
from cachewise.shipping import ensure_importable
from cachewise.sources.tables import read_table

BLOCK_IDS = 1 << 16
MAGIC = 0x31534449_44454B50
#: Stands for a null document id in a file.
NO_ID = np.iinfo(np.int64).min
END_ID = 2


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bytes for every eight ids, the last eight filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range(-(-(bits + shift) // 8)):
            out[:, first + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.ravel()


def unpack_bits(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    groups = data.reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint64)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        for j in range(-(-(bits + shift) // 8)):
            out[:, k] |= groups[:, first + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] >>= np.uint64(shift)
    return (out & np.uint64((1 << bits) - 1)).astype(np.uint32).ravel()[:count]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class IdFileWriter:
    """Writes documents' ids to an open binary stream, block by block."""

    def __init__(self, out, bits: int) -> None:
        self.out, self.bits, self.rest = out, bits, np.zeros(0, np.uint32)
        self.doc_ids, self.sizes, self.offsets = [], [], [0]

    def _block(self, ids: np.ndarray) -> None:
        data = pack_bits(ids, self.bits)
        self.out.write(data.tobytes())
        self.offsets.append(self.offsets[-1] + len(data))

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.sizes.append(sizes)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, whole, BLOCK_IDS):
            self._block(ids[i : i + BLOCK_IDS])
        self.rest = ids[whole:]

    def finish(self) -> tuple[int, int]:
        if len(self.rest):
            self._block(self.rest)
        doc_ids = np.concatenate([*self.doc_ids, np.zeros(0, np.int64)])
        starts = np.concatenate([[0], np.cumsum(np.concatenate([*self.sizes, np.zeros(0, np.int64)]))])
        total = int(starts[-1])
        for part in (doc_ids, starts, self.offsets, [self.bits, BLOCK_IDS, total, len(doc_ids), MAGIC]):
            self.out.write(np.asarray(part).astype("<i8").tobytes())
        return total, len(doc_ids)


class IdFile:
    """Random access to one file of packed ids."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size()
        self.bits, self.block_ids, self.n_ids, n_docs, magic = self._numbers(end - 40, 5)
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        blocks = -(-self.n_ids // self.block_ids)
        footer = self._numbers(end - 40 - 8 * (2 * n_docs + 1 + blocks + 1), 2 * n_docs + blocks + 2)
        self.doc_ids, self.starts, self.offsets = np.split(footer, [n_docs, 2 * n_docs + 1])

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(8 * int(count), int(at)), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, reading only the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        at, end = int(self.offsets[first]), int(self.offsets[last])
        data = np.frombuffer(self.source.read_at(end - at, at), np.uint8)
        held = min(last * self.block_ids, self.n_ids) - first * self.block_ids
        return unpack_bits(data, int(self.bits), int(held))[start - first * self.block_ids : stop - first * self.block_ids]


class WordMemo:
    """Ids of words seen lately, in two generations of bounded size; kept between the tasks of a worker."""

    def __init__(self, tokenizer, size: int = 800_000) -> None:
        self.tokenizer, self.size, self.young, self.old = tokenizer, size, {}, {}

    def ids(self, words: list[str]) -> list[bytes]:
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        found, missing = list(map(young.get, words)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            ids = found[i] = old.get(words[i])
            if ids is None:
                missing.append(i)
            else:
                young[words[i]] = ids
        new = [words[i] for i in missing]
        for i, word, ids in zip(missing, new, encode_words(self.tokenizer, new)):
            found[i] = young[word] = ids
        return found


_memos: dict[int, WordMemo] = {}


def _write(folder: str, definition, bits: int, end_id: int):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        memo = _memos.setdefault(id(tokenizer), WordMemo(tokenizer))
        part = TaskContext.get().partitionId()
        system, path = open_folder(folder)
        # A name of its own for every attempt: only the files of finished tasks are listed.
        name = f"ids-{part:06d}-{uuid.uuid4().hex[:8]}.bin"
        writer = None
        for batch in text_slices(batches, "text", 8 << 20):
            if writer is None:
                writer = IdFileWriter(system.open_output_stream(f"{path}/{name}"), bits)
            words, codes, ends = cut_words(text_column(batch, "text"))
            known = memo.ids(words.to_pylist())
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            ids, after = spread(np.frombuffer(b"".join(known), "<u4"), lengths, codes)
            stops = np.concatenate([[0], after])[ends[1:]]
            ids = np.insert(ids, stops, end_id)
            docs = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            writer.add(docs, np.diff(stops, prepend=0) + 1, ids)
        if writer is not None:
            n_ids, _ = writer.finish()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [n_ids]})

    return run


def write_ids(documents: DataFrame, folder: str, definition: str, *, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write all ids to files in ``folder``,
    in ascending order of ``doc_id`` (a long; nulls first). Returns the stored list of files,
    ``(part, file, n_ids, start)``, where ``start`` counts the ids in earlier files.

    ``folder`` is any place that every executor can write to. Null and empty texts are only
    ``end_id``; repeated rows are written each; no rows make no file."""
    spark = documents.sparkSession
    ensure_importable(spark)
    tokenizer = load_tokenizer(definition)
    bits = max(tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_write(folder, spark.sparkContext.broadcast(definition), bits, end_id), "part long, file string, n_ids long")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(folder: str):
    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as source:
                held = IdFile(source)
                first, n = 0, len(held.doc_ids)
                while first < n:
                    last = max(first + 1, int(np.searchsorted(held.starts, held.starts[first] + 1_000_000, "right")) - 1)
                    bounds = held.starts[first : last + 1]
                    ids = held.ids(int(bounds[0]), int(bounds[-1]))
                    cuts = pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32).tobytes())
                    docs = held.doc_ids[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, mask=docs == NO_ID), pa.array(bounds[:-1] + row["start"]),
                         pa.Array.from_buffers(pa.binary(), last - first, [None, cuts, pa.py_buffer(ids.astype("<u4").tobytes())])],
                        names=["doc_id", "start", "ids"],
                    )
                    first = last

    return run


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` from the listed files: the number of ids of all documents before,
    and the document's ids as little-endian unsigned 32-bit integers."""
    ensure_importable(files.sparkSession)
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(parts, "file").mapInArrow(
        _read(folder), "doc_id long, start long, ids binary"
    )


def packed_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus written as packed byte-level BPE ids, and read back from the files."""
    target = scratch_path(spark, "packed-ids")
    files = write_ids(read_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    delete_at_exit(spark, target)
    return read_ids(files, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
