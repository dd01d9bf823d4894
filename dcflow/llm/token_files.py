"""Binary token-id shards with keyed access.

A shard is a file of raw ids, documents one after the other in ascending order
of doc_id, and an index file: a minimal perfect hash from doc_id to the
document's place, with a fingerprint per key. A lookup costs the same for any
number of documents. Shards hold ranges of doc_id, listed in a manifest.
"""

from __future__ import annotations

import gc
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dcflow.llm import perfect_hash
from dcflow.llm.bpe import default_vocabulary
from dcflow.llm.text_parts import PartMemory
from dcflow.llm.words import slices
from dcflow.sources.sinks import new_output_folder

# The key under which documents without a doc_id are kept.
NO_ID = -(1 << 63)
END_ID = 0
# Bytes of ids read at once when many documents of a shard are asked for.
READ_BYTES = 8 << 20

_LOADED: dict[str, tuple[PartMemory, int]] = {}


def _library(vocabulary: str) -> tuple[PartMemory, int]:
    """The tokenizers library's encoder for texts, and the bytes that an id needs in a file."""
    if vocabulary in _LOADED:
        return _LOADED[vocabulary]
    gc.collect()  # reference cycles may still hold what earlier tasks loaded
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    top = library.get_vocab_size()
    shown = {i: t for t, i in library.get_vocab().items()}
    special = {i for i in library.get_added_tokens_decoder()}
    # In byte-level vocabularies every letter of a token stands for one byte.
    length = np.array([len(shown[i].encode() if i in special else shown[i]) for i in range(top)])

    def encode_parts(parts: list[str]) -> list[bytes]:
        sizes = np.array([len(p.encode()) for p in parts], np.int64)
        out = [b""] * len(parts)
        if parts and all(p[:1] == " " for p in parts):  # safe to encode as one text
            ids = np.array(library.encode("".join(parts), add_special_tokens=False).ids, "<u4")
            ends = np.searchsorted(np.cumsum(length[ids]), np.cumsum(sizes), "right").tolist()
            raw = ids.tobytes()
            return [raw[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
        for i, found in enumerate(library.encode_batch(parts, add_special_tokens=False)):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    _LOADED[vocabulary] = PartMemory(encode_parts), 2 if top <= 1 << 16 else 4
    return _LOADED[vocabulary]


class Shard(NamedTuple):
    """Index of one shard: ``keys`` to slots, slots to documents ``first[slot]:first[slot] + count[slot]``."""

    keys: perfect_hash.PerfectHash
    first: np.ndarray
    count: np.ndarray
    offset: np.ndarray  # ids before each document, and of all
    width: np.ndarray  # bytes of an id


def _save(fs: FileSystem, path: str, data: bytes) -> None:
    with fs.open_output_stream(path) as out:
        out.write(data)


def _load(fs: FileSystem, path: str) -> Shard:
    with fs.open_input_stream(path) as file:
        data = io.BytesIO(file.read())
    keys = perfect_hash.PerfectHash(*[np.load(data) for _ in perfect_hash.PerfectHash._fields])
    return Shard(keys, *[np.load(data) for _ in Shard._fields[1:]])


def write_shards(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode every text and write the shards into ``folder``, a path that all executors share.

    Returns the manifest: ``shard`` (file name), ``low`` and ``high`` doc_id,
    ``documents`` and ``ids``, one row per shard. A null or empty text holds the
    end id alone; documents of one doc_id stand side by side. A task writes
    under names of its own and renames when complete, so a repeated task
    replaces nothing half-way.
    """
    own = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _library(vocabulary)
        fs, root = FileSystem.from_uri(folder)
        name = f"shard-{TaskContext.get().partitionId():06d}"
        part = f"{root}/.{own}-{TaskContext.get().taskAttemptId()}"
        keys, sizes, payload = [], [], None
        for batch in (part for batch in batches for part in slices(batch)):
            if payload is None:
                fs.create_dir(root)
                payload = fs.open_output_stream(f"{part}.ids")
            keys.append(batch.column("key").to_numpy())
            for ids in encode(batch.column("text").fill_null("").to_pylist()):
                ids = np.append(np.frombuffer(ids, "<u4"), END_ID).astype(f"<u{width}")
                sizes.append(len(ids))
                payload.write(ids.tobytes())
        encode.tails.forget()
        if payload is None:
            return
        payload.close()
        distinct, first, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        index = perfect_hash.build(distinct)
        order = np.argsort(perfect_hash.find(index, distinct))
        data = io.BytesIO()
        offset = np.cumsum([0, *sizes])
        for array in (*index, first[order], count[order], offset, np.array(width)):
            np.save(data, array)
        _save(fs, f"{part}.index", data.getvalue())
        fs.move(f"{part}.ids", f"{root}/{name}.ids")
        fs.move(f"{part}.index", f"{root}/{name}.index")
        yield pa.RecordBatch.from_pylist(
            [{"shard": name, "low": int(distinct[0]), "high": int(distinct[-1]), "documents": len(sizes), "ids": int(offset[-1])}]
        )

    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text")
    manifest = keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, "shard string, low long, high long, documents long, ids long"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Look up documents by ``doc_id``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) for
    every document stored under each distinct key; keys that no shard holds give no row.
    """
    spark = keys.sparkSession
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("low").toPandas()  # one row per shard
    before = shards["ids"].cumsum() - shards["ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        loaded = (-1, None)
        for batch in batches:
            wanted = batch.column("key").to_numpy()
            place = np.searchsorted(shards["low"].to_numpy(), wanted, "right") - 1
            for k in np.unique(place[place >= 0]).tolist():
                if loaded[0] != k:
                    loaded = (k, _load(fs, f"{root}/{shards['shard'][k]}.index"))
                shard = loaded[1]
                own = wanted[place == k]
                slot = perfect_hash.find(shard.keys, own)
                own, slot = own[slot >= 0], slot[slot >= 0]
                own = np.repeat(own, shard.count[slot])
                at = np.concatenate([np.arange(f, f + c) for f, c in zip(shard.first[slot], shard.count[slot])] or [slot])
                order = np.argsort(at)
                own, at, width = own[order], at[order], int(shard.width)
                crc, lo = [], 0
                with fs.open_input_file(f"{root}/{shards['shard'][k]}.ids") as file:
                    while lo < len(at):
                        begin = shard.offset[at[lo]]
                        hi = max(lo + 1, int(np.searchsorted(shard.offset[at + 1], begin + READ_BYTES // width, "right")))
                        data = file.read_at(int(shard.offset[at[hi - 1] + 1] - begin) * width, int(begin) * width)
                        ids = np.frombuffer(data, f"<u{width}")
                        for i in at[lo:hi]:
                            one = ids[shard.offset[i] - begin : shard.offset[i + 1] - begin]
                            crc.append(zlib.crc32(one.astype("<u4").tobytes()))
                        lo = hi
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(shard.offset[at] + int(before[k])),
                     pa.array(shard.offset[at + 1] - shard.offset[at]), pa.array(crc, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    found = keys.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key")).distinct()
    found = found.repartitionByRange("key").sortWithinPartitions("key")
    found = found.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
    return found.select(F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and look every document up in them again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_output_folder(spark, "token-files")
    write_shards(docs, folder, default_vocabulary())
    return read_documents(docs, folder)
