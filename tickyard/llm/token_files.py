"""Token-id files with constant-time access by document.

Documents are written in ascending id order as segments, one row of a Parquet
dataset each. A segment holds the ids of its documents end to end as raw bytes,
where each document ends, and a minimal perfect hash index: ``seeds`` maps a key
to one of as many slots as there are keys, a slot holds a fingerprint of its key
and the key's first row. A lookup reads one segment, one seed and one slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickyard.llm.bpe import Encoder, packed, portions, shipped, vocabulary, word_vocabulary
from tickyard.llm.groups import small_side
from tickyard.llm.shingles import mix
from tickyard.session import run_dir

#: A segment is closed when it holds so many ids or documents.
SEGMENT_IDS, SEGMENT_DOCS = 1 << 20, 1 << 14
#: Keys of a bucket, on average, and seeds tried at a time.
KEYS_PER_BUCKET, TRIES = 4, 64
#: Distinct strings in a worker's word table before it becomes the older one of two; about 150 bytes each.
REMEMBERED = 300_000

SEGMENT = (
    "shard int, segment int, first_key long, last_key long, n_ids long, id_bytes int, keys array<long>, ends array<long>, "
    "seeds array<int>, prints array<int>, rows array<int>, ids binary"
)


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds by bucket, fingerprints by slot and positions in ``keys`` by slot, for different keys.

    Buckets take their slots from the largest to the smallest: one with several
    keys looks for a seed that sends them all to free slots, one with a single
    key names a free slot (as its negative, less one).
    """
    n = len(keys)
    buckets = -(-n // KEYS_PER_BUCKET)
    seeds, slot_of, free = np.zeros(buckets, np.int32), np.zeros(n, np.int64), np.ones(n, bool)
    bucket = (_hash(keys, 0) % np.uint64(max(buckets, 1))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    begins = np.cumsum(sizes) - sizes
    for b in np.argsort(-sizes, kind="stable"):
        own = order[begins[b] : begins[b] + sizes[b]]
        if len(own) < 2:
            break
        seed = 1
        while True:
            slots = (_hash(keys[own][None, :], np.arange(seed, seed + TRIES)[:, None]) % np.uint64(n)).astype(np.int64)
            ranked = np.sort(slots, axis=1)
            good = free[slots].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                break
            seed += TRIES
        seeds[b] = seed + int(np.argmax(good))
        slot_of[own] = slots[np.argmax(good)]
        free[slot_of[own]] = False
    single = np.flatnonzero(sizes == 1)
    left = np.flatnonzero(free)
    seeds[single] = -1 - left
    slot_of[order[begins[single]]] = left
    prints, rows = np.zeros(n, np.int32), np.zeros(n, np.int32)
    prints[slot_of] = _fingerprint(keys)
    rows[slot_of] = np.arange(n)
    return seeds, prints, rows


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def find(keys: np.ndarray, seeds: np.ndarray, prints: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The stored row of each key, or -1 for keys whose fingerprint differs."""
    if not len(prints):
        return np.full(len(keys), -1)
    seed = seeds[(_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)].astype(np.int64)
    slot = (_hash(keys, np.maximum(seed, 0)) % np.uint64(len(prints))).astype(np.int64)
    slot = np.where(seed < 0, -1 - seed, slot)
    return np.where(prints[slot] == _fingerprint(keys), rows[slot], -1)


@lru_cache(maxsize=1)
def library_encoder(path: str) -> Encoder:
    """A word table that the tokenizers library fills."""
    from tokenizers import Tokenizer

    words, model = vocabulary(path), Tokenizer.from_file(path).model
    encode = lambda word: packed([token.id for token in model.tokenize(words.spell(word))])
    return Encoder(words, lambda new: list(map(encode, new)), REMEMBERED)


def _segments(name: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, shard, number = SparkFiles.get(name), TaskContext.get().partitionId(), 0
        encode = library_encoder(path).encode
        size = 2 if max(vocabulary(path).size, end + 1) <= 1 << 16 else 4
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            known = [(key, row) for row, key in enumerate(keys) if key is not None and (not row or keys[row - 1] != key)]
            table = np.array(known, np.int64).reshape(-1, 2)
            seeds, prints, rows = build_index(table[:, 0])
            out = {
                "shard": shard, "segment": number, "first_key": known[0][0] if known else None, "last_key": known[-1][0] if known else None,
                "n_ids": held, "id_bytes": size, "keys": keys, "ends": np.cumsum([len(x) for x in parts]), "seeds": seeds, "prints": prints,
                "rows": table[rows, 1].astype(np.int32), "ids": np.concatenate(parts).astype(f"<u{size}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([out], schema=_ARROW)

        for batch in batches:
            for rows in portions(batch, batch.schema.get_field_index("text")):
                ids = encode(rows["text"].cast(pa.binary()).to_pylist())
                for key, own in zip(rows["doc_id"].to_pylist(), ids, strict=True):
                    keys.append(key)
                    parts.append(np.append(np.frombuffer(own, "<u4"), np.uint32(end)))
                    held += len(parts[-1])
                    if held >= SEGMENT_IDS or len(keys) >= SEGMENT_DOCS:
                        yield segment()
                        keys, parts, held, number = [], [], 0, number + 1
        if keys:
            yield segment()

    return run


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_ARROW = pa.schema(
    [("shard", pa.int32()), ("segment", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32())]
    + [("keys", _LONGS), ("ends", _LONGS), ("seeds", _INTS), ("prints", _INTS), ("rows", _INTS), ("ids", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end: int = 1) -> None:
    """Encode ``docs`` (``doc_id``: long, ``text``) and write their ids, each document followed by ``end``, to the new folder ``path``.

    Null and empty texts have the end id alone. Rows that repeat an id lie side
    by side in the order of their texts, and a lookup finds them all. An empty
    table gives an empty dataset.
    """
    name = shipped(docs, vocabulary_file)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(name, end), SEGMENT).write.parquet(path)


def _slices(segment: dict, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The row, begin and end of every document with one of ``keys``, found over the segment's index."""
    stored, ends = segment["keys"], segment["ends"]
    found = find(keys, *(np.array(segment[x], np.int32) for x in ("seeds", "prints", "rows")))
    for key, row in zip(keys.tolist(), found.tolist(), strict=True):
        while 0 <= row < len(stored) and stored[row] == key:
            yield row, ends[row - 1] if row else 0, ends[row]
            row += 1


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The documents with the given ids: ``doc_id`` and ``ids`` (array). Unknown ids give no row."""
    wanted = np.unique(np.array(keys, np.int64))
    segments = spark.read.schema(SEGMENT).parquet(path)
    touched = F.lit(False)
    for key in wanted.tolist():
        touched |= F.lit(key).between(F.col("first_key"), F.col("last_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}").astype(np.int64)
                out = [(segment["keys"][i], ids[a:b]) for i, a, b in _slices(segment, wanted)]
                yield pa.record_batch({"doc_id": pa.array([x for x, _ in out], pa.int64()), "ids": pa.array([x for _, x in out], _LONGS)})

    return segments.where(touched).mapInArrow(run, "doc_id long, ids array<long>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(len(batch)):
            segment = batch.slice(n, 1).to_pylist()[0]
            ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}").astype("<u4")
            keys = np.unique(np.array([x for x in segment["keys"] if x is not None], np.int64))
            out = list(_slices(segment, keys))
            missing = [i for i, x in enumerate(segment["keys"]) if x is None]
            out += [(i, segment["ends"][i - 1] if i else 0, segment["ends"][i]) for i in missing]
            yield pa.record_batch(
                {
                    "shard": pa.array([segment["shard"]] * len(out), pa.int32()),
                    "segment": pa.array([segment["segment"]] * len(out), pa.int32()),
                    "doc_id": pa.array([segment["keys"][i] for i, _, _ in out], pa.int64()),
                    "begin": pa.array([a for _, a, _ in out], pa.int64()),
                    "n_tokens": pa.array([b - a for _, a, b in out], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for _, a, b in out], pa.int64()),
                }
            )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = segments.select("shard", "segment", "n_ids", before(Window.partitionBy("shard").orderBy("segment")).alias("in_shard"))
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", before(Window.orderBy("shard")).alias("in_all"))
    offsets = inside.join(shards, "shard").select("shard", "segment", (F.col("in_shard") + F.col("in_all")).alias("offset"))
    found = segments.mapInArrow(_checksums, "shard int, segment int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(small_side(offsets), ["shard", "segment"]).select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents of ``folder`` to a new folder in the shared one, and describe them from the files."""
    out = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out, path or word_vocabulary())
    return stored_documents(spark, out)
