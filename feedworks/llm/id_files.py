"""Token ids of documents in raw binary files with constant-time access by key.

A file holds a run of documents in key order: a header, the bit levels of a
minimal perfect hash over its keys, then by slot each document's fingerprint
and its place in the ids, then all ids as 16- or 32-bit little-endian integers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from feedworks.llm.key_index import KeyIndex, fingerprints, mixed
from feedworks.llm.shared import saved, shared_folder, text_groups, tokenizer_file
from feedworks.llm.word_store import WordStore, gathered

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MAGIC = b"IDFILE01"
#: A file is closed once it holds this many ids or documents.
FILE_IDS, FILE_DOCS = 4_000_000, 100_000

#: Characters to set words apart by (the first that is one id), and words between two calls of the tokenizer.
SEPARATORS, RUN = "★♥™©|", 50
#: Words of these letters, closed by at most one of these marks, may skip the steps before the model.
LETTERS = [chr(c) for c in range(0x41, 0x180) if chr(c).isalpha()]
MARKS = ".,;:!?"


def _plain_forms(library: Tokenizer) -> dict[str, str]:
    """What the model sees for each letter and mark, where the tokenizer turns
    letters one by one, keeps them together and parts marks from them; else nothing."""
    def pieces(text: str) -> list[str]:
        text = library.normalizer.normalize_str(text) if library.normalizer else text
        return [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)] if library.pre_tokenizer else []

    forms = {c: pieces(c) for c in [*LETTERS, *MARKS]}
    forms = {c: p[0] for c, p in forms.items() if len(p) == 1}
    letters = [c for c in LETTERS if c in forms]
    whole = "".join(forms[c] for c in letters)
    back = "".join(forms[c] for c in reversed(letters))
    parted = all(m in forms and pieces("".join(letters) + m) == [whole, forms[m]] for m in MARKS)
    return forms if parted and pieces("".join(reversed(letters))) == [back] else {}


@lru_cache(2)
def _tokenizer(definition: str) -> tuple[WordStore, int]:
    from tokenizers import Tokenizer, pre_tokenizers

    library = Tokenizer.from_str(definition)
    model_only = Tokenizer(library.model)
    model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    mark = next(c for c in SEPARATORS if len(library.encode(c, add_special_tokens=False).ids) == 1)
    mark_id = library.encode(mark, add_special_tokens=False).ids[0]
    forms = _plain_forms(library)
    mark_form = library.pre_tokenizer.pre_tokenize_str(mark)[0][0] if forms else ""
    table = str.maketrans({c: f" {form}" if c in MARKS else form for c, form in forms.items()})
    plain = re.compile(f"[{''.join(c for c in LETTERS if c in forms)}]+[{MARKS}]?" if forms else "(?!)")

    def in_runs(tokenizer: Tokenizer, words: list[str], mark: str) -> tuple[np.ndarray, np.ndarray]:
        # Calls cost more than words, so words go in runs with the mark after each.
        texts = [f" {mark} ".join([*words[i:i + RUN], ""]) for i in range(0, len(words), RUN)]
        flat = np.fromiter(chain.from_iterable(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), np.int32)
        ends = np.flatnonzero(flat == mark_id)
        return np.delete(flat, ends), np.diff(ends, prepend=-1) - 1

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.fromiter((0 if plain.fullmatch(w) else 2 if mark in w or "<|" in w else 1 for w in words), np.int8, len(words))
        short, usual, alone = ([words[i] for i in np.flatnonzero(kinds == k)] for k in range(3))
        own = [library.encode(w, add_special_tokens=False).ids for w in alone]  # these hold the mark or a special token
        done = [in_runs(model_only, [w.translate(table) for w in short], mark_form), in_runs(library, usual, mark),
                (np.fromiter(chain.from_iterable(own), np.int32), np.fromiter(map(len, own), np.int64))]
        flat, counts = (np.concatenate(x) for x in zip(*done))
        place = np.argsort(np.argsort(kinds, kind="stable"))
        return gathered(flat, (np.cumsum(counts) - counts)[place], counts[place]), counts[place]

    return WordStore(encode, 500_000), library.get_vocab_size()


def file_bytes(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of one file: distinct 64-bit ``keys``, ids per key, and the ids."""
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    prints, starts, lengths = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u8"), np.zeros(len(keys), "<u8")
    prints[slots], starts[slots], lengths[slots] = fingerprints(keys), np.cumsum(counts) - counts, counts
    sizes = np.array([len(bits) for bits in index.levels], "<u8")
    head = np.array([len(keys), len(ids), ids.dtype.itemsize, len(sizes)], "<u8")
    bits = [np.packbits(level).tobytes() for level in index.levels]
    return [MAGIC, head.tobytes(), sizes.tobytes(), *bits, prints.tobytes(), starts.tobytes(), lengths.tobytes(), ids.tobytes()]


class IdFile:
    """Reads documents' ids out of one file by their keys."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read(8) != MAGIC:
            raise ValueError("not an id file")
        n, self.total, self._width, levels = (int(x) for x in self._read("<u8", 4))
        sizes = [int(x) for x in self._read("<u8", levels)]
        self._index = KeyIndex([np.unpackbits(self._read("u1", -(-s // 8)), count=s).astype(bool) for s in sizes])
        self._prints, self._starts, self._lengths = self._read("<u4", n), self._read("<u8", n), self._read("<u8", n)
        self._ids_at = source.tell()

    def _read(self, kind: str, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read(count * np.dtype(kind).itemsize), kind)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is here, where its ids start in the file, and how many they are."""
        slot = self._index.slots(keys)
        found = slot >= 0
        found[found] = self._prints[slot[found]] == fingerprints(keys[found])
        slot = np.where(found, slot, 0)
        return found, self._starts[slot].astype(np.int64), self._lengths[slot].astype(np.int64)

    def ids(self, start: int, count: int) -> np.ndarray:
        self._source.seek(self._ids_at + start * self._width)
        return self._read(f"<u{self._width}", count)


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")


WRITTEN = [StructField("part", IntegerType()), StructField("file_no", IntegerType()), StructField("file", StringType()),
           StructField("file_ids", LongType()), StructField("doc_hash", LongType())]


def write_id_files(docs: DataFrame, definition: str, end_id: int, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the ids, each document closed by ``end_id``, as
    files in ``folder`` in ascending key order.

    ``definition`` is the JSON of a tokenizer that drops white space between
    words. Returns a row per document: its key, its file (``part`` and
    ``file_no`` order the files), the ids in that file, and ``doc_hash``, by
    which the file finds it. Null and empty texts hold the end id alone. Null
    keys come first. Rows with equal keys are all kept, each with its own hash.
    A task that is tried again writes new files; the returned rows name those
    of the attempt that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, size = _tokenizer(definition)
        kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
        task = TaskContext.get()
        files, target = _open(folder)
        files.create_dir(target)
        keys, hashes, counts, ids, number, copy = [], [], [], [], 0, (None, 0)

        def close() -> pa.RecordBatch:
            name = f"{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.ids"
            flat, lengths = np.concatenate(ids), np.concatenate(counts)
            held = np.array(hashes, np.int64)
            with files.open_output_stream(f"{target}/{name}") as out:
                for part in file_bytes(held, lengths, flat):
                    out.write(part)
            same = [pa.array([x] * len(held), t) for x, t in
                    ((task.partitionId(), pa.int32()), (number, pa.int32()), (f"{folder}/{name}", pa.string()), (len(flat), pa.int64()))]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), *same, pa.array(held)], names=[key, *(f.name for f in WRITTEN)])

        for batch in batches:
            at = 0
            for group in text_groups(batch.column(2)):
                flat, ends = store.encode([t.replace("\n", " ").split(" ") for t in group])
                keys.append(batch.column(0).slice(at, len(group)))
                for h in batch.column(1).slice(at, len(group)).to_pylist():
                    copy = (h, copy[1] + 1 if h == copy[0] else 0)
                    hashes.append(int(mixed(np.array([h]), copy[1]).astype(np.int64)[0]) if copy[1] else h)
                ids.append(np.insert(flat, ends, end_id).astype(kind))
                counts.append(np.diff(ends, prepend=0) + 1)
                at += len(group)
                if sum(map(len, ids)) >= FILE_IDS or len(hashes) >= FILE_DOCS:
                    yield close()
                    keys, hashes, counts, ids, number = [], [], [], [], number + 1
        if hashes:
            yield close()

    hashed = docs.select(key, F.xxhash64(key).alias("doc_hash"), text)
    spread = F.pmod(F.xxhash64(text), F.lit(1 << 20))  # parts copies of one key
    return (hashed.repartitionByRange(F.col(key).asc_nulls_first(), "doc_hash", spread)
            .sortWithinPartitions(F.col(key).asc_nulls_first(), "doc_hash", spread)
            .mapInArrow(write, StructType([docs.schema[key], *WRITTEN])))


def read_id_files(written: DataFrame, key: str = "doc_id") -> DataFrame:
    """Look up every document of ``written`` (see :func:`write_id_files`) in its file.

    Returns the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    order = Window.orderBy("part", "file_no")  # a row per file, each with millions of ids
    files = written.groupBy("part", "file_no", "file").agg(F.max("file_ids").alias("ids"))
    files = files.select("file", (F.sum("ids").over(order) - F.col("ids")).alias("before"))

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        where, path = _open(rows["file"].iloc[0])
        with where.open_input_file(path) as source:
            opened = IdFile(source)
            found, starts, counts = opened.find(rows["doc_hash"].to_numpy())
            if not found.all():
                raise KeyError(f"{path} lacks documents that it should hold")
            crc = [zlib.crc32(opened.ids(s, n).astype("<u4").tobytes()) for s, n in zip(starts, counts)]
        return pd.DataFrame({key: rows[key], "start": starts + rows["before"].to_numpy(), "n_tokens": counts, "ids_crc32": crc})

    out = StructType([written.schema[key], *(StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32"))])
    return written.select(key, "file", "doc_hash").join(files, "file").groupBy("file").applyInPandas(look_up, out)


def id_file_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, read back from the id files: place, number and checksum of its ids.

    ``tokenizers`` is the folder of the vocabulary file (default: TOKENIZER_DIR).
    """
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_id_files(saved(write_id_files(docs, definition, 1, shared_folder(spark))))
