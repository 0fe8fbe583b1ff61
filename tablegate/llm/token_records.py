"""Token ids in binary record files with a separate offset index.

``write_token_records`` encodes documents in ascending ``doc_id`` order and
frames each document's ids as one record:

    length of the ids in bytes   unsigned 64-bit, little-endian
    masked CRC-32 of the length  unsigned 32-bit
    ids                          unsigned 16-bit, or 32-bit for larger vocabularies
    masked CRC-32 of the ids     unsigned 32-bit

A checksum is masked (rotated by 15 bits, plus a constant) so that a checksum
over data which itself holds checksums stays telling. The index is a Parquet
table with one row per document: its file, offset, length and first position.
A trainer that shuffles reads the index, draws rows and seeks.

Each task writes a file with a name of its own and the index names only files
of tasks that succeeded, so a task that runs again after a lost executor
leaves no wrong record behind.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablegate.llm.words import WordTable, cut, gathered, slices

INDEX = "part int, file string, doc_id long, offset long, n_bytes int, id_width int, first long, n_tokens long"
#: Words that normalising only turns to lower case, with the signs after them.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,!?;:$%&*#|]*)")


class WordEncoder:
    """Ids of texts.

    If the tokenizer ignores case and white space, each distinct word is
    encoded once. Plain words go straight to the tokenizer's BPE model, any
    other word passes the whole tokenizer. All other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.code).itemsize
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(33, 256) if not chr(c).isspace()]
        self.visible = str.maketrans({c: alphabet.pre_tokenize_str(c)[0][0] for c in letters})
        self.parts = WordTable(lambda parts: [self._model_ids(p) for p in parts])
        self.words = WordTable(self._encode_words)
        self.by_words = self._ignores_case_and_space(json.loads(tokenizer_json))

    @staticmethod
    def _ignores_case_and_space(settings: dict) -> bool:
        def steps(part: str, inner: str) -> list[dict]:
            step = settings.get(part) or {}
            return step.get(inner) or [step]

        lowers = any(s.get("type") == "Lowercase" for s in steps("normalizer", "normalizers"))
        splits = steps("pre_tokenizer", "pretokenizers")[0]
        # An inverted pattern names what is kept; white space must not be in it.
        return lowers and splits.get("type") == "Split" and splits.get("behavior") == "Removed" and splits.get("invert") is True

    def packed(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _model_ids(self, part: str) -> bytes:
        return self.packed([t.id for t in self.model.tokenize(part.translate(self.visible))]) if part else b""

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain = [PLAIN.fullmatch(w.lower()) for w in words]
        parts = iter(self.parts.look_up([p for m in plain if m for p in m.groups()]))
        others = [w for w, m in zip(words, plain, strict=True) if not m]
        whole = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(parts) + next(parts) if m else self.packed(next(whole).ids) for m in plain]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for some in slices(texts):
            if not self.by_words:
                for found in self.tokenizer.encode_batch_fast(some.to_pylist(), add_special_tokens=False):
                    yield np.array(found.ids, f"<u{self.width}")
                continue
            words = cut(pc.replace_substring(some, "\n", " "))
            yield from gathered(words, self.words.look_up(words.distinct), f"<u{self.width}")


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(ids: bytes) -> bytes:
    length = struct.pack("<Q", len(ids))
    return b"".join((length, struct.pack("<I", masked_crc(length)), ids, struct.pack("<I", masked_crc(ids))))


def unframed(record: bytes) -> bytes:
    """The ids of one record; ValueError if a length or checksum doesn't match."""
    length, ids = record[:8], record[12:-4]
    if struct.unpack("<Q", length)[0] != len(ids) or struct.unpack("<I", record[8:12])[0] != masked_crc(length):
        raise ValueError("record length is damaged")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(ids):
        raise ValueError("record ids are damaged")
    return ids


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each with ``end_id`` behind, to a new ``folder``.

    NULL and empty texts become a record with the end id alone. Rows with the
    same or no doc_id keep a record each; those without come first. Other
    columns are ignored. An empty table gives an index without rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end, width = encoder.packed([end_id]), encoder.width
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        store, path = fs.FileSystem.from_uri(folder)
        out, offset, first = None, 0, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}")
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                record = framed(ids.tobytes() + end)
                out.write(record)
                n = len(ids) + 1
                rows.append((part, name, doc_id, offset, len(record), width, first, n))
                offset, first = offset + len(record), first + n
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=INDEX_ARROW)
        if out:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


INDEX_ARROW = pa.schema([
    ("part", pa.int32()), ("file", pa.string()), ("doc_id", pa.int64()), ("offset", pa.int64()),
    ("n_bytes", pa.int32()), ("id_width", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
])


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``folder``: doc_id, start, n_tokens, token_ids (little-endian uint32).

    ``start`` counts the ids of all records before this one. Damaged records
    end the job with an error.
    """
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                some = batch.slice(k, 1000)
                ids = []
                columns = (some[c].to_pylist() for c in ("file", "offset", "n_bytes", "id_width"))
                for file, offset, n_bytes, width in zip(*columns, strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    source.seek(offset)
                    ids.append(np.frombuffer(unframed(source.read(n_bytes)), f"<u{width}").astype("<u4").tobytes())
                kept = [some["part"], some["doc_id"], some["first"], some["n_tokens"], pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(kept, ["part", "doc_id", "first", "n_tokens", "token_ids"])

    records = index.mapInArrow(read, "part int, doc_id long, first long, n_tokens long, token_ids binary")
    # One row per file: small enough for every executor and for one window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return records.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "token_ids"
    )
