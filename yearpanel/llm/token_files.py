"""Token files: concatenated token ids with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents, one after another, and two
rising sequences, where each document ends and which document it is. Both are
Elias-Fano coded: about two bits a document plus the logarithm of the mean
gap, instead of 64. Layout, all integers little-endian:

``TOKF`` | ids | coded ends | coded document ids | footer of seven 64-bit
integers: documents, tokens, bytes per id, length of the coded ends, length of
the coded document ids, smallest document id, format version.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.llm.encoding import text_encoder
from yearpanel.llm.shared import materialize, open_location

MAGIC, VERSION = b"TOKF", 1
FOOTER = "<7q"
#: Every so many ones of the upper bits, the place of one is stored.
SELECT_STEP = 256
MANIFEST = "part int, path string, n_docs long, n_tokens long"


class EliasFano:
    """A non-decreasing sequence of non-negative integers, stored in few bits.

    The lower bits of each value are packed side by side. The upper bits are
    unary coded: value ``i`` sets bit ``upper + i``. ``select`` finds that bit
    from the nearest stored place, so any value is read without decoding the rest.
    """

    HEAD = "<4q"

    def __init__(self, data: bytes):
        self.n, self.low_bits, low_bytes, high_bytes = struct.unpack_from(self.HEAD, data)
        at = struct.calcsize(self.HEAD)
        self._low = np.frombuffer(data, np.uint8, low_bytes, at)
        self._high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self._places = np.frombuffer(data, "<u4", -(-self.n // SELECT_STEP), at + low_bytes + high_bytes)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        low = np.packbits(lows.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        head = struct.pack(cls.HEAD, n, low_bits, len(low), len(high))
        return head + low.tobytes() + high.tobytes() + ones[::SELECT_STEP].astype("<u4").tobytes()

    def select(self, i: int) -> int:
        """Value ``i``, read from the stored place before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, left = int(self._places[i // SELECT_STEP]), i % SELECT_STEP
        byte, seen = place // 8, -(bin(int(self._high[place // 8]) & ((1 << place % 8) - 1)).count("1"))
        while True:
            ones = bin(int(self._high[byte])).count("1")
            if seen + ones > left:
                break
            seen, byte = seen + ones, byte + 1
        bits = np.flatnonzero(np.unpackbits(self._high[byte : byte + 1], bitorder="little"))
        return (byte * 8 + int(bits[left - seen]) - i) << self.low_bits | self._lower(i)

    def _lower(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        chunk = int.from_bytes(self._low[first // 8 : last // 8 + 1].tobytes(), "little")
        return (chunk >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.n)
        if not self.low_bits:
            return high.astype(np.int64)
        bits = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little")
        lows = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high << self.low_bits) | lows


class TokenFile:
    """Random access to one token file; only the boundaries are held in memory."""

    def __init__(self, location: str):
        fs, path = open_location(location)
        self._file = fs.open_input_file(path)
        size = self._file.size()
        footer = struct.unpack(FOOTER, self._file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        self.n_docs, self.n_tokens, self.width, ends, ids, self._first, version = footer
        if self._file.read_at(4, 0) != MAGIC or version != VERSION:
            raise ValueError(f"{location} is not a token file of version {VERSION}")
        coded = self._file.read_at(ends + ids, 4 + self.n_tokens * self.width)
        self._ends, self._ids = EliasFano(coded[:ends]), EliasFano(coded[ends:])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def tokens(self, first: int, last: int) -> np.ndarray:
        raw = self._file.read_at((last - first) * self.width, 4 + first * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> tuple[int, np.ndarray]:
        """Id and tokens of the ``i``-th document, found by two selects."""
        first = self._ends.select(i - 1) if i else 0
        return self._ids.select(i) + self._first, self.tokens(first, self._ends.select(i))

    def documents(self, block: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, start, tokens) of every document, read in blocks of tokens."""
        ends = self._ends.values()
        starts, ids = np.concatenate([[0], ends[:-1]]), self._ids.values() + self._first
        i = 0
        while i < self.n_docs:
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, side="right")))
            tokens = self.tokens(int(starts[i]), int(ends[j - 1]))
            for k in range(i, j):
                yield int(ids[k]), int(starts[k]), tokens[starts[k] - starts[i] : ends[k] - starts[i]]
            i = j


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_width: int = 4
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files in ascending doc_id order.

    Returns the manifest: one row per file in document order with its path and
    counts. Tasks write to names of their own and only the manifest says which
    files count, so a repeated task leaves at most an unused file. A null text
    is empty, and each document ends with ``end_id``. Rows without a doc_id
    have no place in the order and are left out; rows that repeat a doc_id are
    kept side by side. ``id_width`` is 2 or 4 bytes; an id that does not fit is
    an error. Extra columns are ignored. Without rows, the manifest is empty.
    """
    if id_width not in (2, 4):
        raise ValueError("ids take 2 or 4 bytes")
    end = np.asarray([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, ids, ends, out = text_encoder(tokenizer), [], [], None
        total, part = 0, TaskContext.get().partitionId()
        location = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    fs, path = open_location(location)
                    fs.create_dir(path.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(path)
                    out.write(MAGIC)
                tokens = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                if id_width == 2:
                    if tokens.max() > 0xFFFF:
                        raise ValueError(f"token id {tokens.max()} takes more than 2 bytes")
                    tokens = tokens.astype("<u2")
                out.write(tokens.tobytes())
                total += len(tokens)
                ids.append(doc_id)
                ends.append(total)
        if out is None:
            return
        coded_ends = EliasFano.encode(np.array(ends))
        coded_ids = EliasFano.encode(np.array(ids) - ids[0])
        out.write(coded_ends + coded_ids)
        out.write(struct.pack(FOOTER, len(ids), total, id_width, len(coded_ends), len(coded_ids), ids[0], VERSION))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [location], "n_docs": [len(ids)], "n_tokens": [total]}
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per document of the files in ``manifest``.

    ``start`` counts the tokens of all documents before it, over all files;
    ``ids_crc32`` is the checksum of its ids as unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["path"]) as tokens:
                    found = [
                        (doc_id, row["first"] + start, len(ids), zlib.crc32(ids.tobytes()))
                        for doc_id, start, ids in tokens.documents()
                    ]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: the running total needs no more than their counts.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return files.repartition(tasks, "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
