"""Encoding and decoding of documents in which shared stretches are encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.encoding import Remembered, TextEncoder

#: A chunk ends where the rolling hash of the last 16 bytes has these bits unset: every 2,048 bytes on average.
BOUNDARY_BITS = np.uint32((1 << 11) - 1)
#: Documents that a task encodes before it hands on their ids.
ROWS_AT_ONCE = 512

_FACTOR = 0x01000193
#: One well-mixed 32-bit number for each byte.
_BYTE_HASH = (((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(29)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def rolling_hashes(data: bytes) -> np.ndarray:
    """Hash of the 16 bytes up to each position, or of all there are near the start."""
    hashes = _BYTE_HASH[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] * np.uint32(pow(_FACTOR, span, 1 << 32))
        hashes = longer
    # The lowest bits of a product depend on few bits of its factors.
    return hashes ^ (hashes >> np.uint32(15))


class ChunkEncoder:
    """Encodes a text chunk by chunk and remembers the ids of each chunk.

    Chunks are cut by content, so a passage gives the same chunks in whatever
    text it stands. Inside a chunk, the stretch from its first to its last blank
    is encoded and remembered. The word that a cut runs through belongs to a
    join, which is encoded anew.

    A join is right if encoding it in one go with a word on either side gives
    the ids of these three in turn. If one disagrees, the tokenizer's tokens
    reach across blanks there, and the text is encoded whole.
    """

    def __init__(self, path: str, remembered: int = 5_000):
        # Chunks hold most of what repeats, so fewer words need remembering.
        self._encoder = TextEncoder(path, remembered=40 * remembered)
        self._chunks = Remembered(self._encoder.encode, remembered)
        self._joins = Remembered(self._join, 8 * remembered)

    def _join(self, window: tuple[str, str, str]) -> bytes | None:
        """Ids of the middle one of three stretches, or None if its neighbours change them."""
        before, join, after = map(self._encoder.encode, window)
        return join if self._encoder.encode_whole("".join(window)) == before + join + after else None

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a missing text is empty."""
        if not text:
            return b""
        self._chunks.forget()
        self._joins.forget()
        data = text.encode("utf-8", "surrogatepass")
        ends = np.flatnonzero((rolling_hashes(data) & BOUNDARY_BITS) == 0) + 1
        stretches = []  # first and last blank of each chunk that has any
        for start, end in zip([0, *ends.tolist()], [*ends.tolist(), len(data)]):
            first, last = data.find(b" ", start, end), data.rfind(b" ", start, end)
            if first < last:
                stretches.append((first, last))
        if len(ends) == 0 or not stretches:
            return self._encoder.encode(text)
        part = lambda a, b: data[a:b].decode("utf-8", "surrogatepass")
        ids, done = [], 0
        for first, last in [*stretches, (len(data), len(data))]:
            before = part(data.rfind(b" ", 0, done), done) if done else ""
            after = part(first, _word_end(data, first))
            join = self._joins[before, part(done, first), after]
            if join is None:
                return self._encoder.encode_whole(text)
            ids += [join, self._chunks[part(first, last)]]
            done = last
        return b"".join(ids)


def _word_end(data: bytes, blank: int) -> int:
    """Where the word after ``blank`` ends."""
    end = data.find(b" ", blank + 1)
    return len(data) if end < 0 else end


class TextDecoder:
    """Decodes ids as the tokenizer's own ``decode`` does, special tokens included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Without a decoder of its own, a tokenizer puts a blank between tokens.
        plain = self._tokenizer.decoder is None
        self._tokens = self._tokenizer.get_vocab(with_added_tokens=True) if plain else {}
        self._tokens = {i: token for token, i in self._tokens.items()}

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self._tokens:
            return " ".join(map(self._tokens.__getitem__, numbers))
        return self._tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def _chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@lru_cache(maxsize=2)
def _text_decoder(path: str) -> TextDecoder:
    return TextDecoder(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _with_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest rolling hash of each text, which texts with much in common mostly share."""
    for batch in _parts(batches):
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1)]
        anchors = [int(rolling_hashes(t).min()) if t else 0 for t in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anchors, pa.int64())], ["doc_id", "text", "anchor"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each row of ``docs`` (doc_id, text): doc_id and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, exactly those of the
    ``tokenizers`` file for the whole text without added special tokens.

    Texts that share most of their content are brought into the same task,
    which encodes each of their chunks once. Spark splits a task's texts where
    a group of copies is large, and each part then encodes its chunks once.

    A null text is an empty one and has no ids. Repeated rows and rows without
    doc_id are encoded like others, extra columns are ignored, no rows give no
    rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(tokenizer)
        for batch in _parts(batches):
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    near = texts.mapInArrow(_with_anchor, "doc_id long, text string, anchor long").hint("rebalance", "anchor")
    return near.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to the doc_id and ids of each row.

    Null ids are none and give an empty text. Extra columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _text_decoder(tokenizer)
        for batch in _parts(batches):
            texts = [decoder.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
