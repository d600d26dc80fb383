"""Pack documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.encoding import text_encoder
from yearpanel.llm.shared import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how the sequence for a piece is chosen.

    ``attention`` bounds the sum of squared piece lengths, the cost of attention
    kept within documents; None leaves it at the square of ``tokens``, which
    never binds. ``rule`` is ``norm`` (smallest weighted norm of what would be
    left) or ``dot`` (largest weighted product of piece and free capacity).
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2], float)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): at most ``tokens`` ids each, ``end_id`` last.

    Only documents longer than that are cut. A null text is empty: its one
    piece is the end id. A repeated row gives repeated pieces, a null doc_id
    stays null, other columns are ignored.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest placed first.

    A piece goes to the open sequence that the capacity's rule prefers among
    those where tokens, document count and attention cost all still fit, or to
    a new one. Ties go to the sequence opened first.
    """
    full = capacity.vector()
    weights = np.array(capacity.weights) / full**2
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (needs > full).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    free = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)  # of the sequence that holds row i of free
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    shortest, rows, opened = lengths.min() if len(lengths) else 0, 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        left = free[:rows] - needs[i]
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if capacity.rule == "dot":
                at = fits[np.argmax(free[fits] @ (weights * needs[i]))]
            else:
                at = fits[np.argmin((left[fits] ** 2) @ weights)]
        else:
            at, rows, opened = rows, rows + 1, opened + 1
            free[at], number[at] = full, opened - 1
        sequence[i], offset[i] = number[at], capacity.tokens - free[at, 0]
        free[at] -= needs[i]
        if free[at, 0] < shortest or free[at, 1] < 1:  # nothing fits any more
            rows -= 1
            free[at : rows], number[at : rows] = free[at + 1 : rows + 1].copy(), number[at + 1 : rows + 1].copy()
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity, group_rows: int = 12_000) -> DataFrame:
    """Place ``pieces`` into sequences; adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about ``group_rows``, each packed
    by ``best_fit``. A group mixes all lengths, so it leaves about one sequence
    partly filled, however large the corpus or its sources are. Pieces that
    fill a sequence by themselves fit nowhere else and are packed alike.
    """
    groups = max(1, -(-pieces.where(F.col("length") < capacity.tokens).count() // group_rows))
    alone = F.col("length") >= capacity.tokens
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        # Groups count in steps, so that their sequence numbers never meet.
        return group.assign(sequence_id=sequence * (groups + 1) + group["_group"].iloc[0] + 1, offset=offset).drop(columns="_group")

    packed = dealt.where(~alone).groupBy("_group").applyInPandas(place, PLACED)
    # A full piece is its own sequence: a negative number made of its place.
    own = -(F.monotonically_increasing_id() + 1)
    return packed.unionByName(pieces.where(alone).withColumns({"sequence_id": own, "offset": F.lit(0).cast("long")}))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: Capacity = Capacity()) -> DataFrame:
    """One row per piece of every document with its sequence and place there.

    ``docs`` has doc_id and text; see ``cut_pieces`` for nulls and repeated
    rows. No documents give no rows.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, end_id, capacity.tokens), "token-pieces")
    return pack_pieces(pieces, capacity)
