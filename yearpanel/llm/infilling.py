"""Fill-in-the-middle texts: documents cut at two line ends and put in another order."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions that one container covers; they share all bits above the lowest 16.
SPAN = 1 << 16

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class ArrayContainer:
    """A few positions of a span, each as a 16-bit number."""

    def __init__(self, low: np.ndarray):
        self._low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._low[rank])


class RunContainer:
    """Unbroken runs of positions: the first of each, and how many stand before it."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self._first, self._before = low[starts].astype(np.uint16), starts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._before, rank, side="right")) - 1
        return int(self._first[run]) + rank - int(self._before[run])


class BitmapContainer:
    """One bit for each position of a span, and how many are set before each byte."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[low] = True
        self._bytes = np.packbits(bits, bitorder="little")
        self._before = np.cumsum(np.bitwise_count(self._bytes)) - np.bitwise_count(self._bytes)

    def select(self, rank: int) -> int:
        # Bytes without a set bit repeat the count of the next one that has some.
        at = int(np.searchsorted(self._before, rank, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self._bytes[at : at + 1], bitorder="little"))
        return 8 * at + int(inside[rank - int(self._before[at])])


class BoundarySet:
    """A set of ascending positions that gives the one of any rank.

    Each span of 65,536 positions has a container of the kind that needs the
    fewest bytes: two for each position (array), four for each run, or 8,192
    (bitmap). A search in the cumulative sizes finds the container.
    """

    def __init__(self, positions: np.ndarray):
        self._spans, first = np.unique(positions >> 16, return_index=True)
        ends = np.append(first[1:], len(positions))
        self._before = first
        self.containers = [self._container(positions[a:b] & (SPAN - 1)) for a, b in zip(first, ends)]

    @staticmethod
    def _container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
        starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 4 * len(starts) < min(2 * len(low), SPAN // 8):
            return RunContainer(low, starts)
        return ArrayContainer(low) if 2 * len(low) <= SPAN // 8 else BitmapContainer(low)

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self._before, rank, side="right")) - 1
        return (int(self._spans[at]) << 16) + self.containers[at].select(rank - int(self._before[at]))


def line_ends(text: str) -> np.ndarray:
    """0 and the code point position after each line; the last line may lack its line feed."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.flatnonzero(points == 10) + 1
    last = [len(points)] if len(points) and points[-1] != 10 else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


@dataclass(frozen=True)
class Infilling:
    """How many documents are cut, and in which order their parts then stand.

    ``percent`` of the documents are cut; of those, ``suffix_first`` percent
    begin with the suffix (spm), the others with the prefix (psm). All choices
    follow from ``seed`` and doc_id alone.
    """

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50


def _draws(seed: int) -> list[Column]:
    """Four 32-bit numbers from the digest of the seed and doc_id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def _cut(text: str, draws: tuple[int, ...], how: Infilling) -> tuple:
    """(lines, form, length of prefix and middle, output) of one text."""
    ends = line_ends(text)
    n = len(ends) - 1
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= how.percent:
        return n, "plain", None, None, text
    boundaries = BoundarySet(ends)
    first, second = (boundaries.select(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < how.suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infill(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Cut each text of ``docs`` (doc_id, text) at two line ends and reorder its parts.

    Returns doc_id, n (lines), form (psm, spm or plain), prefix_chars and
    middle_chars (code points; null if plain) and output, the text to train on.
    Empty texts, texts that hold a marker and those not drawn stay plain. A
    null text is an empty one. Repeated rows give equal rows, rows without
    doc_id are all drawn alike, extra columns are ignored, no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            rows = [_cut(text.as_py() or "", drawn, how) for text, drawn in zip(batch.column(1), draws)]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text", *_draws(how.seed)).mapInArrow(run, CUT)


def restored(output: Column, form: Column) -> Column:
    """The text that ``infill`` made an output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = (F.concat(*[F.get(parts, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
