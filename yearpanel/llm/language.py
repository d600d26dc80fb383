"""Language identification with a bit-sliced Bloom filter of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.shared import sampled

LETTER = re.compile(r"[^\W\d_]")
#: Bytes per n-gram, and how many bytes of a text are hashed at once.
GRAM, BLOCK = 4, 1_000_000


def grams(text: str) -> Iterator[np.ndarray]:
    """All n-grams of a lower-cased text, blocks at a time, as 32-bit numbers.

    The text stands between blanks, so that short words have n-grams too.
    """
    raw = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(raw) - GRAM + 1, BLOCK):
        part = raw[at : at + BLOCK + GRAM - 1].astype(np.uint32)
        n = len(part) - GRAM + 1
        yield part[:n] | part[1 : n + 1] << 8 | part[2 : n + 2] << 16 | part[3 : n + 3] << 24


@dataclass(frozen=True)
class LanguageFilter:
    """One Bloom filter per language, stored side by side.

    Bit ``l`` of a cell belongs to the filter of language ``l``, so the bitwise
    AND of an n-gram's cells names all languages that hold it at once.
    """

    languages: list[str]
    cells: np.ndarray  # (cells, 64-bit words per cell)
    probes: int = 3

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        for i in range(self.probes):
            yield ((mixed + np.uint64(i) * step) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    @classmethod
    def build(cls, members: dict[str, np.ndarray], probes: int = 3) -> LanguageFilter:
        languages = sorted(members)
        most = max([1, *(len(m) for m in members.values())])
        cells = np.zeros((1 << (probes * 3 * most).bit_length(), -(-max(len(languages), 1) // 64)), np.uint64)
        built = cls(languages, cells, probes)
        for i, language in enumerate(languages):
            for places in built._places(members[language]):
                cells[places, i // 64] |= np.uint64(1 << i % 64)
        return built

    def false_positives(self) -> np.ndarray:
        """Per language, how often its filter claims an n-gram that it doesn't hold."""
        filled = [((self.cells[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(filled) ** self.probes

    def counts(self, text: str) -> tuple[int, np.ndarray]:
        """Number of n-grams in ``text``, and how many each language's filter claims."""
        total, found = 0, np.zeros(len(self.languages))
        for keys in grams(text):
            total += len(keys)
            masks = None
            for places in self._places(keys):
                masks = self.cells[places] if masks is None else masks & self.cells[places]
            for i in range(len(self.languages)):
                found[i] += np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
        return total, found


def fit_languages(labelled: DataFrame, documents: int = 2_000, share: float = 0.5) -> LanguageFilter:
    """Build the filter from ``labelled`` (doc_id, text, lang).

    About ``documents`` texts of each language are read, chosen by a hash of
    doc_id. A language holds an n-gram if its rate there is at least ``share``
    of the rate in any other language. Rows without text or lang are left out.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    # One number per language; with them the scan itself picks the texts, and none is shuffled.
    sizes = [F.lit(x) for r in rows.groupBy("lang").count().collect() for x in r]
    chosen = rows.where(sampled("doc_id", documents, F.create_map(*sizes)[F.col("lang")])) if sizes else rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                parts = [g for i in np.flatnonzero(langs == lang) for g in grams(texts[int(i)].as_py())]
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 2")
    # The sample bounds what returns: the n-grams met at least three times in it.
    found = counted.toPandas()
    found["rate"] = found["n"] / found.groupby("lang")["n"].transform("sum")
    held = found[found["rate"] >= share * found.groupby("gram")["rate"].transform("max")]
    return LanguageFilter.build({lang: g["gram"].to_numpy() for lang, g in held.groupby("lang")})


def identify_language(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to each row of ``docs``.

    A language's count is corrected for the false positives expected among
    the text's n-grams; the largest wins, a tie goes to the first by name.
    ``score`` is its share of all corrected counts. A text that is null or has
    no letter is ``und`` with score 0; one with letters but no known n-gram
    gets the first language and an equal share. Columns named as the new ones
    are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        false = model.false_positives()
        for texts in batches:
            found = []
            for text in texts:
                if not text or not LETTER.search(text) or not model.languages:
                    found.append(("und", 0.0))
                    continue
                total, counts = model.counts(text)
                counts = np.maximum((counts - total * false) / (1 - false), 0)
                best = int(np.argmax(counts))
                found.append((model.languages[best], float(counts[best] / counts.sum()) if counts.any() else 1 / len(counts)))
            yield pd.DataFrame(found, columns=["lang", "score"])

    named = docs.withColumn("_language", identify("text"))
    return named.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
