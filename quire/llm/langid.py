"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bit mask of languages, so one lookup of a
character n-gram returns every language that uses it.  A text's language is
the one that knows the largest share of its n-grams, after taking out the
share that the filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import kernels as K
from quire.llm.ngram_model import BITS, count_ngrams, ngram_keys
from quire.operators.parallel import spread
from quire.session import ship_package

ORDER = 4
#: An n-gram belongs to a language if it makes up at least this share of its n-grams.
#: So no language has more than 1 / MIN_SHARE of them, whatever the corpus's size.
MIN_SHARE = 2e-5
HASHES = 3
SLOTS_PER_NGRAM = 8
UNKNOWN = "und"


def _fold_bytes() -> np.ndarray:
    """Lower-case letters and the bytes of other scripts; all else is a word boundary, 1."""
    fold = np.full(256, 1, np.uint32)
    fold[ord("a"):ord("z") + 1] = fold[ord("A"):ord("Z") + 1] = np.arange(2, 28)
    fold[128:192] = 28 + (np.arange(128, 192) & 31)          # folds É to é as well
    fold[192:] = 60 + (np.arange(192, 256) & 3)
    return fold


FOLD = _fold_bytes()
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _slots(keys: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = K.mix(keys.astype(np.uint64) + np.uint64(1))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for _ in range(HASHES):
        yield h & np.uint64(size - 1)
        h = h + step


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[i, j]`` holds languages 64 j to 64 j + 63 of slot i; ``chance`` each language's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that contain each n-gram."""
        found = None
        for at in _slots(keys, len(self.slots)):
            found = self.slots[at] if found is None else found & self.slots[at]
        return found


def build_filter(languages: np.ndarray, keys: np.ndarray) -> LanguageFilter:
    """Put (language, n-gram) pairs into one filter."""
    names = sorted(set(languages))
    size = 1 << max(10, int(SLOTS_PER_NGRAM * max(len(keys), 1) - 1).bit_length())
    slots = np.zeros((size, -(-len(names) // 64) or 1), np.uint64)
    chance = np.zeros(len(names))
    for i, name in enumerate(names):
        bit = np.uint64(1 << i % 64)
        for at in _slots(keys[languages == name], size):
            slots[at, i // 64] |= bit
        chance[i] = np.mean(slots[:, i // 64] & bit > 0) ** HASHES
    return LanguageFilter(names, slots, chance)


def fit(labelled: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn from every row's text and lang; rows without a lang teach nothing.

    Spark counts the n-grams and drops the rare ones, so at most
    1 / ``min_share`` n-grams a language reach the driver.
    """
    ship_package(labelled.sparkSession)
    counts = count_ngrams(labelled.filter(F.col("lang").isNotNull()), ORDER, FOLD)
    blank = sum(1 << BITS * i for i in range(ORDER))         # a run of boundaries tells nothing
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = (counts.join(F.broadcast(totals), "lang").filter((F.col("n") >= F.lit(min_share) * F.col("total")) & (F.col("key") != blank))
            .select("lang", "key").toPandas())
    return build_filter(kept["lang"].to_numpy(object), kept["key"].to_numpy(np.uint32))


def _has_letter(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    found = K.per_row(_ASCII_LETTER[data], rows) > 0
    other = K.per_row(data >= 128, rows) > 0
    for i in np.flatnonzero(other & ~found):
        found[i] = any(map(str.isalpha, data[rows[i]:rows[i + 1]].tobytes().decode()))
    return found


def predict(docs: DataFrame, model: LanguageFilter, columns: list[str]) -> DataFrame:
    """The language of every text: ``columns`` of each row, then lang_pred and score.

    ``score`` is the corrected share (0 to 1) of the text's n-grams that the
    chosen language contains; ties go to the first language by name.  A null
    text, a text without letters or a filter without languages gives ``und``
    and 0.  Only the text is looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    blank = np.uint32(sum(1 << BITS * i for i in range(ORDER)))

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for first, data, rows in K.text_slices(batch.column(batch.num_columns - 1)):
                size = len(rows) - 1
                keys = ngram_keys(data, rows, ORDER, FOLD)
                telling = keys != blank
                masks, total = model.masks(keys), np.maximum(K.per_row(telling, rows), 1)
                shares = np.zeros((size, len(names)))
                for i, chance in enumerate(model.chance):
                    hits = K.per_row((masks[:, i // 64] & np.uint64(1 << i % 64) > 0) & telling, rows)
                    shares[:, i] = np.clip((hits / total - chance) / max(1 - chance, 1e-9), 0, 1)
                chosen = np.argmax(shares[:, :-1], axis=1) if model.languages else np.zeros(size, int)
                chosen[~_has_letter(data, rows)] = len(model.languages)
                best[first:first + size], score[first:first + size] = chosen, shares[np.arange(size), chosen]
            kept = batch.select(list(range(batch.num_columns - 1)))
            yield pa.record_batch([*kept.columns, pa.array(names[best], pa.string()), pa.array(score)], [*kept.schema.names, "lang_pred", "score"])

    rows = spread(docs.select(*columns, F.col("text").alias("text_to_judge")))
    schema = rows.drop("text_to_judge").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(guess, schema)
