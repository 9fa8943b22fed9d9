"""Tell the language of a text: first its family, then the language within it.

Families differ widely; the languages within one are close. Each decision is
made by linear support vector machines, one for every two candidates, on how
often short runs of letters occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoflow.llm.storage import stored

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "romance": "an ast ca co es fr fur gl it la lij oc pms pt rm ro sc scn vec wa",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "turkic": "az ba cv kk ky tk tr tt ug uz",
    "uralic": "et fi hu se",
}
#: Documents of each language that are learned from, at most about this many.
LEARNED_ROWS = 1_000
#: Runs of three letters share this many counters.
COUNTERS = 4_096
UNKNOWN = "und"

_SLICE = 1 << 20
_random = np.random.default_rng(11)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_LOWERED[[x for x in range(128) if not chr(x).isalpha()]] = 32
_CODES = _random.integers(0, COUNTERS, (3, 256))[:, _LOWERED]


def letter_runs(text: bytes) -> np.ndarray:
    """Square roots of the shares of all runs of three bytes of the whole text.

    A-Z count as a-z, and other ASCII characters as spaces.
    """
    counts = np.zeros(COUNTERS)
    text = b" " + text + b" "
    for start in range(0, len(text) - 2, _SLICE):
        part = np.frombuffer(text, np.uint8, min(_SLICE + 2, len(text) - start), start)
        counts += np.bincount(_CODES[0, part[:-2]] ^ _CODES[1, part[1:-1]] ^ _CODES[2, part[2:]], minlength=COUNTERS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def _add_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [letter_runs(text.as_buffer().to_pybytes()) for text in batch["text"]]
        yield pa.record_batch([batch["lang"], pa.array(runs, pa.list_(pa.float64()))], ["lang", "runs"])


class Duel(NamedTuple):
    """A plane between two candidates; the margin is positive for the second."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


def _duels(rows: DataFrame, sides: dict[str, list[str]]) -> list[Duel]:
    """A machine for every two sides, each a list of languages."""
    duels = []
    for first, second in combinations(sorted(sides), 2):
        both = rows.where(F.col("lang").isin(sides[first] + sides[second]))
        both = both.select("features", F.col("lang").isin(sides[second]).cast("double").alias("label"))
        model = LinearSVC(maxIter=50, regParam=1e-4, standardization=False).fit(both)
        duels.append(Duel(first, second, model.coefficients.toArray(), model.intercept))
    return duels


def _winner(runs: np.ndarray, candidates: list[str], duels: list[Duel]) -> tuple[str, float]:
    """The candidate with the best mean result, from 0 to 1, of all its duels."""
    if len(candidates) == 1:
        return candidates[0], 1.0
    results = dict.fromkeys(candidates, 0.0)
    for first, second, weights, intercept in duels:
        chance = 1 / (1 + np.exp(-np.clip(2 * (runs @ weights + intercept), -50, 50)))
        results[first] += 1 - chance
        results[second] += chance
    best = max(results, key=results.__getitem__)
    return best, float(results[best] / (len(candidates) - 1))


class LanguageModel(NamedTuple):
    """Families with their languages, the duels between families, and those within each."""

    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        runs = letter_runs(text.encode())
        family, sure = _winner(runs, sorted(self.families), self.between)
        lang, surer = _winner(runs, self.families[family], self.within[family])
        return lang, sure * surer


def learn_languages(labelled: DataFrame, rows: int = LEARNED_ROWS) -> LanguageModel:
    """Fit the machines on about ``rows`` documents of each language, chosen by a hash.

    ``labelled`` has doc_id, text and lang; rows without text or lang are left
    out, and copies of a text count once.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    # One row per language code, however many documents there are.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) * F.col("documents")
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw < rows * 1_000_000).select("lang", "text").distinct()
    learned = stored(drawn.mapInArrow(_add_runs, "lang string, runs array<double>"), "letter-runs")
    langs = sorted(row["lang"] for row in learned.select("lang").distinct().collect())
    family_of = {lang: family for family, codes in FAMILIES.items() for lang in codes.split()}
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(family_of.get(lang, f"only {lang}"), []).append(lang)
    learned = learned.select("lang", array_to_vector("runs").alias("features"))
    within = {family: _duels(learned, {lang: [lang] for lang in members}) for family, members in families.items()}
    return LanguageModel(families, _duels(learned, families), within)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """All columns of ``documents`` packed in ``row``, and lang_pred and score (0 to 1).

    The prediction depends on the text alone. A null text and one without any
    letter are ``und`` with score 0, as is every text when nothing is labelled.
    Repeated rows get equal predictions.
    """
    model = learn_languages(labelled)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*(model.predict(text.as_py()) for text in batch["text"]), strict=True) if len(batch) else ((), ())
            yield pa.record_batch([batch["row"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    rows = documents.select("text", F.struct(*documents.columns).alias("row"))
    return rows.mapInArrow(predict, StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double"))
