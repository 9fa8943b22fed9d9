"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as the output
of a noisy channel: each becomes a lattice of possible letters, and the most
likely path under a character language model replaces it. The restored text is
scored with words learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Labelled documents that the word weights are learned from, at most about this many.
LABELLED_ROWS = 20_000
#: A word counts as a sign only when it follows this many different words in
#: toxic text, so that one text copied many times proves nothing.
LEAST_CONTEXTS = 8

#: Letters that a sign can stand for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il",
    "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou",
}
_SIGN = "[" + re.escape("".join(SIGNS)) + "]"
_ONE = f"(?:[a-z]|{_SIGN})"
_DISGUISED = re.compile(
    rf"(?<!{_ONE}){_ONE}([ ._-]){_ONE}(?:\1{_ONE}){{2,}}(?!{_ONE})"  # spaced out
    rf"|(?<![a-z])[a-z]*(?:{_SIGN}+[a-z]+)+{_SIGN}*"  # signs before letters
    rf"|(?<![a-z])[a-z]+{_SIGN}+"  # signs after letters only
    r"|(?<![a-z])[a-z]*?([a-z])\2\2[a-z]*"  # letters three times or more
)
#: Log probability that a sign at the edge of a word is no letter of it.
_NO_LETTER = math.log(1 / 27)
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = np.zeros(256, np.int64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
_KINDS = np.minimum(_LETTERS, 1).astype(np.uint8)
_KINDS[[ord(sign) for sign in SIGNS]] = 2


def _letter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for text in batch.column(0).drop_null():
            code = _LETTERS[np.frombuffer(b"  " + text.as_buffer().to_pybytes() + b" ", np.uint8)]
            counts += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
    yield pa.record_batch({"run": np.flatnonzero(counts), "n": counts[counts > 0]})


def character_model(texts: DataFrame, words: Iterable[str] = ()) -> np.ndarray:
    """Log probabilities of a letter after two others, from all of ``texts``.

    The table has 27**3 entries (0 stands for anything but a-z) for input of
    any size. A tenth of the weight goes to ``words``.
    """
    counts = np.zeros(27**3)
    for run, n in texts.mapInArrow(_letter_runs, "run bigint, n bigint").groupBy("run").agg(F.sum("n")).collect():
        counts[run] = n
    known = np.zeros(27**3)
    for word in words:
        code = _LETTERS[np.frombuffer(f"  {word} ".encode(), np.uint8)]
        np.add.at(known, code[:-2] * 729 + code[1:-1] * 27 + code[2:], 1)

    def shares(table: np.ndarray) -> np.ndarray:
        table = table.reshape(27, 27, 27)
        return (table + 0.01) / (table.sum(axis=2, keepdims=True) + 0.27)

    return np.log(0.9 * shares(counts) + 0.1 * shares(known) if known.any() else shares(counts))


def decode(disguised: str, model: np.ndarray) -> str:
    """The most likely plain word behind a disguised one (Viterbi search).

    Signs at either edge can also be punctuation and stand for nothing.
    """
    signs = re.sub(r"[ ._-]", "", disguised)
    columns = []
    for run in re.finditer(r"(.)\1*", signs):
        letters = SIGNS.get(run[1], run[1])
        columns.append([x * n for x in letters for n in ((1, 2) if len(run[0]) > 2 else (len(run[0]),))])
        if run[1] in SIGNS and (run.start() == 0 or run.end() == len(signs)):
            columns[-1].append("")
    paths = {(0, 0): (0.0, "")}  # the last two letters, their best path
    for options in [*columns, [" "]]:
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for option in options:
                now, x, y = score if option else score + _NO_LETTER, a, b
                for letter in option:
                    z = int(_LETTERS[ord(letter)]) if letter < "\x7f" else 0
                    now, x, y = now + model[x, y, z], y, z
                if now > ahead.get((x, y), (-math.inf, ""))[0]:
                    ahead[x, y] = now, text + option
        paths = ahead
    return max(paths.values())[1].strip()


def may_be_disguised(text: bytes) -> bool:
    """Whether any disguise can occur; a quick test that rules out most texts."""
    code = np.frombuffer(text, np.uint8)
    if len(code) < 3:
        return False
    kind = _KINDS[code]
    if (kind[:-1] + kind[1:] == 3).any():
        return True
    letter = _LETTERS[code]
    same = (letter[1:] == letter[:-1]) & (letter[1:] > 0)
    if (same[1:] & same[:-1]).any():
        return True
    edge = np.concatenate([[0], kind, [0]])
    alone = (kind > 0) & (edge[:-2] == 0) & (edge[2:] == 0)
    return bool((alone[:-6] & alone[2:-4] & alone[4:-2] & alone[6:]).any())


def restorer(model: np.ndarray) -> Callable[[str], str]:
    """A function that lower-cases a text and decodes its disguised words."""
    known = lru_cache(100_000)(lambda word: decode(word, model))
    return lambda text: _DISGUISED.sub(lambda found: known(found[0]), text.lower())


def _word_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = _WORD.findall((text or "").lower())
            for word, before in dict(zip(words, ["", *words], strict=False)).items():
                row = seen.setdefault(word, [0, 0, 0])
                row[toxic] += 1
                row[2] |= toxic << (crc32(before.encode()) % 63)
        clean, dirty, contexts = zip(*seen.values(), strict=True) if seen else ((), (), ())
        columns = [pa.array(list(seen), pa.string()), *(pa.array(x, pa.int64()) for x in (clean, dirty, contexts))]
        yield pa.record_batch(columns, ["word", "clean", "toxic", "contexts"])


def learn_words(documents: DataFrame, labels: DataFrame) -> tuple[float, dict[str, float]]:
    """Prior log-odds of toxic text, and the log-odds each telling word adds.

    ``labels`` holds doc_id and toxic (0 or 1); other values are left out. At
    most about ``LABELLED_ROWS`` of them, chosen by a hash, are used.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, LABELLED_ROWS / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    totals = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    rows = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    words = rows.mapInArrow(_word_evidence, "word string, clean bigint, toxic bigint, contexts bigint")
    words = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic")), F.bit_or("contexts").alias("contexts"))
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    words = words.where(F.bit_count("contexts") >= LEAST_CONTEXTS).select("word", F.log(lift).alias("weight"))
    weights = {row["word"]: row["weight"] for row in words.where("weight > 2").collect()}
    return math.log((toxic + 0.5) / (clean + 0.5)), weights


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``documents`` packed in ``row``, and ``score`` from 0 to 1.

    Scores depend on the text alone; a null or empty one gets the score of a
    text without telling words. Without labels of both kinds that is all that
    any text gets. Repeated rows get equal scores.
    """
    prior, weights = learn_words(documents, labels)
    model = character_model(documents.select("text"), weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, telling = restorer(model), frozenset(weights)
        for batch in batches:
            scores = []
            for text in batch["text"]:
                plain = (text.as_py() or "").lower()
                found = telling.intersection(_WORD.findall(plain))
                if text.is_valid and may_be_disguised(text.as_buffer()):
                    found |= telling.intersection(_WORD.findall(restore(plain)))
                logit = prior + sum(weights[word] for word in sorted(found))
                scores.append(1 / (1 + math.exp(-max(-50.0, min(50.0, logit)))))
            yield pa.record_batch([batch["row"], pa.array(scores, pa.float64())], ["row", "score"])

    rows = documents.select("text", F.struct(*documents.columns).alias("row"))
    return rows.mapInArrow(score, StructType([rows.schema["row"]]).add("score", "double"))
