"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs over the whole corpus. Each shard of the
counts is kept as sorted arrays in the shared folder, and the scoring workers
map these files into memory. The model grows with the corpus, not with the
memory of any process.

A word is numbered by its place among the sorted hashes of all training words,
so a pair is one 64-bit number; this limits the vocabulary to 2**32 words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.storage import map_array, save_array, shared_uri, stored
from kinoflow.llm.words import mix, word_hashes

#: Stands for the end of a text, and before the first word of the next.
END = np.uint64(0x5BD1E995A3C59AC3)
#: Entries that a task gathers before it sums them up and hands them on.
GATHERED = 1 << 22
_PARTS = "shard int, keys binary, counts binary"

Files = tuple[tuple[str, ...], ...]


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as (hashes of all tokens, place after each text's end)."""
    for _, words, at in word_hashes(texts):
        ends = at[1:] + np.arange(1, len(at))
        every, is_end = np.empty(len(words) + len(ends), np.uint64), np.zeros(len(words) + len(ends), bool)
        is_end[ends - 1] = True
        every[is_end], every[~is_end] = END, words
        yield every, ends


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted whole numbers as differences, byte plane by byte plane, for compression."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Even ranges of evenly spread 64-bit numbers."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def _parts(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order], shard[order]
    names, first = np.unique(shard, return_index=True)
    last = np.append(first, len(shard))[1:]
    return pa.record_batch({
        "shard": pa.array(names, pa.int32()),
        "keys": pa.array([pack_sorted(keys[a:b]) for a, b in zip(first, last, strict=True)], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
    })


def _counted(texts: DataFrame, keys_of: Callable, shard_of: Callable) -> DataFrame:
    """Sums of equal keys within each task, one row per shard and task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for every, ends in tokens(batch.column(0)):
                held.append(np.unique(keys_of(every, ends), return_counts=True))
                size += len(held[-1][0])
                if size >= GATHERED:
                    keys, counts = sum_by_key(*map(np.concatenate, zip(*held, strict=True)))
                    yield _parts(keys, counts, shard_of(keys))
                    held, size = [], 0
        if held:
            keys, counts = sum_by_key(*map(np.concatenate, zip(*held, strict=True)))
            yield _parts(keys, counts, shard_of(keys))

    return texts.mapInArrow(count, _PARTS)


def _merged(parts: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack_sorted(x.as_py()) for x in parts["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in parts["counts"]])
    return parts["shard"][0].as_py(), *sum_by_key(keys, counts)


def _saved(parts: DataFrame, folder: str, kind: str) -> list:
    """Write each shard's keys and counts; return a row about each shard, by number."""

    def save(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        return pa.table({
            "shard": pa.array([shard], pa.int32()),
            "keys": [save_array(folder, f"keys-{shard}", keys)],
            "counts": [save_array(folder, f"counts-{shard}", counts.astype(kind))],
            "size": [len(keys)],
            "total": [int(counts.sum())],
            "often": [np.bincount(counts[counts < 5], minlength=5)[1:].tolist()],
        })

    about = "shard int, keys string, counts string, size bigint, total bigint, often array<bigint>"
    return sorted(stored(parts.groupBy("shard").applyInArrow(save, about), "shards").collect())


@cache
def _mapped(uris: tuple[str, ...], kind: str) -> list[np.ndarray]:
    return [map_array(uri, kind) if uri else np.empty(0, kind) for uri in uris]


def _places(tables: list[np.ndarray], keys: np.ndarray, shard: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard (number, which keys it holds, their places in it)."""
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(len(tables) + 1))
    for number, table in enumerate(tables):
        which = order[edges[number] : edges[number + 1]]
        if len(which) and len(table):
            place = np.minimum(np.searchsorted(table, keys[which]), len(table) - 1)
            hit = table[place] == keys[which]
            yield number, which[hit], place[hit]


def _by_shard(rows: list, column: str, shards: int) -> tuple[str, ...]:
    found = {row["shard"]: row[column] for row in rows}
    return tuple(found.get(i, "") for i in range(shards))


def discounts(often: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many keys occur 1 to 4 times."""
    if not all(often):
        return np.array([0, 0.5, 0.75, 0.9])
    share = often[0] / (often[0] + 2 * often[1])
    taken = [i - (i + 1) * share * often[i] / often[i - 1] for i in (1, 2, 3)]
    return np.array([0, *np.clip(taken, 0.05, [0.95, 1.95, 2.95])])


class WordPairs:
    """Numbers tokens and forms pairs with the token before."""

    def __init__(self, words: tuple[str, ...], starts: np.ndarray) -> None:
        self.words, self.starts = words, starts

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1 for words that training never saw."""
        distinct, back = np.unique(hashes, return_inverse=True)
        numbers = np.full(len(distinct), -1)
        tables = _mapped(self.words, "u8")
        for shard, which, place in _places(tables, distinct, _shard(distinct, len(tables))):
            numbers[which] = self.starts[shard] + place
        return numbers[back]

    def __call__(self, every: np.ndarray, ends: np.ndarray) -> np.ndarray:
        numbers = self.number(every).astype(np.uint64)
        before = np.roll(numbers, 1)
        before[0] = numbers[-1]  # a block ends with END
        return before << np.uint64(32) | numbers


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all ``documents`` (doc_id, text) under a model of ``training`` (text).

    Columns: doc_id; n_tokens, the words and one end; n_known, those that occur
    in training; train_tokens; base_score, under single words with one added to
    each count; score, under the model. Null texts are empty. Repeated rows get
    equal scores. Without training text every token has probability 1.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_uri(spark, "word-model")
    training = training.select("text")

    single = _saved(_counted(training, lambda every, ends: every, lambda keys: _shard(keys, shards)), folder, "i8")
    vocabulary, total = sum(r["size"] for r in single), sum(r["total"] for r in single)
    if vocabulary >= 1 << 32:
        raise ValueError(f"{vocabulary} distinct words; the model can number 2**32")
    hashes, counts = _by_shard(single, "keys", shards), _by_shard(single, "counts", shards)
    sizes = np.zeros(shards, np.int64)
    sizes[[r["shard"] for r in single]] = [r["size"] for r in single]
    starts = np.cumsum(sizes) - sizes
    pairs_of = WordPairs(hashes, starts)

    double = _saved(_counted(training, pairs_of, lambda keys: _shard(mix(keys), shards)), folder, "f4")
    pairs, pair_counts = _by_shard(double, "keys", shards), _by_shard(double, "counts", shards)
    distinct = sum(r["size"] for r in double)
    less = discounts(np.sum([r["often"] for r in double] or [[0] * 4], axis=0).tolist())

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each shard of pairs adds to its words: discounts as first, pairs as second word."""
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                keys = np.asarray(_mapped(pairs, "u8")[shard])
                taken = less[np.minimum(_mapped(pair_counts, "f4")[shard], 3).astype(int)]
                for side, word, value in ((0, keys >> np.uint64(32), taken), (1, keys & np.uint64(0xFFFFFFFF), np.ones(len(keys)))):
                    word, value = sum_by_key(word, value)
                    home = np.searchsorted(starts + sizes, word, "right")
                    yield _parts(word * np.uint64(2) + np.uint64(side), value.astype("f4"), home)

    def save_contexts(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        values = np.zeros((2, sizes[shard]))
        for part, value in zip(table["keys"], table["counts"], strict=True):
            keys = unpack_sorted(part.as_py())
            np.add.at(values, ((keys & np.uint64(1)).astype(int), (keys >> np.uint64(1)).astype(int) - starts[shard]), np.frombuffer(value.as_py(), "f4"))
        return pa.table({
            "shard": pa.array([shard], pa.int32()),
            "taken": [save_array(folder, f"taken-{shard}", values[0].astype("f4"))],
            "followed": [save_array(folder, f"followed-{shard}", values[1].astype("f4"))],
            "often": [np.bincount(values[1][values[1] < 5].astype(int), minlength=5)[1:].tolist()],
            "more": [int((values[1] > 2).sum())],
        })

    numbers = spark.range(shards).repartition(shards).select(F.col("id").cast("int"))
    parts = numbers.mapInArrow(contexts, _PARTS).groupBy("shard")
    about = "shard int, taken string, followed string, often array<bigint>, more bigint"
    sides = sorted(stored(parts.applyInArrow(save_contexts, about), "contexts").collect())
    taken, followed = _by_shard(sides, "taken", shards), _by_shard(sides, "followed", shards)
    often = np.sum([r["often"] for r in sides] or [[0] * 4], axis=0).tolist()
    less_single = discounts(often)
    spare = less_single[1] * often[0] + less_single[2] * often[1] + less_single[3] * sum(r["more"] for r in sides)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for every, ends in tokens(batch["text"]):
                words, back = np.unique(every, return_inverse=True)
                seen, off, after, number = np.zeros((4, len(words)))
                for shard, which, place in _places(_mapped(hashes, "u8"), words, _shard(words, shards)):
                    number[which] = starts[shard] + place + 1
                    for values, uris, kind in ((seen, counts, "i8"), (off, taken, "f4"), (after, followed, "f4")):
                        values[which] = _mapped(uris, kind)[shard][place]
                low = np.maximum(after - less_single[np.minimum(after, 3).astype(int)], 0) + spare / (vocabulary + 1)
                low = low / distinct if distinct else np.ones(len(words))
                base = np.log10((seen + 1) / (total + vocabulary + 1))
                first = np.roll(back, 1)
                first[0] = back[-1]
                key = number[first].astype(np.uint64) - np.uint64(1) << np.uint64(32) | number[back].astype(np.uint64) - np.uint64(1)
                key, pair = np.unique(key, return_inverse=True)
                times = np.zeros(len(key))
                for shard, which, place in _places(_mapped(pairs, "u8"), key, _shard(mix(key), shards)):
                    times[which] = _mapped(pair_counts, "f4")[shard][place]
                times = np.where((number[first] > 0) & (number[back] > 0), times[pair], 0)
                context = seen[first]
                high = np.maximum(times - less[np.minimum(times, 3).astype(int)], 0) + off[first] * low[back]
                chance = np.where(context > 0, high / np.maximum(context, 1), low[back])
                begins = np.append(0, ends[:-1])
                columns[0].append(ends - begins)
                for column, values in zip(columns[1:], (seen[back] > 0, base[back], np.log10(chance)), strict=True):
                    column.append(np.add.reduceat(values, begins, dtype=np.float64))
            n, known, base, model = (np.concatenate(c) if c else np.empty(0) for c in columns)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": n.astype(np.int64),
                "n_known": known.astype(np.int64),
                "train_tokens": np.full(len(n), total, np.int64),
                "base_score": base,
                "score": model,
            })

    about = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(score, about)
