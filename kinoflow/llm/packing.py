"""Pack tokenized documents into training sequences of nearly equal length."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Tokens packed together; a block leaves less than one sequence of padding.
BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 1_000_000

#: A control character that the tokenizer gives an id of its own.
MARK = "\x01"

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint"
)


class _Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@cache
def encoder(tokenizer_file: str) -> WordwiseEncoder:
    """One encoder for each worker process, so that its tasks share the words."""
    return WordwiseEncoder(tokenizer_file)


class WordwiseEncoder:
    """Token ids of whole texts for a tokenizer that never merges across white space.

    Every distinct word is encoded once and its ids are then looked up.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        (self.mark,) = self._encode(MARK)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = _Words(), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        known = len(self.words)
        number = self.words.__getitem__
        used = []
        for text in texts:
            # The tokenizer lower-cases too; doing it here leaves fewer distinct words.
            text = (text or "").lower() if (text or "").isascii() else text
            used.append(list(map(number, text.replace("\n", " ").split(" "))))
        self._learn(list(islice(self.words, known, None)))
        return [self._gather(np.array(words)) for words in used]

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text, with a mark between them."""
        ids = np.array(self._encode(f" {MARK} ".join(words) + f" {MARK}"), np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words):  # a word holds the mark itself
            each = [self._encode(word) for word in words]
            ids = np.array([i for x in each for i in x], np.uint32)
            ends = np.cumsum([len(x) for x in each], dtype=np.int64)
        else:
            ids, ends = np.delete(ids, marks), marks - np.arange(len(marks))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _gather(self, words: np.ndarray) -> np.ndarray:
        starts, lengths = self.ends[words], self.ends[words + 1] - self.ends[words]
        shifts = starts - np.cumsum(lengths) + lengths
        return self.ids[np.repeat(shifts, lengths) + np.arange(lengths.sum())]


def difference_partition(sizes: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Split items into ``k`` windows of near-equal sums by multiway differencing.

    Returns each item's window and the largest sum. Every item starts as a
    partial partition of its own. The two most uneven partial partitions merge,
    the fullest windows of one with the emptiest of the other, until one is
    left.
    """
    parent = list(range(len(sizes)))  # items, then groups of items that share a window
    heap = [(-x, i, np.array([x]), np.array([i])) for i, x in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, groups = heapq.heappop(heap)
        _, tie, others, more = heapq.heappop(heap)
        shared = max(0, len(sums) + len(others) - k)  # windows that both sides use
        if shared:
            low, high = slice(len(sums) - shared, None), slice(len(others) - shared, None)
            new = np.arange(len(parent), len(parent) + shared)
            parent.extend(new.tolist())
            for group, left, right in zip(new.tolist(), groups[low].tolist(), more[high][::-1].tolist(), strict=True):
                parent[left] = parent[right] = group
            sums[low] += others[high][::-1]
            groups[low] = new
        keep = len(others) - shared
        sums, groups = np.concatenate([sums, others[:keep]]), np.concatenate([groups, more[:keep]])
        down = np.argsort(-sums, kind="stable")
        sums, groups = sums[down], groups[down]
        heapq.heappush(heap, (int((sums[-1] if len(sums) == k else 0) - sums[0]), tie, sums, groups))
    _, _, sums, groups = heap[0]
    window = dict(zip(groups.tolist(), range(k), strict=False))
    for i in range(len(parent) - 1, -1, -1):
        if i not in window:
            window[i] = window[parent[i]]
    return np.array([window[i] for i in range(len(sizes))]), int(sums[0])


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces as (document, start, length, sequence, offset) arrays.

    Documents longer than a sequence first fill whole ones. The remainders are
    split into the smallest number of windows that could hold them; as long as
    a window exceeds the capacity, the number of windows rises.
    """
    full = (np.maximum(lengths, 1) - 1) // capacity
    rest = lengths - full * capacity
    some = np.flatnonzero(rest)
    k = -(-int(rest.sum()) // capacity)
    window = np.empty(0, np.int64)
    while k:
        window, most = difference_partition(rest[some], k)
        if most <= capacity:
            break
        k = max(k + 1, k * most // capacity)
    whole = np.repeat(np.arange(len(lengths)), full)
    number = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    by_window = np.argsort(window, kind="stable")
    some, window = some[by_window], window[by_window]
    before = np.cumsum(rest[some]) - rest[some]
    first = np.searchsorted(window, window)
    return (
        np.concatenate([whole, some]),
        np.concatenate([number, full[some]]) * capacity,
        np.concatenate([np.full(len(whole), capacity), rest[some]]),
        np.concatenate([np.arange(len(whole)), len(whole) + window]),
        np.concatenate([np.zeros(len(whole), np.int64), before - before[first] if len(some) else before]),
    )


def _packer(tokenizer_file: str, end_id: int, capacity: int) -> Callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, done = encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        keys, tokens, held = [], [], 0

        def pieces() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(t) for t in tokens])
            found = pack_lengths(lengths, capacity)
            for at in range(0, len(found[0]), 2000):
                document, start, length, sequence, offset = (x[at : at + 2000] for x in found)
                cut = [tokens[d][s : s + n].tobytes() for d, s, n in zip(document, start, length, strict=True)]
                columns = [[keys[d] for d in document], start, length, cut, lengths[document], sequence + done, offset]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist()), strict=True):
                    keys.append(key)
                    tokens.append(np.append(ids, np.uint32(end_id)).astype("<u4", copy=False))
                    held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield from pieces()
                    done += held  # at least as many as there were sequences
                    keys, tokens, held = [], [], 0
        if keys:
            yield from pieces()

    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id; start and length in the document's ids; ids
    (little-endian unsigned 32-bit); doc_tokens, the document's ids in all;
    sequence_id; offset in that sequence. A document's ids end with
    ``end_id``; a null or empty text has only that one. Pieces of a sequence
    follow each other without gaps.

    Each task packs what it reads in blocks of about ``BLOCK_TOKENS`` tokens,
    so nothing is shuffled and memory does not depend on the input. Repeated
    rows are packed like any others; columns beside doc_id and text are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_packer(tokenizer_file, end_id, capacity), PIECES)
