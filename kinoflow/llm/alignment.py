"""Align the tokens that two tokenizers make of the same texts.

Tokens are rows of a 0/1 matrix over the bytes of the text. The product of one
tokenizer's matrix with the transposed one of the other links the tokens that
overlap. Both tokenizers start anew at white space, so every distinct word is
encoded and aligned once, and texts and corpus add up what their words have.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.storage import stored

#: Bytes of text whose words share one table of links.
BLOCK_BYTES = 1 << 24
#: Words that a worker remembers before it starts anew.
KNOWN_WORDS = 500_000
#: Bytes of new words that are encoded in one go.
LEARNED_TOGETHER = 1 << 20

#: A word begins with its white space. Neither tokenizer merges across this cut.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_FIRST = " a"
_SPACE = "▁"


class Matrix(NamedTuple):
    """Compressed sparse rows of a 0/1 matrix: the columns of row i lie from ends[i] to ends[i + 1]."""

    ends: np.ndarray
    columns: np.ndarray
    width: int


def incidence(column_of: np.ndarray, width: int) -> Matrix:
    """One entry in each row."""
    return Matrix(np.arange(len(column_of) + 1), column_of, width)


def transposed(matrix: Matrix) -> Matrix:
    rows = np.repeat(np.arange(len(matrix.ends) - 1), np.diff(matrix.ends))
    ends = np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=matrix.width))])
    return Matrix(ends, rows[np.argsort(matrix.columns, kind="stable")], len(matrix.ends) - 1)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as each length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def row_sizes(left: Matrix, right: Matrix) -> np.ndarray:
    """Entries that each row of the product gathers, counted without making them."""
    sums = np.concatenate([[0], np.cumsum(np.diff(right.ends)[left.columns])])
    return sums[left.ends[1:]] - sums[left.ends[:-1]]


def row_product(left: Matrix, right: Matrix) -> Matrix:
    """Gustavson's product: row i unites the rows of ``right`` that row i of ``left`` names."""
    lengths = np.diff(right.ends)[left.columns]
    rows = np.repeat(np.arange(len(left.ends) - 1), row_sizes(left, right))
    found = np.unique(rows * right.width + right.columns[_ranges(right.ends[left.columns], lengths)])
    rows, columns = np.divmod(found, max(1, right.width))
    return Matrix(np.searchsorted(rows, np.arange(len(left.ends))), columns, right.width)


class Alignment(NamedTuple):
    """Tokens of both sides, their overlap links, and the groups between common ends."""

    overlaps: Matrix
    groups: np.ndarray
    in_group_a: Matrix
    in_group_b: Matrix

    def group_links(self) -> Matrix:
        """Links of all tokens that share a group; as many as the product of its sides."""
        return row_product(self.in_group_a, transposed(self.in_group_b))


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two ways to cut the same bytes, given by the byte offsets of all ends."""
    size = int(ends_a[-1]) if len(ends_a) else 0
    bytes_a = Matrix(np.concatenate([[0], ends_a]), np.arange(size), size)
    bytes_b = Matrix(np.concatenate([[0], ends_b]), np.arange(size), size)
    groups = np.intersect1d(ends_a, ends_b)
    return Alignment(
        row_product(bytes_a, transposed(bytes_b)),
        groups,
        incidence(np.searchsorted(groups, ends_a), len(groups)),
        incidence(np.searchsorted(groups, ends_b), len(groups)),
    )


class _Tokenizers:
    """Both tokenizers with the bytes that each of their tokens stands for."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        # Printable characters stand for their own byte, all other bytes for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in printable]
        byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
        entries = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(byte_of.get(c, 0) for c in entry)
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(_SPACE, " ").encode()
            for i in range(self.b.vocab_size())
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides for a text that starts with a space; None if either loses bytes."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:], num_threads=1)
        plain = text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != plain or b"".join(map(self.bytes_b.__getitem__, b)) != plain:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


class _Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


#: What is known of each word, in the order of ``WordAligner.sums``.
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


class WordAligner:
    """Aligns distinct words once and remembers the result."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        self.tokenize = _Tokenizers(byte_level_file, piece_file)
        self.forget()

    def forget(self) -> None:
        self.words = _Words()
        self.groups: list[str | None] = []
        self.sums = np.empty((0, len(COUNTS)), np.int64)
        self.ends, self.pairs = np.zeros(1, np.int64), np.empty(0, np.int64)

    def numbers(self, text: str) -> np.ndarray:
        """The number of each word of the text, after a space."""
        return np.array(list(map(self.words.__getitem__, _CUT.split(" " + text))), np.int64)

    def learn(self) -> None:
        """Align all words that are new."""
        new, block, size = list(self.words)[len(self.groups) :], [], 0
        for word in new:
            alone = word[-1].isspace()  # what follows would change its tokens
            if block and (alone or size > LEARNED_TOGETHER):
                self._align(block)
                block, size = [], 0
            block.append(word)
            size += len(word)
            if alone:
                self._align(block)
                block, size = [], 0
        if block:
            self._align(block)

    def _align(self, words: list[str]) -> None:
        ids = self.tokenize(_FIRST + "".join(words))
        if ids is None and len(words) > 1:
            self._align(words[: len(words) // 2])
            self._align(words[len(words) // 2 :])
            return
        if ids is None:
            self.groups.append(None)
            self.sums = np.concatenate([self.sums, np.zeros((1, len(COUNTS)), np.int64)])
            self.ends = np.append(self.ends, self.ends[-1])
            return
        a, b = ids
        ends_a, ends_b = np.cumsum(self.tokenize.size_a[a]), np.cumsum(self.tokenize.size_b[b])
        found = align(ends_a, ends_b)
        stops = np.cumsum([len(word.encode()) for word in [_FIRST, *words]])
        in_a, in_b, in_groups = (np.searchsorted(x, stops, "right") for x in (ends_a, ends_b, found.groups))
        in_links = found.overlaps.ends[in_a]
        shared = np.concatenate([[0], np.cumsum(row_sizes(found.in_group_a, transposed(found.in_group_b)))])[in_a]
        self.sums = np.concatenate([self.sums, np.diff(np.stack([in_a, in_b, in_groups, in_links, shared], 1), axis=0)])
        rows = np.repeat(a, np.diff(found.overlaps.ends))
        self.pairs = np.concatenate([self.pairs, ((rows << 32) + b[found.overlaps.columns])[in_links[0] :]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + in_links[1:] - in_links[0]])
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        cuts_a = np.searchsorted(ends_a, found.groups, "right").tolist()
        cuts_b = np.searchsorted(ends_b, found.groups, "right").tolist()
        texts = [
            f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
            for i, j, k, m in zip([0, *cuts_a], cuts_a, [0, *cuts_b], cuts_b, strict=False)
        ]
        self.groups += [";".join(texts[i:j]) for i, j in zip(in_groups[:-1].tolist(), in_groups[1:].tolist(), strict=True)]


@cache
def aligner(byte_level_file: str, piece_file: str) -> WordAligner:
    """One aligner for each worker process, so that its tasks share the words."""
    return WordAligner(byte_level_file, piece_file)


_BLOCKS = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, groups_sha256 string, "
    "words binary, links binary, ends binary, pairs array<bigint>, counts array<bigint>"
)
_NAMES = ["block", "doc_id", *COUNTS, "groups_sha256", "words", "links", "ends", "pairs", "counts"]
_RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _within(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring ends."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return sums[ends[1:]] - sums[ends[:-1]]


def _align_block(known: WordAligner, block: int, doc_ids: list[int | None], texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    """One row per document with the numbers of its words, then one with the links of these words."""
    words = [known.numbers(text) if text else np.empty(0, np.int64) for text in texts]
    known.learn()
    whole = [all(known.groups[i] is not None for i in set(x.tolist())) for x in words]
    words = [x if kept else x[:0] for x, kept in zip(words, whole, strict=True)]
    ends = np.cumsum([0, *map(len, words)])
    flat = np.concatenate(words)
    sums = _within(known.sums[flat], ends)
    digests = [sha256(";".join(map(known.groups.__getitem__, x.tolist())).encode()).hexdigest() if len(x) else "" for x in words]
    used, local, n = np.unique(flat, return_inverse=True, return_counts=True)
    lengths = known.ends[used + 1] - known.ends[used]
    pairs, links = np.unique(known.pairs[_ranges(known.ends[used], lengths)], return_inverse=True)
    counts = np.bincount(links, np.repeat(n, lengths), len(pairs)).astype(np.int64)
    local = local.astype(np.uint32)
    rows = [[block] * len(words), doc_ids, *sums.T, digests, [local[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]]
    schema = pa.schema([
        *((name, pa.int64()) for name in _NAMES[:7]), ("groups_sha256", pa.string()), *((name, pa.binary()) for name in _NAMES[8:11]),
        *((name, pa.list_(pa.int64())) for name in _NAMES[11:]),
    ])
    rows += [[None] * len(words)] * 4
    yield pa.record_batch([pa.array(x, t) for x, t in zip(rows, schema.types, strict=True)], schema=schema)
    table = [links.astype(np.uint32).tobytes(), np.cumsum([0, *lengths]).astype(np.uint32).tobytes(), pairs, counts]
    last = [block, *[None] * 8, *table]
    yield pa.record_batch([pa.array([x], t) for x, t in zip(last, schema.types, strict=True)], schema=schema)


def _add_up(rows: pa.Table, values: pa.Table) -> pa.Table:
    """Sum the corpus-wide values of each document's links."""
    is_table = rows["links"].is_valid()
    table, rows = rows.filter(is_table), rows.filter(rows["links"].is_null())
    links, ends = (np.frombuffer(table[c][0].as_py(), np.uint32).astype(np.int64) for c in ("links", "ends"))
    by_place = np.zeros((len(values), 2), np.int64)
    by_place[values["place"].to_numpy()] = np.stack([values["best"].to_numpy(), values["count"].to_numpy()], 1)
    by_word = _within(by_place[links], ends)
    words = [np.frombuffer(x, np.uint32) for x in rows["words"].to_pylist()]
    sums = _within(by_word[np.concatenate(words)], np.cumsum([0, *map(len, words)]))
    kept = rows.select(["doc_id", *COUNTS]).append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))
    return kept.append_column("groups_sha256", rows["groups_sha256"])


def align_documents(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document: how its tokens of both tokenizers line up.

    n_a, n_b: tokens. n_links: pairs of tokens that overlap. n_groups: parts
    between offsets where tokens of both sides end; groups_sha256 is the digest
    of their ids. n_group_links: pairs of tokens within a group. count_sum adds
    for each link how often its pair of ids is linked in the whole corpus;
    n_best counts the links whose pair is the most frequent of its second id.

    Null and empty texts, and those that either tokenizer cannot give back
    exactly, have no tokens: zeros and an empty digest. Needs doc_id and text;
    repeated rows get rows of their own.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = aligner(byte_level_file, piece_file), TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size > BLOCK_BYTES:
                    yield from _align_block(known, number, doc_ids, texts)
                    doc_ids, texts, size, number = [], [], 0, number + 1
                    if len(known.words) > KNOWN_WORDS:
                        known.forget()
        if doc_ids:
            yield from _align_block(known, number, doc_ids, texts)
            if len(known.words) > KNOWN_WORDS:
                known.forget()

    rows = stored(documents.select("doc_id", "text").mapInArrow(blocks, _BLOCKS), "aligned-blocks")
    pairs = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.*")
    counts = pairs.groupBy("pairs").agg(F.sum("counts").alias("count")).withColumn("b", F.col("pairs").bitwiseAND((1 << 32) - 1))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    values = pairs.join(counts, "pairs").select(F.col("block").alias("of_block"), "place", "count", "best")
    rows = rows.drop("pairs", "counts")
    return rows.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(_add_up, _RESULT)
