"""Language identification, source divergence and token alignment on small made-up rows."""

import collections
import os
import random
from functools import cache
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from kinoflow.llm import alignment, divergence, languages
from tests.compare import assert_same

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string, lang string, source string, id int, `group` string, row int, lang_pred int"
ODD = [
    None, "", " ", " \n ", "12 34!", "É " * 3000, "x" * 40000, "a  b\n\n c\t d\n  e ", "a▁b c", "<|endoftext|> </s> <0x41>",
    "日本語 テキスト\n中文", "don't  we're\x1c !\x85?", "ﬁ ① Å", "the-cat The the", "THE, the.",
]
SOUNDS = {"en": "th the ing and er on ly wh", "de": "sch ung der ein ich keit ver", "fr": "eau que la ment ou le tion", "es": "cion os que ado el mente ar"}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    made = [
        (" ".join("".join(draw.choices(SOUNDS[lang].split(), k=draw.randint(1, 3))) for _ in range(draw.choice([4, 40, 200]))), lang)
        for lang in SOUNDS for _ in range(60)
    ]
    texts = [*made, *((text, None) for text in ODD), *((text, "en") for text in ODD)]
    draw.shuffle(texts)
    return [(i, text, lang, draw.choice(["a", "b", None, "empty"]), i, "x", i, 0) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA)


def test_languages_of_held_out_texts(spark, documents, rows):
    learned = documents.where("doc_id % 3 > 0")
    found = {r.row.doc_id: r for r in languages.identify_languages(documents, learned).collect()}
    assert len(found) == len(rows)
    tested = [(found[i].lang_pred, lang) for i, text, lang, *_ in rows if i % 3 == 0 and lang and text not in ODD and len(text) > 50]
    assert len(tested) > 40 and np.mean([a == b for a, b in tested]) > 0.95
    for i, text, *rest in rows:
        assert 0 <= found[i].score <= 1 and tuple(found[i].row) == (i, text, *rest)
        assert (found[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
    nothing = languages.identify_languages(documents, documents.limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)} and len(nothing) == len(rows) + 2
    alone = languages.identify_languages(documents, documents.where("lang = 'fr'")).collect()
    assert {r.lang_pred for r in alone} == {"und", "fr"}


def test_close_languages_are_decided_within_their_family(documents):
    model = languages.learn_languages(documents)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert [(x.first, x.second) for x in model.between] == [("germanic", "romance")]
    assert [(x.first, x.second) for x in model.within["romance"]] == [("es", "fr")]


def test_long_texts_are_read_to_the_end():
    text = b"abc " * 400_000 + b"zq"
    whole, start = languages.letter_runs(text), languages.letter_runs(text[:-2])
    assert abs((whole**2).sum() - 1) < 1e-9 and (whole != start).any()


@pytest.mark.parametrize("together", [1, 1 << 25])
def test_divergence_equals_sql(spark, documents, monkeypatch, together):
    monkeypatch.setattr(divergence, "COUNTED_TOGETHER", together)
    con = duckdb.connect()
    con.register("documents", documents.select("text", "lang", "source").toArrow())
    want = con.sql(divergence.SOURCE_DIVERGENCE_SQL)
    found = divergence.audit_sources(documents)
    assert found.where("part = 'term'").count() > 10
    assert_same(found, want.fetchall(), want.columns)


def test_divergence_without_frequent_terms(spark, documents):
    assert {(r.part, r.value) for r in divergence.audit_sources(documents, least=10_000).collect()} == {("pair", 0)}
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    n, total = 9_000_000_000_000_000, 9_100_000_000_000_000
    row = spark.sql(f"SELECT {n} n, {total} total, 77L terms").select(divergence.share(*(divergence.F.col(c) for c in ("n", "total", "terms")))).first()
    assert row[0] == 1 + 10**9 * (n + 5) // (total + 5 * 77)


@cache
def tokenizers():
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b, alignment._Tokenizers(*FILES)


def brute_force(text):
    """Tokens, links and groups of one whole text, compared pair by pair."""
    a, b, known = tokenizers()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    cuts = [np.cumsum([0, *(len(table[i]) for i in x)]).tolist() for table, x in zip((known.bytes_a, known.bytes_b), ids, strict=True)]
    whole = [b"".join(table[i] for i in x) == (" " + text).encode() for table, x in zip((known.bytes_a, known.bytes_b), ids, strict=True)]
    if not all(whole):
        return [], [], [], []
    spans = [list(zip(x, x[1:], i, strict=False)) for x, i in zip(cuts, ids, strict=True)]
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    ends = sorted(set(cuts[0]) & set(cuts[1]))
    groups = [[[str(i) for s, e, i in side if first <= s and e <= last] for side in spans] for first, last in zip(ends, ends[1:], strict=False)]
    return *ids, links, groups


def test_alignment_equals_brute_force(spark, documents, rows):
    short = [row for row in rows if len(row[1] or "") < 700]
    want = {i: brute_force(text) if text else ([], [], [], []) for i, text, *_ in short}
    counts = collections.Counter(link for _, _, links, _ in want.values() for link in links)
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = alignment.align_documents(spark.createDataFrame(short, SCHEMA), *FILES).collect()
    assert len(found) == len(short)
    for r in found:
        a, b, links, groups = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), len(groups))
        assert r.n_group_links == sum(len(x) * len(y) for x, y in groups)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_of_repeated_long_and_no_rows(documents):
    found = alignment.align_documents(documents, *FILES).collect()
    assert len(found) == documents.count() and max(r.n_a for r in found) > 2000
    assert alignment.align_documents(documents.limit(0), *FILES).count() == 0


def test_products_of_sparse_matrices():
    draw = np.random.default_rng(4)
    left, right = draw.random((9, 7)) < 0.3, draw.random((7, 11)) < 0.3

    def sparse(dense):
        return alignment.Matrix(np.concatenate([[0], np.cumsum(dense.sum(1))]), np.nonzero(dense)[1], dense.shape[1])

    product = alignment.row_product(sparse(left), sparse(right))
    want = sparse(left.astype(int) @ right > 0)
    assert all((x == y).all() for x, y in zip(product[:2], want[:2], strict=True))
    assert (alignment.row_sizes(sparse(left), sparse(right)) == (left.astype(int) @ right).sum(1)).all()
    assert all((x == y).all() for x, y in zip(alignment.transposed(sparse(left))[:2], sparse(left.T)[:2], strict=True))
    found = alignment.align(np.array([2, 3, 6]), np.array([1, 3, 4, 6]))
    assert found.group_links().columns.tolist() == [0, 1, 0, 1, 2, 3]


def test_corpus_stages_keep_columns_of_any_name(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("the of and to in a is that for it was on are with".split() + [f"word{i}" for i in range(40)], k=120)) for _ in range(12)]
    rows = [(i, text, "en", f"s{i % 2}", -5, "kept", 7, 8, 9) for i, text in enumerate([*texts, texts[0]])]
    names = "doc_id long, text string, lang string, source string, words_in_text int, text_key string, id int, size int, document int"
    documents = spark.createDataFrame(rows, names)
    stages = [corpus_pipeline.drop_poor, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources]
    for stage in stages:
        left = stage(spark, documents, "")
        assert left.columns == documents.columns and set(map(tuple, left.collect())) <= set(rows)
    assert corpus_pipeline.drop_near_copies(spark, documents, "").count() == 12
