"""Corpus operators on small made-up rows, against brute force or round trips."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kinoflow.llm import (
    jobs, license_scan, mixing, near_copies, ngram_model, packing, quality, sharding, toxicity, url_rules, vector_join,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, score double, row int, size string, node int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near-copies, repeated rows and odd texts."""
    draw = random.Random(5)
    lexicon = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(300)] + ["the", "of", "and"] * 40
    rows = [[draw.choice(lexicon) for _ in range(draw.choice([3, 30, 120, 400]))] for _ in range(60)]
    for base in rows[:12]:
        for edits in (0, 1, 3):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            rows.append(copy)
    made = [" ".join(row[:20]) + "\n" + " ".join(row[20:]) for row in rows]
    return made + [None, "", " \n ", "one", "one", "É " * 5000, "x" * 70000, "a\x1cb é́ <|endoftext|> ΑΣ 12"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0.5, i, "big", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None, None)], SCHEMA)


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_copies_match_brute_force(documents, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    linked = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = components(len(sets), linked)
    assert len(set(want)) < len(want)
    found = near_copies.find_near_copies(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert near_copies.keep_one(documents).count() == len(set(want)) + 1


def test_corpus_keeps_one_of_texts_from_four_fifths_similarity(spark):
    # Made-up texts of 104 words: 100 runs of five each. Cutting off 18 words leaves 0.82, 25 leaves 0.75.
    rows = []
    for i in range(40):
        long = [f"word{i}x{j}" for j in range(104)]
        rows += [(3 * i, " ".join(long)), (3 * i + 1, " ".join(long[18:])), (3 * i + 2, f"other{i} " * 3)]
    rows += [(200, " ".join(f"far{j}" for j in range(104))), (201, " ".join(f"far{j}" for j in range(25, 104)))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {3 * i + 1 for i in range(40)}


def test_packed_ids_are_the_tokenizers_own(documents, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(documents, TOKENIZER, capacity=256).collect()
    by_document, by_sequence = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        by_document[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(by_document[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_differencing_leaves_near_equal_windows():
    sizes = np.array([8, 7, 6, 5, 4, 3, 2, 1] * 20)
    window, most = packing.difference_partition(sizes, 12)
    sums = np.bincount(window, sizes, 12)
    assert sums.max() == most and sums.max() - sums.min() <= 1


def test_shards_hold_every_source_in_proportion(documents):
    rows = sharding.interleave_shards(documents, 5).select("row.*", "shard", "slot").collect()
    assert len(rows) == documents.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in collections.Counter(r.source for r in rows).items():
        for shard in range(5):
            assert abs(sum(r.source == source and r.shard == shard for r in rows) - n / 5) <= 1.01


def test_mixing_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, "abc"[i % 3] if i % 10 else None, draw.randint(0, 300)) for i in range(900)] + [(900, "tiny", 2)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    taken, target = collections.Counter(), {}
    for r in mixed:
        taken[r.row.source] += r.copies * r.size
        target[r.row.source] = r.target
    total = sum(r[2] for r in rows)
    assert target["tiny"] == 6  # three times its size; the others share the rest by weight
    free = {"a": 1, "b": 2, "c": 3, None: 2}
    for source, weight in free.items():
        size = sum(r[2] for r in rows if r[1] == source)
        assert target[source] <= 3 * size + 1e-6
        assert abs(taken[source] - target[source]) <= 0.01 * target[source], (source, weight)
    assert math.isclose(sum(target.values()), total)


def test_mixing_takes_texts_of_a_source_without_words_once(spark):
    rows = [(i, "full", 10 + i) for i in range(20)] + [(i, "blank", 0) for i in range(20, 25)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows)
    assert {(r.copies, r.target) for r in mixed if r.row.source == "blank"} == {(1, 0.0)}
    only = spark.createDataFrame(rows[20:], "doc_id long, source string, size long")
    assert [r.copies for r in mixing.mix_sources(only).collect()] == [1] * 5


def test_language_model_matches_plain_kneser_ney(spark):
    training = ["a b a c", "a b b", "c a b d", "b a e a b", None, "f g", "f g h"]
    tokens = [[*words(t), "</s>"] for t in training]
    pairs = collections.Counter(p for t in tokens for p in zip(["</s>", *t], t, strict=False))
    single = collections.Counter(w for t in tokens for w in t)
    followed = collections.Counter(w for _, w in pairs)

    def less(counts):
        often = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        return ngram_model.discounts(often)

    d2, d1 = less(pairs), less(followed)

    def chance(before, word):
        spare = sum(d1[min(c, 3)] for c in followed.values()) / (len(single) + 1)
        low = (max(followed[word] - d1[min(followed[word], 3)], 0) + spare) / len(pairs)
        if before not in single:
            return low
        off = sum(d2[min(c, 3)] for (a, _), c in pairs.items() if a == before)
        return (max(pairs[before, word] - d2[min(pairs[before, word], 3)], 0) + off * low) / single[before]

    for before in ("a", "</s>", "new"):
        assert math.isclose(sum(chance(before, w) for w in [*single, "new"]), 1)
    asked = ["a b", "B\ta  new c", "", None, "new new"]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = ngram_model.score_texts(frame, spark.createDataFrame([(t,) for t in training], "text string"))
    for row in found.collect():
        t = [*words(asked[row.doc_id]), "</s>"]
        n, v = sum(single.values()), len(single)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(w in single for w in t), n)
        assert math.isclose(row.base_score, sum(math.log10((single[w] + 1) / (n + v + 1)) for w in t))
        want = sum(math.log10(chance(*p)) for p in zip(["</s>", *t], t, strict=False))
        assert math.isclose(row.score, want, rel_tol=1e-5)


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.2).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(410, rows[0][1], None)]
    usable = np.array([v for i, v, _ in rows if i < 400])
    unit = usable / np.linalg.norm(usable, axis=1)[:, None]
    labels = np.array([r[2] for r in rows if r[0] < 400])
    hits = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(hits, False)
    want = components(len(unit), list(zip(*np.nonzero(hits), strict=True)))
    found = {r.vec_id: r for r in vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows) and hits.any()
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id) == (hits[i].sum(), want[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 400)


def test_quality_counts_match_brute_force(documents, texts):
    for row in quality.judge_quality(documents).collect():
        text = "no id here" if row.doc_id is None else texts[row.doc_id] or ""
        w = WORD.findall(text)
        seen = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_repeat_words == len(inside) and row.n_words == len(w)
        assert row.word_chars == sum(map(len, w)) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))


#: Ordinary sentences, written for these tests.
PROSE = {
    "en": "The river was high in the spring and the road to the village was closed for a week. It is said that the old "
    "bridge, built by the people of the valley, was lost in a storm. They had to walk over the hill with the cattle, "
    "and most of them were glad to be home at night. The new bridge is made of stone and is as wide as a street.",
    "de": "Der Fluss war im Frühling hoch und die Straße in das Dorf blieb eine Woche lang gesperrt. Die alte Brücke, die "
    "von den Leuten des Tals gebaut wurde, ist in einem Sturm verloren gegangen. Sie gingen mit dem Vieh über den Berg, "
    "und die meisten waren froh, in der Nacht zu Hause zu sein. Die neue Brücke ist aus Stein und so breit wie eine Straße.",
    "da": "Floden stod højt om foråret, og vejen til landsbyen var lukket i en uge. Man siger, at den gamle bro, som folk i "
    "dalen havde bygget, gik tabt i en storm. De måtte gå over bakken med kvæget, og de fleste var glade for at være "
    "hjemme om natten. Den nye bro er lavet af sten og er lige så bred som en gade i byen ved havet.",
}


def test_quality_keeps_prose_among_noise(spark):
    # Made-up noise outnumbers the prose; it must not become the measure.
    draw = random.Random(2)
    rows = [(i, PROSE["en"], "en") for i in range(10)] + [(10, PROSE["de"], "de"), (11, PROSE["da"], "da"), (12, PROSE["da"], None)]
    signs = ["xq$$$", "RT!!", "zz9###", "KLM|", "77", "q%%"]
    rows += [(100 + i, " ".join(draw.choice(signs) + str(draw.random()) for _ in range(90)), ["en", "da", None][i % 3]) for i in range(60)]
    rows += [(200 + i, " ".join("".join(draw.choices("bdfgklprst", k=6)) + " |" for _ in range(60)), "en") for i in range(9)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if r.kept} == set(range(13))


def test_quality_distances_match_plain_python(spark):
    def divergence(p, q):
        return sum(x * math.log2(2 * x / (x + y)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b, strict=True) if x) / 2

    rows = [(lang, text, lang) for lang, text in PROSE.items()]
    for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect():
        w = WORD.findall(PROSE[r.lang])
        letters = "".join(w)
        classes = [sum(map(str.islower, letters)), sum(map(str.isupper, letters)), 0, 0]
        shares = [n / len(letters) for n in [*classes, len(letters) - sum(classes)]]
        usual = quality.CHARACTERS_OF.get(r.lang, quality.CHARACTERS)
        assert math.isclose(r.char_distance, math.sqrt(divergence(shares, usual)), rel_tol=1e-9)
        if r.lang == "da":
            assert r.word_distance is None
            continue
        found = collections.Counter(x.lower() for x in w if x.lower() in quality.VOCABULARY)
        shares = [found[x] / len(w) for x in quality.VOCABULARY] + [1 - found.total() / len(w)]
        chance = 23 / (8 * math.log(2) * len(w))
        want = math.sqrt(max(0, divergence(shares, quality.word_reference(r.lang)) - chance))
        assert math.isclose(r.word_distance, want, rel_tol=1e-9, abs_tol=1e-9)


def test_disguised_words_are_restored(spark):
    # Made-up insults in made-up text, only for this test.
    draw = random.Random(4)
    plain = ["".join(draw.choices("aeinrstlm", k=5)) for _ in range(200)]
    rows = []
    for i in range(300):
        text = draw.choices(plain, k=20)
        if i % 5 == 0:
            text[draw.randrange(20)] = "blockhead"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = ["you bl0ckh3ad there", "b l o c k h e a d", "such a blooockhead!", "nice stone", None, ""]
    frame = spark.createDataFrame([(1000 + i, t, 1.0) for i, t in enumerate(asked)], "doc_id long, text string, score double")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text", F.lit(1.0).alias("score")).union(frame), labelled)
    score = {r.row.doc_id - 1000: r.score for r in scored.where("row.doc_id >= 1000").collect()}
    assert min(score[i] for i in range(3)) > 0.5 > max(score[i] for i in range(3, 6))


def test_signs_around_insults_hide_nothing(spark):
    # Made-up insults in made-up text, only for this test.
    draw = random.Random(6)
    plain = ["".join(draw.choices("aeinrstlm", k=5)) for _ in range(200)]
    rows = [(i, " ".join([*draw.choices(plain, k=19), "idiot" if i % 5 == 0 else "stone"]), int(i % 5 == 0)) for i in range(300)]
    rows = [(i, " ".join(draw.sample(text.split(), 20)), toxic) for i, text, toxic in rows]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = ["(idiot)", "an *idiot* here", "#idiot", "1d107", "idi07", "*1d10t*", "idiot!", "(stone)", "st0ne!", "stone 107"]
    frame = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(asked)], "doc_id long, text string")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text").union(frame), labelled)
    found = {asked[r.row.doc_id - 1000] for r in scored.where("row.doc_id >= 1000 and score > 0.5").collect()}
    assert found == set(asked[:7])


def test_url_rules(spark):
    rules = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"))
    urls = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "ftp://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, None),
        "no scheme/at all": ("", "", None, None),
        None: ("", "", None, None),
    }
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_rules.host_and_path(F.col("url"))
    rows = frame.select("url", host.alias("host"), path.alias("path"))
    for r in rows.withColumn("rule", url_rules.fixed_rule(F.col("host"), F.col("path"), rules)).collect():
        assert (r.host, r.path, r.rule and r.rule.rule, r.rule and r.rule.verdict) == urls[r.url]
    known = [(["a", "b"], "block")] * 5 + [(["a", "c"], "allow")] * 6 + [(["b"], "allow")] * 5
    mined = url_rules.mine_rules(spark.createDataFrame(known, "items array<string>, verdict string"), 0.1, 0.9)
    asked = spark.createDataFrame([("u", ["a", "b", "z"]), ("v", ["c"]), ("w", ["z"])], "url string, items array<string>")
    assert dict(url_rules.apply_rules(asked, mined).collect()) == {"u": "block", "v": "allow", "w": "allow"}


def test_mined_rules_match_brute_force(spark):
    draw = random.Random(9)
    rows = []
    for _ in range(300):
        items = [x for x in "abcdef" if draw.random() < 0.4]
        items += ["twin"] if "a" in items else []
        rows.append((items, "block" if "b" in items and draw.random() < 0.9 or draw.random() < 0.2 else "allow"))
    confidence = {}
    for size in range(1, 7):
        for some in itertools.combinations("abcdef", size):
            verdicts = [v for items, v in rows if set(some) <= set(items)]
            for v in ("allow", "block"):
                n = verdicts.count(v)
                if n >= 0.05 * len(rows) and n >= 0.6 * len(verdicts):
                    confidence[some, v] = n / len(verdicts)
    want = {
        (tuple(sorted([*some, "twin"] if "a" in some else some)), v): c
        for (some, v), c in confidence.items()
        if all(confidence.get((tuple(x for x in some if x != left), v), 0) < c for left in some)
    }
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "items array<string>, verdict string"), 0.05, 0.6).collect()
    found = {(tuple(r["items"]), r.verdict): r.confidence for r in mined}
    assert found.keys() == want.keys() and len(found) == len(mined) > 3
    assert all(math.isclose(found[rule], want[rule]) for rule in want)


def test_long_addresses_do_not_multiply_rules(spark):
    # Made-up addresses of 30 parts: one repeated, and 30 that each lack another part.
    parts = [f"part{i:02}" for i in range(30)]
    same = [(parts, "block")] * 20 + [(["z"], "allow")] * 20
    frame = spark.createDataFrame(same, "items array<string>, verdict string")
    assert {(tuple(r["items"]), r.verdict) for r in url_rules.mine_rules(frame).collect()} == {(tuple(parts), "block"), (("z",), "allow")}
    lacking = [([x for x in parts if x != left], "block") for left in parts]
    frame = spark.createDataFrame(lacking, "items array<string>, verdict string")
    assert {len(r["items"]) for r in url_rules.mine_rules(frame).collect()} == {1}


def test_addresses_are_judged_by_the_labels_of_their_documents(spark, tmp_path):
    # Made-up pages: those of one host are labelled toxic, all others are clean.
    hosts = ["good.example.org", "bad-farm.example.org", "news.example.com"]
    pages = [(i, f"https://{hosts[i % 3]}/en/{i}.html") for i in range(150)]
    labels = [(i, 1, int(i % 3 == 1)) for i in range(120)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in jobs.judge_urls(spark, str(tmp_path)).collect()}
    want = [(None, "allow"), (None, "block"), ("example.com/en/", "block")]
    assert found == {i: want[i % 3] for i in range(150)}


def test_license_notices_are_found_and_compared(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text."),
        (2, "Licensed under the Apache License, Version 1.1."),
        (3, "A licence to print money is what everybody wants."),
        (4, None),
    ]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.notice) for r in found] == [(1, "MIT", "Released under the MIT License.")]
    assert rows[0][1][found[0].start : found[0].end] == found[0].notice


def test_license_names_decide_and_neighbours_are_all_found():
    wanted = {
        "Distributed under the terms of the MIT License": ["MIT"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Code is licensed under the MIT License.\n\nTexts are licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0", "MIT"],
        "Released under the BSD 2-Clause License. GPL version 3 is longer.": ["BSD-2-Clause"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "Copyright notices are published by MIT and not licensed under the MIT License.": [],
    }
    assert {text: sorted(found[0] for found in license_scan.identify(text)) for text in wanted} == wanted


def test_license_texts_are_found_without_a_name():
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
        "following conditions\nare met:\n1. Redistributions of source code must retain the above copyright\nnotice, this list "
        "of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright\n"
        "notice, this list of conditions and the following disclaimer in the\ndocumentation and/or other materials provided "
        "with the distribution.\n"
    )
    names = (
        "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products "
        "derived from\nthis software without specific prior written permission."
    )
    wanted = {
        bsd: ["BSD-2-Clause"],
        bsd + names: ["BSD-3-Clause"],
        bsd[: bsd.index("1.")]: ["BSD-2-Clause"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the zlib License.": ["Zlib"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "The software is sold under conditions that are met with copyright law in mind.": [],
    }
    for text, licenses in wanted.items():
        (start, end), *more = license_scan.blocks(text)
        assert not more and [found[0] for found in license_scan.identify(text[start:end])] == licenses, text
    ((_, _, missing, added),) = license_scan.identify(bsd.replace("must retain", "may drop"))
    assert missing == ("must", "retain") and set(added) == {"may", "drop", "1", "2"}


def test_licenses_are_ranked_by_what_their_texts_save():
    block = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    sizes = {}
    for license in license_scan.NAMES:
        known = zstandard.ZstdCompressionDict(license_scan.template(license), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sizes[license] = len(zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False).compress(block.encode()))
    ranked = [license for _, license in license_scan.rank_licenses(block)]
    assert ranked == sorted(sizes, key=lambda license: (sizes[license], license)) and ranked[0] == "MIT"


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    known = spark.createDataFrame([], "items array<string>, verdict string")
    for result in (
        near_copies.find_near_copies(none), packing.pack_documents(none, TOKENIZER), sharding.interleave_shards(none, 4),
        mixing.mix_sources(none.withColumn("size", F.lit(1).cast("bigint"))), quality.judge_quality(none),
        ngram_model.score_texts(none, none), toxicity.score_toxicity(none, labels), license_scan.find_licenses(none),
        vector_join.link_vectors(vectors), url_rules.mine_rules(known),
    ):
        assert result.count() == 0


def test_mixing_stage_returns_documents_unchanged_and_spread(spark):
    names = "doc_id long, source string, text string, id string, copies int, size long, text_key int, words_in_text int, document string"
    rows = [(i, "ab"[i % 4 == 0], f"text {i} " + "word " * (5 + i % 40), "x", i, -i, 1, -5, "d") for i in range(400)]
    rows += [rows[7], rows[8], (None, None, None, None, None, None, None, None, None), (7, "a", "", "y", 1, 1, 1, 1, "e")]
    docs = spark.createDataFrame(rows, names)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = [tuple(r) for r in mixed.collect()]
    assert set(found) <= set(rows) and (None,) * 9 in found
    times = collections.Counter(found)
    assert max(times.values()) > 1 and all(n <= 3 * rows.count(r) for r, n in times.items())
    beside = sum(a == b for a, b in zip(found, found[1:], strict=False))
    assert beside < len(found) / 50
    assert found == [tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
