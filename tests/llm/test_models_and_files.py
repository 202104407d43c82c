"""Language, quality and word models, mixing, packing, archives, licences and the pipeline."""

from __future__ import annotations

import functools
import hashlib
import io
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from movielake.llm import katz, language_id, licenses, packing, quality, queries, source_mix, warc
from movielake.session import freeing_shuffles, shared_dir
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string"


def test_language_is_learned_and_held_out(spark):
    src = data_dir("sf0.01")
    truth = spark.read.parquet(f"{src}/documents.parquet").select("doc_id", "lang")
    rows = queries.language_predictions(spark, src).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 !"), (None, "the cat")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd, {"en": b"the cat sat on the mat"}).collect()}
    assert got == {1: "und", 2: "und", 3: "und", None: "en"}


def test_dictionaries_learn_from_whole_texts(spark):
    """Made-up texts that begin with the same long notice, or with digits only."""
    notice, rows = "standard licence notice " * 60, []
    for i in range(60):
        rows += [("xx", notice + f"zorb{i} " * 400), ("yy", "7 " * 2000 + f"quim{i} " * 30)]
    found = language_id.train_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert found["xx"].count(b"zorb") > found["xx"].count(b"notice") and found["yy"].count(b"quim") >= 30


def test_targets_share_what_capped_sources_leave():
    assert source_mix.targets([100, 10, 100], [5, 2, 1], 3) == pytest.approx([150, 30, 30])
    assert source_mix.targets([0, 0], [5, 2], 3) == [0, 0]
    assert sum(source_mix.targets([1, 1, 1000, 7], [5, 2, 1, 5], 3)) == pytest.approx(1009)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), None, ("b", "a", None)[i % 3]) for i in range(900)] + [(None, None, None, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    got = source_mix.mix_sources(docs, group_docs=50).collect()
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert all(r.taken <= 3 * r.size for r in own)
    again = source_mix.mix_sources(docs.repartition(7), group_docs=50).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_first_fit_equals_a_plain_search():
    draw = np.random.default_rng(1)
    lengths = sorted(draw.integers(1, 101, 300).tolist(), reverse=True)
    free, expected = [], []
    for n in lengths:
        at = next((i for i, f in enumerate(free) if f >= n), len(free))
        free += [100] * (at == len(free))
        expected.append((at, 100 - free[at]))
        free[at] -= n
    assert list(zip(*packing.first_fit(lengths, 100))) == expected


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Hello  world\n\n", "é  <|endoftext|> x", "word " * 5000, *(f"text number {i} " * i for i in range(60))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    pieces = packing.tokenize(docs)
    found = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    places: dict = {}
    for r in packing.pack(pieces, group_pieces=20).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 1024


@pytest.mark.parametrize("order", [2, 3, 4])
def test_back_off_model_equals_brute_force(spark, scratch, order):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in rows} | {10_001: None, 10_002: "", 10_003: "THE the unknownword"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(3).write.parquet(f"{scratch}/docs")
    got = katz.score_texts(spark.read.parquet(f"{scratch}/docs"), F.col("doc_id") % 5 == 1, order).collect()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["END"] for i, t in texts.items()}
    count, after = Counter(), {}
    histories = lambda w, n: [tuple((["START"] * n + w)[i : i + n]) for i in range(len(w))]
    for i, w in words.items():
        if i % 5 != 1:
            count.update(w)
            for n in range(1, order):
                for h, x in zip(histories(w, n), w):
                    after.setdefault(h, Counter())[x] += 1
    total = sum(count.values())
    single = lambda w: (count[w] + 0.5) / (total + 0.5 * (len(count) + 1))
    factors = {}
    for n in range(1, order):
        seen = Counter(c for h, followers in after.items() if len(h) == n for c in followers.values())
        factors[n] = katz.discounts([seen[r] for r in range(1, katz.DISCOUNTED + 2)])

    @functools.cache
    def left(h: tuple) -> tuple[float, float]:
        factor, all_of = factors[len(h)], sum(after[h].values())
        freed = sum((1 - factor[n]) * n for n in after[h].values() if n <= katz.DISCOUNTED) / all_of
        scale = 1.0 if freed > 0 else all_of / (all_of + 1)
        return scale / all_of, (freed or 1 - scale) / (1 - sum(given(h[1:], w) for w in after[h]))

    def given(h: tuple, w: str) -> float:
        if not h:
            return single(w)
        if h not in after:
            return given(h[1:], w)
        share, weight = left(h)
        if n := after[h].get(w):
            return share * (factors[len(h)][n] if n <= katz.DISCOUNTED else 1) * n
        return weight * given(h[1:], w)

    usual = max((h for h in after if len(h) == order - 1), key=lambda h: len(after[h]))
    assert sum(given(usual, w) for w in count) + given(usual, "unknown") == pytest.approx(1)
    assert len(got) == len(texts)
    for r in got:
        w = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 1, len(w), sum(count[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10(single(x)) for x in w))
        assert r.score == pytest.approx(sum(math.log10(given(h, x)) for h, x in zip(histories(w, order - 1), w)))


def test_byte_model_sums_to_one_and_rejects_junk(spark):
    draw = np.random.default_rng(2)
    text = lambda n: " ".join(draw.choice("the cat sat on a mat and ran home".split(), n)) + "."
    rows = [(i, text(40 + i % 60), "en", "s") for i in range(600)]
    junk = [(1000 + i, "#% &$ " * 40, "en", "s") for i in range(5)]
    odd = [(2000, None, "en", "s"), (2001, "", None, "s")]
    docs = spark.createDataFrame(rows + junk + odd, DOCS)
    labels = spark.createDataFrame([(i, 1, None) for i in range(500)], "doc_id long, quality int, toxic int")
    model = quality.train(docs.where("doc_id < 100"))
    context = int.from_bytes(b"the", "big")
    assert (10 ** model.log10((context << 8) + np.arange(256))).sum() == pytest.approx(1)
    accepted = {r.doc_id: r.accepted for r in quality.score_documents(docs, labels).collect()}
    assert not any(accepted[i] for i, *_ in junk) and accepted[2000] and accepted[2001]
    assert np.mean([accepted[i] for i, *_ in rows]) > 0.98
    assert all(r.accepted for r in quality.score_documents(docs, labels.limit(0)).collect())


def test_rare_language_has_a_limit_of_its_own(spark):
    draw = np.random.default_rng(3)
    text = lambda words, n: " ".join(draw.choice(words.split(), n))
    common = [(i, text("the cat sat on a mat and ran home", 60), "en", "s") for i in range(3000)]
    rare = [(5000 + i, text("żółw gęś źdźbło ćma łąka świt ręka kość dąb miś", 60 if i % 4 else 6), "pl", "s") for i in range(150)]
    docs = spark.createDataFrame(common + rare, DOCS)
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    scored = quality.score_documents(docs, labels).where("lang = 'pl'").collect()
    assert np.mean([r.accepted for r in scored]) > 0.97


def test_all_trusted_documents_train_the_models(spark, monkeypatch):
    rows = [(i, f"text {i}", "pl" if i % 50 == 0 else "en", "s") for i in range(12_000)]
    docs = spark.createDataFrame(rows, DOCS)
    seen, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda trusted: seen.append(trusted.select("doc_id")) or train(trusted))
    quality.score_documents(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    first, second = ({r.doc_id for r in ids.collect()} for ids in seen)
    assert not first & second and first | second == set(range(12_000))


def test_one_python_function_scores_both_halves(spark):
    """Each further one runs in more Python workers, which share an executor's memory."""
    rows = [(i, f"the cat sat on mat {i}", "en", "s") for i in range(200)] + [(None, "the mat", "en", "s"), (900, None, "en", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    scored = quality.score_documents(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython", plan)) == 1
    got = {r.doc_id: r.perplexity for r in scored.collect()}
    assert got.pop(900) is None and len(got) == 201 and all(1 < p < 3 for p in got.values())


def test_archives_round_trip_and_salvage(spark, scratch):
    rows = [(1, "u1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\n3", None), (4, "u4", ""), (None, "u5", "x")]
    records = warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in records.collect()}
    assert got["urn:page:1"] == ("revisit", "urn:page:2", 9, None)
    assert got["urn:page:2"] == ("response", None, 9, "<p>é</p>".encode())
    assert got["urn:page:3"][:3] == ("revisit", "urn:page:4", 0) and len(got) == 5


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_later_records_and_logs_gaps(packed):
    # Records are deliberately damaged: one has a changed byte, and junk stands before another.
    whole = [warc.record_bytes(i, "u", f"page {i} ".encode() * 50, None) for i in range(5)]
    parts = [warc._gzip(r) if packed else r for r in whole]
    parts[1] = parts[1][:-60] + bytes([parts[1][-60] ^ 1]) + parts[1][-59:]
    parts[3] = b"junk" + parts[3]
    rows = list(warc.salvage(io.BytesIO(b"".join(parts) + parts[0][:50])))
    assert [r["record_id"][-1] for r in rows if r["kind"] == "record"] == ["0", "2", "3", "4"]
    gaps = [(r["offset"], r["length"]) for r in rows if r["kind"] == "gap"]
    assert gaps == [(len(parts[0]), len(parts[1])), (sum(map(len, parts[:3])), 4), (sum(map(len, parts)), 50)]


def test_salvage_reads_shared_members_and_other_digests():
    # Records are deliberately damaged: one has a changed letter, and the last member a changed byte.
    whole = [warc.record_bytes(i, "u", os.urandom(30_000).hex().encode(), None) for i in range(6)]
    whole[1] = re.sub(rb"Payload-Digest: sha1:\w+", b"Payload-Digest: sha256:" + b"A" * 20, whole[1])
    page = whole[2].split(b"\r\n\r\n", 2)[2][:-4]
    whole[2] = re.sub(rb"Payload-Digest: sha1:\w+", b"Payload-Digest: sha256:" + hashlib.sha256(page).hexdigest().encode(), whole[2])
    bad = whole[3].replace(b"HTTP/1.1", b"HTTP/1.2")
    shared, single = warc._gzip(b"".join([*whole[:3], bad, whole[4]])), warc._gzip(whole[5])
    rows = list(warc.salvage(io.BytesIO(shared + single)))
    assert [r.get("record_id", "gap")[-1] for r in rows] == ["0", "1", "2", "p", "4", "5"]
    assert sum(r["length"] for r in rows) == len(shared + single) and rows[-1]["offset"] == len(shared)
    torn = shared[: len(shared) // 2] + b"\0" * 50 + shared[len(shared) // 2 + 50 :]
    rows = list(warc.salvage(io.BytesIO(torn + single)))
    assert [r["record_id"][-1] for r in rows if r["kind"] == "record"] == ["0", "1", "5"]
    assert sum(r["length"] for r in rows) == len(torn + single)
    odd = b"HTTP/1.1 200 OK\r\nContent-Length: 20, 20\r\n\r\npage"  # made up: a length that is no number
    assert warc._parse(b"WARC/1.0\r\nContent-Type: application/http", odd)["payload"] == b"page"
    assert warc._differs("sha-256:" + "0" * 64, b"") and not warc._differs("crc:0", b"")


def test_licences_of_headers_and_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the\nMIT License"), (2, "a/x.txt", "nothing here"), (3, "a/b/y.txt", None),
        (4, "a/b/LICENSE.md", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/c/z.txt", "code\n# Licensed under the Apache License, Version 2.0\ncode"), (6, "a/b/c/q.txt", ""),
        (7, "top.txt", "the terms of the work"), (8, None, "text"),
    ]
    got = {r.doc_id: (r.license, r.origin, r.license_path) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "own", "a/LICENSE"), 2: ("MIT", "inherited", "a/LICENSE"), 3: ("GPL-3.0", "inherited", "a/b/LICENSE.md"),
        4: ("GPL-3.0", "own", "a/b/LICENSE.md"), 5: ("Apache-2.0", "own", "a/b/c/z.txt"), 6: ("GPL-3.0", "inherited", "a/b/LICENSE.md"),
        7: (None, "none", None), 8: (None, "none", None),
    }


def test_licences_of_standard_headers_full_texts_and_identifiers(spark):
    comment = lambda text, mark="# ": "\n".join(mark + line for line in text.splitlines())
    texts = dict(licenses.full_texts())
    gnu = texts["GPL-3.0"][texts["GPL-3.0"].index("    This program is free software") :].split("\n\n")[:3]
    apache = texts["Apache-2.0"][texts["Apache-2.0"].index('   Licensed under the Apache License, Version 2.0 (the "License");') :]
    exhibit = texts["MPL-2.0"][texts["MPL-2.0"].index("  This Source Code Form is subject") :].split("\n\n")[0]
    rows = [(f"full/{name}/COPYING", text, name) for name, text in texts.items()] + [
        ("full/GPL-3.0/src/a.py", "import os", "GPL-3.0"),
        ("a.py", comment("\n\n".join(gnu)) + "\nimport os", "GPL-3.0"),
        ("b.c", f"/*\n{comment(exhibit, ' * ')}\n */\nint x;", "MPL-2.0"),
        ("c.py", comment(apache) + "\n\nimport os", "Apache-2.0"),
        ("d.py", comment(licenses._APACHE_FOUNDATION.replace(". ", ".\n")) + "\nimport os", "Apache-2.0"),
        ("e.c", f"/*\n{texts['BSD-3-Clause']}*/\nint x;", "BSD-3-Clause"),
        ("f.rs", "// SPDX-License-Identifier: MIT\nfn main() {}", "MIT"),
        ("g.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "GPL-2.0 OR MIT"),
        ("h.txt", "permission to enter the licence office", None),
    ]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(rows)], "doc_id long, path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert got == {path: name for path, _, name in rows}


def test_licence_scores_equal_plain_cosines(spark):
    templates = {"one": "alpha beta gamma delta", "two": "alpha beta beta epsilon", "three": "zeta eta theta"}
    draw = random.Random(5)
    texts = [" ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta other words".split(), k=draw.randint(1, 9))) for _ in range(600)]
    texts += texts[:20] + ["", "?!", "alpha " * 50_000, "Alpha BETA\tgamma-delta"]
    idf, weights = licenses.template_weights(list(templates.items()))

    def expected(text):
        counts = Counter(re.findall(r"\w+", text.lower()))
        length = math.sqrt(sum((n * idf.get(t, math.log(4) + 1)) ** 2 for t, n in counts.items()))
        dots = [sum(counts[t] * idf[t] * w for t, number, w in weights if number == i) for i in range(3)]
        scores = [(-round(dot / length, 9), name) for dot, name in zip(dots, templates) if length and round(dot / length, 9) >= 0.7]
        return min(scores, default=(None, None))

    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("path", F.concat("doc_id", F.lit("/a.txt")))
    got = {r.doc_id: (r.score, r.license) for r in licenses.scan_licenses(files.withColumn("license", F.lit("clash")), templates).collect()}
    assert len(got) == len(texts) and sum(name is not None for _, name in got.values()) > 50
    for i, text in enumerate(texts):
        score, name = expected(text)
        assert got[i][1] == name and (name is None or abs(got[i][0] + score) < 1e-8)
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_ngram_counts_leave_no_files(spark, scratch):
    spark.createDataFrame([(i, f"a b c {i % 7} d e") for i in range(200)], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    with freeing_shuffles(spark):
        spark.read.parquet(f"{scratch}/docs").repartition("text").write.parquet(f"{scratch}/dealt")
    for _ in range(50):  # files go in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    katz.score_texts(spark.read.parquet(f"{scratch}/docs"), F.col("doc_id") % 5 == 1)
    for job in ("word_ngrams", "word_ngram_counts"):
        assert not os.listdir(f"{shared_dir(spark).removeprefix('file:')}/movielake/{job}")
