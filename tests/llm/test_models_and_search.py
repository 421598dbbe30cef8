"""Extraction, archives, search, quality, licences and benchmark items on small tables with odd rows."""

import base64
import collections
import hashlib
import random
import re

import numpy as np

from carelens.llm import decontaminate, html_blocks, licences, main_text, nearest, quality, warc
from carelens.llm.edit_distance import closest
from carelens.llm.licence_texts import LICENCE_TEXTS
from carelens.session import run_folder


def test_leaf_blocks_survive_broken_markup():
    html = (
        "<!-- <p>no --><title>t</title><ul><li>one<li>t&amp;wo <b>bo</b>ld</ul><p>a<br>b<p class='x>'>c &lt;p&gt;\n\n d</p>"
        "<script>var t='</p>'</script><table><tr><td>e<td>f</table></div><select><option>no</select>tail &copy"
    )
    assert [b.text for b in html_blocks.leaf_blocks(html)] == ["one", "t&wo bold", "a b", "c <p> d", "e", "f", "tail ©"]
    assert html_blocks.leaf_blocks(None) == html_blocks.leaf_blocks("  ") == html_blocks.leaf_blocks("<p></p>") == []
    assert [b.text for b in html_blocks.leaf_blocks("a <3 b <p title='open>text")][0].startswith("a <3 b")


def small_page(r):
    """A made-up page and its main text."""
    def prose():
        return " ".join(r.choice(["ruim", "huis", "de", "zorg", "dag"]) for _ in range(r.randint(6, 40))) + "."

    main = [prose() for _ in range(r.randint(1, 6))]
    menu = "".join(f"<li><a href='/'>{w}</a></li>" for w in ("home", "contact", "nieuws"))
    body = "".join(f"<p>{p}</p>" for p in main)
    return (
        f"<nav><ul>{menu}</ul></nav><div class='{r.choice(['ad', 'cookie'])}'>{prose()}</div><article>{body}</article>"
        f"<div class='comments'><p>{prose()}</p></div><footer>&copy; {prose()}</footer>",
        "\n".join(main),
    )


def test_main_text_is_found_on_pages_not_trained_on(spark):
    r = random.Random(6)
    labelled = spark.createDataFrame([small_page(r) for _ in range(120)] + [(None, "x"), ("", None)], "html string, main_text string")
    model = main_text.fit_main_text(labelled)
    pages = [(i, *small_page(r)) for i in range(60)] + [(60, None, ""), (61, "", ""), (61, "", ""), (62, "<nav><a>x</a></nav>", "")]
    got = main_text.with_main_text(spark.createDataFrame(pages, "page_id long, html string, text string"), model)
    assert got.columns == ["page_id", "html", "text"]
    assert sorted((g.page_id, g.text) for g in got.collect()) == sorted((i, t) for i, _, t in pages)


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://x/{i}", h) for i, h in enumerate(["a\r\n\r\nb", "é", "é", None, "", "same", "same", "same", "z" * 200_000])]
    pages += [(7, "http://x/7", "same"), (None, None, "é"), (None, "u", "only here"), (8, "http://x/8", "z")]
    last = collections.defaultdict(lambda: -1)
    for i, _, h in pages:
        last[h or ""] = max(last[h or ""], -1 if i is None else i)
    want = collections.Counter()
    for i, u, h in pages:
        raw, first = (h or "").encode(), last[h or ""] == (-1 if i is None else i)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want[i, u, raw, len(raw), digest, "response" if first else "revisit", None if first else last[h or ""]] += 1
    folder = run_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = warc.read_archive(spark, folder)
    found = [(r.page_id, r.url, bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()]
    assert collections.Counter(found) == want
    assert spark.read.parquet(f"{folder}/payloads").count() == len({h or "" for _, _, h in pages})

    warc.export_warc(got.coalesce(1), str(tmp_path / "warc"))
    raw = b"".join(f.read_bytes() for f in sorted((tmp_path / "warc").glob("part-*")))
    records = 0
    while raw:
        head, _, rest = raw.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        raw, records = rest[length + 4 :], records + 1
    assert records == len(pages)


def test_small_payloads_are_never_revisits(spark):
    folder = run_folder(spark, "test-archive")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_archive(pages, folder, min_bytes=3)
    got = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archive(spark, folder).collect()}
    assert got == {1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}


def test_neighbours_reach_the_wanted_recall(spark):
    r = np.random.default_rng(3)
    points = r.standard_normal((4000, 24)) * r.uniform(0.5, 2, (4000, 1))
    points[1000:2300] = points[0]  # a third of all are copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0, None] * 12), (9005, [1.0]), (9006, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(6)
    got = collections.defaultdict(list)
    for g in nearest.nearest_by_inner_product(vectors, vectors.filter("id % 40 = 0"), k=10).collect():
        got[g.query_id].append((g.rank, g.id, g.score))
    assert set(got) == set(range(0, 4000, 40))
    hits = 0
    for q, found in got.items():
        found.sort()
        scores = points @ points[q]
        scores[q] = -np.inf
        assert [f[0] for f in found] == list(range(1, 11)) and q not in {f[1] for f in found}
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits += sum(s >= np.sort(scores)[-10] - 1e-9 for _, _, s in found)
    assert hits >= 0.9 * 10 * len(got)


def test_few_vectors_are_all_returned(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)], "id long, vector array<float>")
    got = nearest.nearest_by_inner_product(rows, rows.filter("id = 3"), k=20).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in got] == [(1, 5, 16.0), (2, 4, 13.0), (3, 2, 7.0), (4, 1, 4.0), (5, 0, 1.0)]
    assert nearest.nearest_by_inner_product(rows.filter("false"), rows, k=20).count() == 0
    alone = nearest.nearest_by_inner_product(rows.filter("id = 3"), rows.filter("id = 3"), k=20)
    assert alone.count() == 0


def test_quality_scores_on_held_out_documents(spark):
    r = random.Random(1)
    good = [" ".join(r.choices(["rain", "falls", "on", "The", "green", "hills,"], k=r.randint(3, 200))) + "." for _ in range(300)]
    bad = [re.sub(" ", r.choice(["$$ ", " | ", "!! "]), t) for t in good[:150]]
    rows = [(i, t, "old") for i, t in enumerate(good + bad)]
    labels = [(i, int(i < 300)) for i in range(450)] + [(None, 1), (3, None), (4, 1)]
    docs = spark.createDataFrame([*rows, (900, None, ""), (901, "", ""), (None, good[0], "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    got = quality.with_quality(docs, quality.fit_quality(docs, labels)).withColumn("held", quality.held_out()).collect()
    held = [(g.score, g.doc_id < 300) for g in got if g.held and g.doc_id < 450]
    assert len(held) > 50 and sum((score >= 0.3) == is_good for score, is_good in held) >= 0.97 * len(held)
    assert all(0 <= g.score <= 1 for g in got)
    assert all(g.score >= 0.3 for g in got if g.doc_id in (900, 901, None))
    only_good = quality.with_quality(docs, quality.fit_quality(docs, labels.filter("quality = 1")))
    assert {g.score for g in only_good.collect()} == {1.0}


def test_closest_stretch_matches_the_distance_table():
    r = random.Random(1)
    for _ in range(300):
        a, b = (r.choices("abc", k=r.randint(low, 14)) for low in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert closest(a, b) == (min(row), row.index(min(row)))


def test_benchmark_items_are_found_despite_edits(spark):
    r = random.Random(9)

    def prose(n):
        return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))

    items = [(i, prose(30)) for i in range(20)] + [(90, None), (91, ""), (92, "the"), (3, prose(30)), (None, prose(30))]
    edited = items[1][1].upper().replace(" ", ",\n") + "!"
    typos = items[2][1][:40] + "zz" + items[2][1][44:90] + "q" + items[2][1][90:]
    half = items[4][1][:90]
    docs = [(1, prose(50)), (2, f"É {prose(9)}\n{items[0][1]} {prose(9)}"), (3, edited), (4, typos), (5, half), (6, None), (7, "the the")]
    docs += [(2, docs[1][1])]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_items(table, bench).collect()
    assert sorted((g.doc_id, g.item_id) for g in got) == [(2, 0), (2, 0), (3, 1), (4, 2)]
    text = dict(docs)
    assert all(text[2][g.start : g.end] == items[0][1] for g in got if g.doc_id == 2)
    assert sorted(g.doc_id for g in decontaminate.drop_contaminated(table, bench).collect()) == [1, 5, 6, 7]
    assert decontaminate.find_items(table, bench.filter("false")).count() == 0


def test_licences_by_phrase_and_by_text(spark):
    mit = LICENCE_TEXTS[13][1]
    changed = mit.replace("free of charge", "at no charge").replace("copy of this", "copy of the")
    docs = [
        (1, "It has the MIT License, MIT license\nand the apache-license."),
        (2, "word " * 500 + changed + " word" * 500),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "permission is granted to any person"),
        (5, None),
        (6, "général public license"),
        (None, "mit license"),
        (3, "Licensed under CC BY-NC 4.0."),
    ]
    got = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string"), LICENCE_TEXTS)
    rows = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got.collect()]
    assert collections.Counter(rows) == collections.Counter(
        [
            (1, 11, 3, 3, 9, "apache,mit", "apache,mit"),
            (2, 1000 + len(licences.words_of(changed)), 0, None, None, "", "mit"),
            (3, 7, 0, None, None, "", "cc-by-nc"),
            (3, 7, 0, None, None, "", "cc-by-nc"),
            (4, 6, 0, None, None, "", ""),
            (5, 0, 0, None, None, "", ""),
            (6, 3, 0, None, None, "", ""),
            (None, 2, 1, 0, 0, "mit", "mit"),
        ]
    )
    span = next(r for r in got.collect() if r.doc_id == 2).spans[0]
    assert 499 <= span.first <= 501 and 0.8 <= span.score < 1


def test_licences_one_word_apart_keep_their_own_labels(spark):
    attribution = "This work is licensed under a Creative Commons Attribution"
    texts = {
        "Licensed under CC BY-ND 4.0": "cc-by-nd",
        f"{attribution}-NoDerivatives 4.0 International License": "cc-by-nd",
        f"{attribution}-NoDerivs 3.0 Unported License": "cc-by-nd",
        f"{attribution}-Non-Commercial 4.0 International License": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Licensed under CC BY 3.0": "cc-by",
        "Licensed under the Artistic License, Version 2.0": "",
        "Licensed under the Apache License, Version 2": "apache",
        "Licensed under the Eclipse Public License, version 1.0": "epl",
        "Licensed under the Mozilla Public License, version 2.0": "mpl",
        "Released under CC0 1.0 Universal.": "cc0",
        "Released under GPL 1.0 Universal.": "",
        "This is free and unencumbered software, released into the public domain.": "unlicense",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {s.label for s in r.spans} for r in licences.find_licences(docs, LICENCE_TEXTS).collect()}
    assert got == {i: {label} - {""} for i, label in enumerate(texts.values())}


def test_licence_texts_are_found_without_an_id(spark):
    mit = LICENCE_TEXTS[13][1]
    docs = spark.createDataFrame([(None, mit), (None, "nothing here"), (1, mit), (1, "nor here")], "doc_id long, text string")
    got = licences.find_licences(docs, LICENCE_TEXTS).collect()
    assert sorted((r.doc_id or 0, r.labels) for r in got) == [(0, ""), (0, "mit"), (1, ""), (1, "mit")]


def test_a_fifth_of_a_short_wording_may_differ(spark):
    texts = ["Released under the MIT Licence", "Released under the BSD License", "Released under the MIT terms"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for wordings in (LICENCE_TEXTS, [("mit", "Released under the MIT License")]):
        got = licences.find_licences(docs, wordings).collect()
        assert {r.doc_id: r.labels for r in got} == {0: "mit", 1: "", 2: "mit"}


def test_short_benchmark_items_are_found_verbatim(spark):
    items = [(1, "What is the capital of Mongolia?"), (2, "蒙古国的首都是哪里？"), (3, "Mongolia"), (4, "北京"), (5, "Who am I"), (6, "हिन्दी")]
    texts = [
        "Quiz: what is the CAPITAL of Mongolia",
        "请问蒙古国的首都是哪里？北京",
        "What is the capitol of Mongolia?",
        "He asked who am i.",
        "Who am Ines? हिन्दी",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_items(docs, bench).collect()}
    assert got == {(0, 1, 0), (1, 2, 0), (3, 5, 0)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [2, 4]


def test_drawings_and_controls_do_not_part_or_swallow_text():
    html = (
        "<article><svg class='i'/><p>one <svg><text>no</text></svg>two <button><div>no</div></button>three</p>"
        "<math/><p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> holds</p>"
        "<p>four <svg>no<p>five</p><ul><li>six <button>no<li>seven</ul>eight</article>nine"
    )
    want = ["one two three", "so x=1 holds", "four", "five", "six", "seven", "eight", "nine"]
    assert [b.text for b in html_blocks.leaf_blocks(html)] == want


def test_queries_in_sparse_buckets_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 3)
    points = np.random.default_rng(7).standard_normal((1000, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    got = nearest.nearest_by_inner_product(vectors, vectors.filter("id % 50 = 0"), k=15, recall=0.01).collect()
    assert collections.Counter(g.query_id for g in got) == {q: 15 for q in range(0, 1000, 50)}
    assert {(g.query_id, g.rank) for g in got} == {(q, n) for q in range(0, 1000, 50) for n in range(1, 16)}


def test_vectors_of_each_length_find_their_own_kind(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(i, [float(i), 1.0, 1.0]) for i in range(10, 13)]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    got = nearest.nearest_by_inner_product(vectors, vectors.filter("id IN (3, 10)"), k=2).collect()
    assert sorted((g.query_id, g.rank, g.id) for g in got) == [(3, 1, 5), (3, 2, 4), (10, 1, 12), (10, 2, 11)]
