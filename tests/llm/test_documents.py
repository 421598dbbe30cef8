"""Document operators against plain Python on small tables with odd rows."""

import collections
import random
import re

import pytest
import xxhash

from carelens.llm import line_dedup, mixing, queries, sharding, simhash
from carelens.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, source string, size int, shard string, fingerprint string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    words = ["alpha", "Beta", "gamma\tray", "delta", "épsilon", "zeta", "ETA", "theta", "iota", "kappa"]
    texts = ["\n".join(" ".join(r.choices(words, k=r.randint(1, 9))) for _ in range(r.randint(1, 6))) for _ in range(60)]
    texts += [texts[0]] * 40 + [texts[1] + " omega", None, "", " \n\t", "x", "long " * 30_000, texts[2].upper()]
    out = [(i * 3, t, r.choice(["a", "b", "é", None]), 7, "s", "f") for i, t in enumerate(texts)]
    return [*out, out[5], out[5], (None, texts[3], "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shards_are_contiguous_and_balanced(docs, rows):
    got = sharding.shard_layout(docs, 4).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size) for r in got) == sorted(
        (d is not None, d or 0, len((t or "").encode()) + 1) for d, t, *_ in rows
    )
    line = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in line] == sorted((d for d, *_ in rows), key=lambda d: (d is not None, d))
    sizes = collections.Counter()
    for r in got:
        sizes[r.shard] += r.size
    largest = max(r.size for r in got)
    assert all(abs(sizes[s] - sum(sizes.values()) / 4) <= largest for s in range(4))
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_shards_of_more_bytes_than_half_the_largest_int(spark):
    rows = spark.createDataFrame([(i, 200_000_000) for i in range(8)], "doc_id long, size long")
    got = sharding._cut(rows, ["doc_id"], 4).collect()
    assert sorted((r.doc_id, r.shard) for r in got) == [(i, i // 2) for i in range(8)]


def test_shards_in_written_order_have_equal_bytes(spark, tmp_path):
    spark.range(0, 800, 1, 4).selectExpr("id AS doc_id", "'some text' AS text").write.parquet(f"{tmp_path}/docs")
    placed = sharding.in_written_order(spark.read.parquet(f"{tmp_path}/docs"))
    got = sharding.shard_documents(placed, 5, order=("__file", "__row"))
    assert all(r.shard == r.doc_id // 160 for r in got.collect())


def test_documents_find_the_shard_of_the_layout(docs):
    layout = {(r.doc_id, r.size): r.shard for r in sharding.shard_layout(docs, 8).collect()}
    got = sharding.shard_documents(docs, 8)
    assert got.columns == docs.columns
    assert all(layout[r.doc_id, len((r.text or "").encode()) + 1] == r.shard for r in got.collect())


def prints_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups_by_hand(prints, max_bits):
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                parent[find(a)] = find(b)
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("crowd", [0, 32])
def test_near_duplicates_match_all_pairs(docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = [(d, prints_by_hand(t)) for d, t, *_ in rows]
    group = groups_by_hand({p for _, p in prints}, 2)
    least = {}
    for d, p in prints:
        if d is not None:
            least[group[p]] = min(d, least.get(group[p], d))
    want = collections.Counter((d, f"{p:016x}", least.get(group[p])) for d, p in prints)
    assert collections.Counter(map(tuple, simhash.near_duplicates(docs, 3, 2).collect())) == want


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_fingerprint_links_within_a_crowd(spark, max_bits, crowd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r = random.Random(8)
    prints = {0, 2**64 - 1}
    for _ in range(6):
        middle = r.getrandbits(64)
        prints |= {middle ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ r.getrandbits(1) << 5 for _ in range(25)}
    signed = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    links = simhash.links_within(signed, max_bits).collect()
    by_hub = collections.defaultdict(set)
    for link in links:
        by_hub[link.hub] |= {link.fingerprint & 2**64 - 1}
    parent = {p: p for p in prints}
    for _ in range(len(prints)):
        for members in by_hub.values():
            low = min(parent[m] for m in members)
            for m in members:
                parent[m] = low
    want = groups_by_hand(prints, max_bits)
    assert len(set(parent.values())) == len(set(want.values()))
    assert len({(parent[p], want[p]) for p in prints}) == len(set(want.values()))


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    groups = {(r.doc_id): r.component_id for r in simhash.near_duplicates(docs, 3, 2).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({g for d, g in groups.items() if d is not None})
    assert ids.count(None) == 1


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(5, "a first text of its own"), (5, "quite another one follows here"), (5, "A first text of its own"), (2, "seen before"), (5, "seen before")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == sorted([rows[0], rows[1], rows[3]])


@pytest.mark.parametrize(("shard_lines", "sent_bytes"), [(500_000, 1 << 28), (20, 1 << 28), (500_000, 0), (20, 0)])
def test_repeated_lines_leave_all_but_the_first_document(docs, rows, shard_lines, sent_bytes, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", sent_bytes)
    monkeypatch.setattr(line_dedup, "COPY_LOOKUPS", 50)

    def key(line):
        return lowered(line.strip(" \t\n\x0b\x0c\r"))

    owners = collections.defaultdict(set)
    for d, t, *_ in rows:
        for line in (t or "").split("\n"):
            owners[key(line)].add(2**63 if d is None else d)
    want = collections.Counter()
    for d, t, *_ in rows:
        lines, own = (t or "").split("\n"), 2**63 if d is None else d
        kept = [x for x in lines if len(key(x)) < 10 or len(owners[key(x)]) < 2 or min(owners[key(x)]) == own]
        want[d, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs, 10)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collections.Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()) == want


def test_perfect_hash_numbers_every_key_once():
    import numpy as np

    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64))
    lookup = PerfectHash.build(keys)
    assert sorted(lookup.slots(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:5])) == 5


def test_water_filling_shares_the_excess_again():
    assert mixing.share_out(150, [10, 50, 40], [5, 2, 1], 2) == pytest.approx([20, 260 / 3, 130 / 3])
    assert mixing.share_out(30, [10, 0, 10], [1, 5, 1], 2) == pytest.approx([15, 0, 15])
    assert mixing.share_out(0, [0], [1], 2) == [0]


def test_mix_meets_targets_and_follows_the_schedule(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(0, 30), r.choice("aaabc")) for i in range(3000)] + [(5000, None, None), (5001, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    fade, rise = ((0, 2), (1, 0)), ((0, 0), (0.5, 0), (1, 2))
    got = mixing.mix(docs, {"a": fade, "b": rise, None: ((0, 1), (1, 1))}, total_share=0.6, max_repeats=2).collect()
    assert len(got) == len(rows)
    size, taken, target, first = (collections.Counter() for _ in range(4))
    for g in got:
        size[g.source] += g.size
        taken[g.source] += g.taken
        target[g.source] = g.target
        assert g.taken == len(g.positions) * g.size <= 2 * g.size
        assert all(0 <= p <= 1 for p in g.positions)
        first[g.source] += g.size * sum(p < 0.5 for p in g.positions)
    assert sum(target.values()) == pytest.approx(0.6 * sum(size.values()))
    assert taken["c"] == 0
    for s in "ab":
        assert abs(taken[s] - target[s]) <= 0.03 * target[s]
    assert first["a"] / taken["a"] == pytest.approx(0.75, abs=0.03)  # the area of the falling line's first half
    assert first["b"] == 0
    again = mixing.mix(docs.repartition(7), {"a": fade, "b": rise, None: ((0, 1), (1, 1))}, 0.6, 2).collect()
    assert {g.doc_id: g.positions for g in again} == {g.doc_id: g.positions for g in got}


def test_training_sequence_repeats_documents_in_order(docs):
    schedules = [((0, 1), (1, 1))]
    plan = {r.doc_id: len(r.positions) for r in mixing.mix(docs, schedules, 1.5, 2).collect()}
    got = mixing.training_sequence(docs, schedules, 1.5, 2)
    assert got.columns == docs.columns
    uses = collections.Counter(r.doc_id for r in got.collect())
    copies = collections.Counter(r.doc_id for r in docs.collect())
    assert uses == +collections.Counter({d: n * copies[d] for d, n in plan.items()})


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_layout(empty, 8).count() == 0
    assert sharding.shard_documents(empty, 8).count() == 0
    assert simhash.near_duplicates(empty, 3, 2).count() == 0
    assert simhash.drop_near_duplicates(empty, 3, 2).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert mixing.mix(empty, [((0, 1), (1, 1))], 1.5, 2).count() == 0
    assert mixing.training_sequence(empty, [((0, 1), (1, 1))], 1.5, 2).count() == 0


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None, f"text number {i} of many", "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, [((0, 1), (1, 1))], 1.5, 2).collect()
    assert {len(g.positions) for g in got} == {1, 2}
    assert sum(g.taken for g in got) == pytest.approx(1.5 * 5 * 400, rel=0.05)


def test_training_mix_saves_what_it_reports_in_training_order(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.training_mix(spark, str(tmp_path), f"{tmp_path}/mix").collect()
    assert len(got) == docs.count()
    saved = sharding.in_written_order(spark.read.parquet(f"{tmp_path}/mix")).orderBy("__file", "__row").collect()
    assert [r.position for r in saved] == sorted(p for g in got for p in g.positions)
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in saved)
    assert words == sum(g.taken for g in got) > 0
    assert all(g.taken == len(g.positions) * g.size for g in got)
