"""Streaming upserts on small hand-built batches: late rows, moving newest
times, redelivered copies and replayed batches."""

import collections
import datetime as dt

import pytest

from carelens import schemas
from carelens.settings import Settings
from carelens.streaming import agreements, history, notifications, unanswered

ADMISSION = 152


def _ts(hour: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, 0)


def _note(client, kind, created, received, title):
    return (client, kind, created, received, title, None)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _admissions(spark, tmp_path, batches):
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    schema = schemas.SCHEMAS["client_notifications"]
    out = None
    for rows in batches:
        _land(spark, rows, schema, landing)
        out = notifications.maintain_admission_notifications(spark, landing, work, ckpt, buckets=4)
    return collections.Counter((r.clientObjectId, r.createdAt, r.title) for r in out.collect())


def test_admissions_follow_late_rows_and_moving_times(spark, tmp_path):
    a1 = _note(1, ADMISSION, _ts(10), _ts(11), "A1")
    n1 = _note(1, 5, _ts(12), _ts(13), "N1")  # not an admission, later than A1
    x = _note(2, 5, _ts(9), _ts(9), "X")
    n2 = _note(1, 7, _ts(10), _ts(20), "N2")  # arrives late, at the newest time
    a2 = _note(1, ADMISSION, _ts(12), _ts(21), "A2")  # moves the newest time onto N1
    b = _note(2, ADMISSION, _ts(8), _ts(22), "B")
    older = _note(1, ADMISSION, _ts(11), _ts(23), "old")
    first = _admissions(spark, tmp_path, [[a1, n1, x]])
    assert first == collections.Counter({(1, _ts(10), "A1"): 1})
    second = _admissions(spark, tmp_path / "two", [[a1, n1, x], [n2, a1]])
    assert second == collections.Counter({(1, _ts(10), "A1"): 1, (1, _ts(10), "N2"): 1})
    final = _admissions(spark, tmp_path / "three", [[a1, n1, x], [n2, a1, a2, b], [n2, older]])
    assert final == collections.Counter({(1, _ts(12), "N1"): 1, (1, _ts(12), "A2"): 1, (2, _ts(8), "B"): 1})


def test_admissions_keep_distinct_rows_that_look_alike(spark, tmp_path):
    # two notifications at the newest time that differ only in arrival time
    one = _note(3, ADMISSION, _ts(7), _ts(8), "same")
    two = _note(3, ADMISSION, _ts(7), _ts(9), "same")
    out = _admissions(spark, tmp_path, [[one], [two, one]])
    assert out == collections.Counter({(3, _ts(7), "same"): 2})


def test_admissions_work_out_distinct_rows_once_a_batch(spark, tmp_path, monkeypatch):
    plans = []

    def seen(batch, path, part_col, append=history.append_new_rows):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString().partition("InMemoryRelation"))
        return append(batch, path, part_col)

    monkeypatch.setattr(notifications, "append_new_rows", seen)
    admitted = _note(1, ADMISSION, _ts(10), _ts(11), "A")
    odd = [_note(None, ADMISSION, _ts(10), _ts(11), "no client"), _note(1, ADMISSION, None, _ts(12), "no time")]
    out = _admissions(spark, tmp_path, [[admitted, admitted, *odd], [*odd, admitted]])
    assert out == collections.Counter({(1, _ts(10), "A"): 1})
    assert len(plans) == 2
    for above, kept, below in plans:
        assert kept and "Aggregate" not in above and "Aggregate" in below


def _doc(oid, client, updated, filename, tags=(14,)):
    return (oid, client, 50, filename, None, 1, updated, list(tags))


def test_agreements_take_the_newest_candidate_across_batches(spark, tmp_path):
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    schema = schemas.SCHEMAS["client_files"]
    batches = [
        [_doc(1, 10, _ts(9), "plan_getekend.pdf"), _doc(2, 11, _ts(9), "a.pdf")],
        [_doc(3, 10, _ts(8), "older.pdf"), _doc(4, 11, _ts(9), "b.pdf"), _doc(5, 10, _ts(23), "x.pdf", (32,))],
        [_doc(1, 10, _ts(9), "plan_getekend.pdf"), _doc(6, None, None, "no_time.pdf")],
    ]
    for rows in batches:
        _land(spark, rows, schema, landing)
        out = agreements.maintain_care_agreements(spark, landing, work, ckpt, buckets=4)
    got = {r.clientObjectId: (r.filename, r.Getekend) for r in out.collect()}
    # ties on updatedAt go to the highest document id; untagged files never count
    assert got == {10: ("plan_getekend.pdf", True), 11: ("b.pdf", False)}


def test_ingest_keeps_files_of_any_age_and_drops_copies(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    schema = schemas.SCHEMAS["client_notifications"]
    new = [_note(1, 5, _ts(9, 20), _ts(10, 20), "new"), _note(None, 5, _ts(9, 20), _ts(10, 20), None)]
    old = [_note(1, 5, _ts(9), _ts(10), "old"), _note(1, 5, _ts(9), dt.datetime(2023, 1, 1), "older")]
    assert notifications.ingest_notifications(spark, _made(landing), target, ckpt).count() == 0
    for rows in ([new[0], *new], old, [*old, *new]):
        _land(spark, rows, schema, landing)
        got = notifications.ingest_notifications(spark, landing, target, ckpt).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(new + old)


def _made(folder):
    import pathlib

    pathlib.Path(folder).mkdir()
    return folder


def test_daily_counts_take_late_rows(spark, tmp_path):
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    schema = schemas.SCHEMAS["client_notifications"]
    a, b, late = (_note(c, 5, _ts(h, d), _ts(h, 25), "x") for c, h, d in ((1, 9, 20), (2, 9, 21), (3, 8, 20)))
    assert notifications.maintain_daily_counts(spark, _made(landing), work, ckpt).count() == 0
    for rows in ([a, b], [late, a]):
        _land(spark, rows, schema, landing)
        got = notifications.maintain_daily_counts(spark, landing, work, ckpt)
    assert sorted(map(tuple, got.collect())) == [(dt.date(2024, 3, 20), 5, 2, 2), (dt.date(2024, 3, 21), 5, 1, 1)]


@pytest.mark.parametrize("step", ["before the switch", "within the switch"])
def test_a_batch_that_stops_half_way_loses_no_client(spark, tmp_path, monkeypatch, step):
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    schema = schemas.SCHEMAS["client_files"]
    _land(spark, [_doc(i, i, _ts(9), "first.pdf") for i in range(20)], schema, landing)
    agreements.maintain_care_agreements(spark, landing, work, ckpt, buckets=2)
    _land(spark, [_doc(100, 3, _ts(10), "second.pdf")], schema, landing)

    def stop(self, number, places):
        if step == "within the switch":
            self.spark.createDataFrame([(0, 0)], "bucket int, place int").write.parquet(f"{self.path}/places/{number}")
            (tmp_path / "work" / "target" / "places" / str(number) / "_SUCCESS").unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(history.BucketedState, "_switch", stop)
        with pytest.raises(Exception, match="stopped"):
            agreements.maintain_care_agreements(spark, landing, work, ckpt, buckets=2)
    out = agreements.maintain_care_agreements(spark, landing, work, ckpt, buckets=2)
    assert {r.clientObjectId: r.filename for r in out.collect()} == {i: "first.pdf" for i in range(20)} | {3: "second.pdf"}


def test_agreements_of_a_feed_without_any_are_an_empty_table(spark, tmp_path):
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    _land(spark, [_doc(1, 1, _ts(9), "plan.pdf", (32,))], schemas.SCHEMAS["client_files"], landing)
    assert agreements.maintain_care_agreements(spark, landing, work, ckpt).count() == 0


def test_late_documents_answer_admissions(spark, tmp_path):
    notes, docs, work, ckpt = (str(tmp_path / n) for n in ("notes", "docs", "work", "ckpt"))
    settings = Settings(as_of=dt.date(2024, 3, 12))

    def overdue(new_notes, new_docs):
        _land(spark, new_notes, schemas.SCHEMAS["client_notifications"], notes)
        _land(spark, new_docs, schemas.SCHEMAS["client_files"], docs)
        out = unanswered.maintain_unanswered_admissions(spark, notes, docs, work, ckpt, settings, days=2)
        return sorted((r.clientObjectId, r.admittedAt.day, r.dueAt.day) for r in out.collect())

    admitted = [_note(client, ADMISSION, _ts(9, day), _ts(9, day), None) for client, day in ((1, 3), (1, 8), (2, 3), (3, 11))]
    other = [_note(4, 5, _ts(9, 3), _ts(9, 3), None)]
    early_or_untagged = [_doc(1, 1, _ts(8, 3), "early"), _doc(2, 2, _ts(9, 3), "plan", (32,)), _doc(3, None, _ts(9, 3), "none")]
    assert overdue([*admitted, *other], early_or_untagged) == [(1, 3, 5), (1, 8, 10), (2, 3, 5)]
    # one arrives at the last moment allowed, one just after it; an admission and a document come again
    assert overdue([admitted[0]], [_doc(4, 1, _ts(9, 10), "late"), _doc(5, 2, _ts(10, 5), "too late")]) == [(1, 3, 5), (2, 3, 5)]
    assert overdue([_note(5, ADMISSION, _ts(9), _ts(9, 20), None)], [_doc(4, 1, _ts(9, 10), "late")]) == [(1, 3, 5), (2, 3, 5), (5, 1, 3)]


@pytest.mark.parametrize("days", [1, 2, 7])
def test_unanswered_equals_plain_comparison(spark, days):
    hours = range(0, 24 * 20, 7)
    start = _ts(0)
    admitted = [(c, start + dt.timedelta(hours=h)) for c in (1, 2) for h in hours]
    agreed = [(1, start + dt.timedelta(hours=h)) for h in (0, 49, 96, 97, 300)] + [(2, start + dt.timedelta(hours=168))]
    moments = "clientObjectId long, at timestamp_ntz"
    found = unanswered.unanswered(
        spark.createDataFrame(admitted, moments), spark.createDataFrame(agreed, moments), days, Settings(as_of=dt.date(2024, 3, 18))
    )
    span = dt.timedelta(days=days)
    want = {
        (c, a, a + span) for c, a in admitted
        if a + span < _ts(0, 18) and not any(c == d and a <= b <= a + span for d, b in agreed)
    }
    assert {tuple(r) for r in found.collect()} == want
