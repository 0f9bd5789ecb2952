import os

from casewatch.operators.loading import CaseTable
from casewatch.plans import extracts as X
from casewatch.plans.case_table import headline_metrics_of
from casewatch.streaming import ExtractStream
from tests.test_extracts import A_CSV, B_CSV, EXPECTED, _write

# Made-up third file: a re-sent id with a correction, a new id, and an id from a.csv.
C_CSV = """NU_NOTIFIC;DT_NOTIFIC;CS_SEXO;EVOLUCAO;SG_UF
8;2024-05-01;F;2;PR
9;2024-05-02;F;2;SP
4;2024-05-03;M;1;SP"""


def _stream(spark, root, watch):
    table = CaseTable(spark, os.path.join(root, "table"))
    return ExtractStream(spark, watch, table, os.path.join(root, "state"), max_files_per_trigger=1)


def test_stream_equals_batch_load_across_restarts(spark, tmp_work):
    watch = os.path.join(tmp_work, "watch")
    stream = _stream(spark, tmp_work, watch)
    _write(watch, "a.csv", A_CSV)
    stream.run_available()
    _write(watch, "b.csv", B_CSV)
    _write(watch, "c.csv", C_CSV)
    os.utime(os.path.join(watch, "b.csv"), (1_900_000_000, 1_900_000_000))
    os.utime(os.path.join(watch, "c.csv"), (1_900_000_100, 1_900_000_100))
    stream = _stream(spark, tmp_work, watch)  # a restart: a new query on the same checkpoint
    stream.run_available()
    got = {tuple(r) for r in stream.appended().collect()}
    batch_table = CaseTable(spark, os.path.join(tmp_work, "batch-table"))
    batch = X.load_folder(spark, watch, batch_table, os.path.join(tmp_work, "batch-work"))
    assert got == {tuple(r) for r in batch.appended.collect()}
    assert {r[0] for r in got} == {r[0] for r in EXPECTED} | {9}
    audit = {r.file_name: (r.raw_rows, r.valid_ids, r.inserted) for r in stream.audit().collect()}
    assert audit == {r.file_name: (r.raw_rows, r.valid_ids, r.inserted) for r in batch.audit.collect()}
    # Daily counts and metrics equal those recomputed from the final table.
    table_rows = stream.table.read()
    expected_daily = {
        (r.notified_on, r["count"]) for r in table_rows.where("notified_on IS NOT NULL").groupBy("notified_on").count().collect()
    }
    assert {(r.date, r.cases) for r in stream.daily_counts().collect()} == expected_daily
    assert [tuple(r) for r in stream.headline_metrics().collect()] == [tuple(r) for r in headline_metrics_of(table_rows).collect()]


def test_replayed_batch_adds_nothing_twice(spark, tmp_work):
    watch = os.path.join(tmp_work, "watch")
    _write(watch, "a.csv", A_CSV)
    _write(watch, "b.csv", B_CSV)
    os.utime(os.path.join(watch, "b.csv"), (1_900_000_000, 1_900_000_000))
    stream = _stream(spark, tmp_work, watch)
    stream.run_available()
    before = sorted(tuple(r) for r in stream.appended().collect())
    audit_before = sorted(tuple(r) for r in stream.audit().collect())
    # Simulate a failure after the last batch's writes but before its commit.
    commits = os.path.join(tmp_work, "state", "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stream = _stream(spark, tmp_work, watch)
    stream.run_available()
    assert sorted(tuple(r) for r in stream.appended().collect()) == before
    assert sorted(tuple(r) for r in stream.audit().collect()) == audit_before
    assert stream.table.read().count() == len(before)
