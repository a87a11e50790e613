"""The stored gap-session table, which takes events run by run."""

from pyspark.sql import functions as F

from compare import data_dir, rows_of
from sessionflow.functions.timeunits import utc_date
from sessionflow.operators import decode, gap
from sessionflow.plans import gap_table, messages, visitors
from sessionflow.plans.gap_table import ARCHIVE_ORDER, RECOVERED, TOPIC_ORDER, GapSessionTable


def _rows(df, columns=None):
    pdf = df.toPandas()
    return rows_of(pdf, columns or pdf.columns)


def test_sessions_after_each_day_equal_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    assert _rows(gap_table.incremental_gap_sessions(spark, base, str(tmp_path))) == _rows(visitors.gap_sessions(spark, base))
    again = gap_table.incremental_gap_sessions(spark, base, str(tmp_path))
    assert _rows(again) == _rows(visitors.gap_sessions(spark, base))


def test_late_events_extend_and_bridge_sessions(spark, tmp_path):
    # Made-up visits; times are in units of the gap, and later runs fill holes before, between and after.
    runs = [[("a", 0.0), ("a", 1.8), ("b", 5.0), ("c", 1.0)], [("a", 0.9), ("b", 3.0)], [("b", 4.1), ("b", 4.0), ("d", 2.0)], []]
    table, done = GapSessionTable(spark, str(tmp_path / "t"), ARCHIVE_ORDER, shards=2), []
    for n, run in enumerate(runs):
        rows = [(100 * n + i, u, int(t * 1_800_000), None) for i, (u, t) in enumerate(run)]
        done += rows
        schema = "seq long, user_id string, ts_ms long, event_type string"
        table.add(spark.createDataFrame(rows, schema), str(n))
        assert _rows(table.sessions()) == _rows(gap.gap_sessions(spark.createDataFrame(done, schema)))
        if n == 1:
            stored = spark.read.parquet(str(tmp_path / "t")).where("revision = 1")
            assert {r.user_id for r in stored.select("user_id").collect()} == {"a", "b"}


def test_recovered_messages_join_the_sessions(spark, tmp_path):
    base, out = data_dir("sf0.01"), str(tmp_path)
    got = gap_table.reprocess_quarantine(spark, base, out)
    topic = messages.read_messages(spark, base)
    before = messages.decode_events(spark, base)
    lenient = decode.classify_messages(topic, any_field=True).where("outcome = 'accepted'").select(*decode.EVENT_COLUMNS)
    recovered = lenient.join(before, ["partition", "offset"], "left_anti")
    assert recovered.count() > 0
    want = gap.gap_sessions(lenient, order=tuple(TOPIC_ORDER))
    assert _rows(got.drop(RECOVERED)) == _rows(want)
    assert got.agg(F.sum(RECOVERED)).first()[0] == recovered.count()
    stored = spark.read.parquet(f"{out}/sessions")
    rewritten = {r[0] for r in stored.where("revision = 1").select("user_id").distinct().collect()}
    assert rewritten == {r[0] for r in recovered.select("user_id").distinct().collect()}
    quarantine = gap_table.Quarantine(spark, f"{out}/quarantine")
    left = quarantine.spoilt().count()
    assert _rows(gap_table.reprocess_quarantine(spark, base, out)) == _rows(got)
    assert quarantine.spoilt().count() == left and spark.read.parquet(f"{out}/sessions").agg(F.max("revision")).first()[0] == 1


def test_recovery_stopped_before_the_quarantine_shrank(spark, tmp_path):
    # Made-up messages: one right but for a new field, one that stays wrong.
    bodies = [b'{"userId":"a","timestamp":5}', b'{"userId":"a","timestamp":9,"new":{"userId":1}}', b'{"new":1,"timestamp":9}']
    topic = spark.createDataFrame([(0, i, 1, None, b) for i, b in enumerate(bodies)], "partition int, offset long, arrival_ms long, key binary, value binary")
    rows = decode.storable(decode.classify_messages(topic))
    quarantine = gap_table.Quarantine(spark, str(tmp_path / "q"))
    quarantine.fill(rows)
    table = GapSessionTable(spark, str(tmp_path / "t"), TOPIC_ORDER, (RECOVERED,))
    table.add(rows.where("outcome = 'accepted'"), "topic")
    held, quarantine.keep = quarantine.keep, lambda rows: None
    assert gap_table.recover_quarantined(quarantine, table) == 1
    quarantine.keep = held
    assert gap_table.recover_quarantined(quarantine, table) == 1 and gap_table.recover_quarantined(quarantine, table) == 0
    assert [(r.event_count, r[RECOVERED]) for r in table.sessions().collect()] == [(2, 1)] and quarantine.spoilt().count() == 1


def test_extreme_times_have_a_date(spark):
    ends = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (86_400_000,)], "ms long")
    got = [r[0] for r in ends.select(utc_date(F.col("ms")).cast("string")).collect()]
    assert got[0].endswith("9999-12-31") and got[1].startswith("-") and got[2] == "1970-01-02"
