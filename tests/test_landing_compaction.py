"""Compaction of landing files: whole records, stops midway, and runs without new files."""

import datetime as dt
from collections import Counter

import pytest

from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.sources import compaction
from echolens.sources.landing import MICROSECONDS


def landed(spark, marks):
    """Made-up records: ``(mark, file)`` each, the mark as status id."""
    at = dt.datetime(2026, 10, 3, 5, 0, 0, 123456)
    rows = [{"status_id": m, "rt_status_text": f"line\nof {m}", "rt_status_retweeted": None, "landing_file": f, "landed_at": at} for m, f in marks]
    return spark.createDataFrame([tuple(r.get(c) for c in LANDED_TABLE_SCHEMA.fieldNames()) for r in rows], LANDED_TABLE_SCHEMA)


def deliver(records, root):
    records.repartition(3).write.mode("append").option("ignoreNullFields", "false").option("timestampFormat", MICROSECONDS).json(root)


def test_records_survive_stops_and_repeated_runs(spark, scratch_dir, monkeypatch):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/compacted"
    first = landed(spark, [("1", "a/2026/10/03/05/x"), ("1", "a/2026/10/03/05/x"), ("2", "a/2026/10/04/00/y"), ("None", "7/2026/10/03/05/z"), ("3", "odd")])
    deliver(first, landing)
    assert compaction.compact_landing(spark, landing, root)
    read = lambda: Counter(map(tuple, compaction.read_compacted(spark, root).collect()))
    before = Counter(map(tuple, first.distinct().collect()))
    assert read() == before

    second = landed(spark, [("1", "a/2026/10/03/05/x"), ("4", "a/2026/10/03/05/x"), ("5", "b/2026/10/03/05/x")])
    deliver(second, landing)
    with monkeypatch.context() as m:
        m.setattr(compaction, "write_next_version", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            compaction.compact_landing(spark, landing, root)
    assert read() == before
    assert compaction.compact_landing(spark, landing, root)
    both = Counter(map(tuple, first.union(second).distinct().collect()))
    assert read() == both
    assert not compaction.compact_landing(spark, landing, root)
    assert read() == both
    days = [r for r in compaction._manifest(spark, root).collect() if r.folder_topic]
    assert len({(r.folder_topic, r.folder_day) for r in days}) == len(days) == 5
