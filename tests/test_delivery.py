"""Delivery files against a plain reading of the closing rules, over stops and repeated batches."""

import datetime as dt
import json

import pytest

from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.sources.landing import MICROSECONDS
from echolens.streaming import delivery
from echolens.streaming.windows import read_landing_stream

T0 = dt.datetime(2026, 10, 3, 5, tzinfo=dt.timezone.utc)
RESUMED = T0 + dt.timedelta(seconds=100)


def plain_files(rows, resumed, max_bytes, max_seconds):
    """Files of ``(topic, landed_at, record)`` rows, by one pass in landing order."""
    by_time, files = {}, []
    for topic, landed, record in rows:
        by_time.setdefault((topic, landed), []).append(len(json.dumps(record, ensure_ascii=False, separators=(",", ":")).encode()) + 1)
    for (topic, landed), sizes in sorted(by_time.items()):
        at, last = max(landed, resumed), files[-1] if files else None
        if last is None or last[0] != topic or last[4] >= max_bytes or (at - last[2]).total_seconds() >= max_seconds:
            files.append([topic, last[1] + 1 if last and last[0] == topic else 1, at, 0, 0])
        files[-1][3] += len(sizes)
        files[-1][4] += sum(sizes)
    return [(*f, "size" if f[4] >= max_bytes else "time") for f in files]


def delivered(spark, root):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return sorted((r.topic, r.file_number, utc(r.opened_at), r.records, r.bytes, r.closed_by) for r in delivery.read_deliveries(spark, root).collect())


def test_files_close_by_size_and_time_over_stops(spark, scratch_dir, monkeypatch):
    # Made-up records: a hot topic with repeated times and odd characters, and a quiet one.
    marks = [("hot", 7 * (i // 3), f'"é\n\\{i}' * (i % 5)) for i in range(240)] + [("quiet", s, "x") for s in (0, 299, 399, 400, 560)]
    rows = []
    for topic, second, text in marks:
        record = {f.name: None for f in LANDED_TABLE_SCHEMA if f.name not in ("landed_at", "landing_file")}
        rows.append((topic, T0 + dt.timedelta(seconds=second), record | {"searched_names": topic, "rt_status_text": text, "rt_status_retweeted": False}))

    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/delivery"
    limits = dict(resumed_at=RESUMED, max_bytes=6_000, max_seconds=100)

    def run():
        delivery.run_delivery(read_landing_stream(spark, landing), root, f"{scratch_dir}/checkpoint", available_now=True, **limits).awaitTermination()

    for part, (start, end) in enumerate(((0, 150), (150, 330), (330, 10_000))):
        now = [tuple((r | {"landed_at": at, "landing_file": "f"})[f.name] for f in LANDED_TABLE_SCHEMA)
               for _, at, r in rows if start <= (at - T0).total_seconds() < end]
        spark.createDataFrame(now, LANDED_TABLE_SCHEMA).coalesce(1).write.mode("append").option("ignoreNullFields", "false").option(
            "timestampFormat", MICROSECONDS).json(landing)
        if part == 1:  # a stop after the files were written, but before the ledger
            with monkeypatch.context() as m:
                write = delivery._write_files
                m.setattr(delivery, "_write_files", lambda *a: (write(*a), 1 / 0))
                with pytest.raises(Exception, match="division by zero"):
                    run()
        run()
    before = delivered(spark, root)
    want = plain_files(rows, RESUMED, 6_000, 100)
    assert before and set(before) < set(want)
    for _ in range(2):
        delivery.close_open_files(spark, root, max_bytes=6_000, max_seconds=100)
        assert delivered(spark, root) == want
    assert {f[5] for f in want} == {"size", "time"}

    lines = spark.read.text(f"{root}/files").collect()
    assert sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in lines) == sorted(json.dumps(r, sort_keys=True) for *_, r in rows)
    stored = spark.read.text(f"{root}/files").select("_metadata.file_path").distinct().count()
    assert stored == len(want)
