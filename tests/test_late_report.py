"""The per-batch report of late ticks, replayed in offset ranges and resumed after a stop."""

from datetime import timedelta

from helpers import log_frame, tick_value
from spikewatch.operators.quality import late_records
from spikewatch.plans import jobs
from spikewatch.sources.ranges import cut_into_ranges, read_range_stream
from spikewatch.streaming import jobs as stream_jobs
from spikewatch.streaming import lateness
from spikewatch.streaming import queries as q

NOW = {"availableNow": True}


def expected(ticks, report):
    """Watermark and dropped ticks of each reported range, tick by tick."""
    out, newest = [], None
    for r in report:
        mark = newest and newest - timedelta(seconds=30)
        inside = [t for s, t in ticks if r.first_seq <= s <= r.last_seq]
        out.append((len(inside), mark, sum(mark is not None and t < mark for t in inside)))
        newest = max([*inside, *([newest] if newest else [])])
    return out


def test_report_of_a_stored_log(spark, sf001):
    report = sorted(stream_jobs.stream_late_ticks(spark, sf001).collect(), key=lambda r: r.batch_id)
    rows = jobs.ticks(spark, sf001).where("event_ts IS NOT NULL")
    ticks = [(r.seq, r.event_ts) for r in rows.select("seq", "event_ts").collect()]
    assert len(report) >= 10 and sum(r.tick_count for r in report) == len(ticks)
    assert all(a.last_seq < b.first_seq for a, b in zip(report, report[1:]))
    assert [(r.tick_count, r.watermark_ts, r.dropped_count) for r in report] == expected(ticks, report)
    assert 0 < sum(r.dropped_count for r in report) <= late_records(rows).count()


def test_stop_and_resume(spark, tmp_path):
    values = [tick_value((i * 7_000) % 90_000 + i * 1_000, 1.0) for i in range(40)] + ["{cut off", None]
    log = log_frame(spark, values)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")

    def run(out):
        stream = read_range_stream(spark, f"{out}/log", 1)
        q.run_to_end(lateness.start_late_report(stream, f"{out}/report", f"{out}/ckpt", NOW))
        return sorted(map(tuple, lateness.late_report(spark, f"{out}/report").collect()))

    for some in (log.where("offset < 20"), log.where("offset >= 20")):
        assert cut_into_ranges(some, f"{whole}/log", ranges=5) == 1
    for some in (log.where("offset < 20"), log.where("offset >= 20")):
        cut_into_ranges(some, f"{parts}/log", ranges=5)
        resumed = run(parts)
    assert resumed == run(whole) and len(resumed) == 10 and sum(r[5] for r in resumed) > 0


def test_few_and_no_records(spark, tmp_path):
    for n in (0, 1, 10, 11):
        path = str(tmp_path / str(n))
        cut_into_ranges(log_frame(spark, [tick_value(i, 1.0) for i in range(n)]), path)
        sizes = [r["count"] for r in spark.read.parquet(path).selectExpr("input_file_name() AS f").groupBy("f").count().collect()]
        assert sizes == [1] * n
