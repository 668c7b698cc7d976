import random
import tempfile
from datetime import date, datetime, timedelta, timezone

from civicflow.plans.capacity import capacity_bands, rising_alerts
from civicflow.streaming import file_stream
from civicflow.streaming.capacity import capacity_alerts_stream, days_to_judge

SCHEMA = "report_id bigint, host string, reported_at timestamp, report string"


def report(i, host, at, percent):
    """A made-up disk report in which only the root line matters."""
    return i, host, at, f"a\nb\nc\n/dev/root 10G 5G 5G {percent} /"


def test_late_reports_change_alerts_as_if_they_had_come_in_order(spark):
    rnd = random.Random(5)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    everything = [
        report(i, rnd.choice("abc"), start + timedelta(hours=rnd.randrange(24 * 12)), rnd.choice(["10%", "65%", "70%", "90%", "?"]))
        for i in range(160)
    ]
    everything += everything[:10] + [report(900, None, start, "90%"), report(901, "a", None, "90%")]
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in range(4):
        spark.createDataFrame(everything[part::4], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    got = capacity_alerts_stream(spark, file_stream(spark, folder, max_files_per_trigger=1), root).read()
    want = rising_alerts(capacity_bands(spark.createDataFrame(everything, SCHEMA).where("host IS NOT NULL")))
    columns = ["host", "reported_at", "band", "percent"]
    assert sorted(got.select(columns).collect(), key=repr) == sorted(want.select(columns).collect(), key=repr)


def test_a_late_report_concerns_its_own_day_and_the_next_one_with_reports(spark):
    days = [date(2024, 1, d) for d in (1, 2, 5, 9, 10)]
    last = spark.createDataFrame([(h, d) for h in "ab" for d in days], "host string, day date")
    touched = spark.createDataFrame([("a", days[2])], "host string, day date")
    found = days_to_judge(last, touched).collect()
    assert {(r.host, r.day) for r in found if r.judged} == {("a", days[2]), ("a", days[3])}
    assert {(r.host, r.day) for r in found if r.carried} == {("a", days[1])}
