"""State that jobs keep between sessions, each session in a process of its own."""

import json
import os
import subprocess
import sys

from table_checks import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
JOBS = """
import json, sys
from sparkpulse.plans import alerts, streams
from sparkpulse.session import build_session, work_dir

folder, root = sys.argv[1:]
spark = build_session("local[4]", 4, **{"spark.checkpoint.dir": folder})
counts = [job(spark, root).count() for job in (streams.stream_feed_ingest, streams.stream_alerts, alerts.anomaly_alert_run)]
files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
counts.append(spark.read.parquet(work_dir(spark, "outbox")).count() if counts[2] else 0)
counts.append(files.load(work_dir(spark, "streams")).count())
print("COUNTS", json.dumps(counts))
"""


def test_second_session_adds_nothing(tmp_path):
    runs = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", JOBS, str(tmp_path), data_root("sf0.001")], cwd=REPO, capture_output=True, text=True, timeout=600)
        assert "COUNTS" in done.stdout, done.stderr[-2000:]
        runs.append(json.loads(done.stdout.partition("COUNTS")[2]))
    assert runs[0] == runs[1] and runs[0][0] > 0
