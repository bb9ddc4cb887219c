"""The command line runs a batch job and writes its result."""

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd

ROOT = Path(__file__).resolve().parent.parent


def test_batch_job_from_command_line(tmp_path, data_root):
    out = tmp_path / "events"
    env = dict(os.environ, PYTHONPATH=str(ROOT), TZ="UTC")
    subprocess.run([sys.executable, "-m", "spikewatch", "batch", "spike_events", "--data", f"{data_root}/sf0.001",
                    "--out", str(out)], check=True, env=env, cwd=tmp_path, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    got = pd.read_parquet(out)
    assert len(got) > 0 and set(got.exchange) == {"binance"}


def test_unknown_job_is_refused(tmp_path, data_root):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    r = subprocess.run([sys.executable, "-m", "spikewatch", "batch", "no_such_job", "--data", data_root,
                        "--out", str(tmp_path / "x")], env=env, cwd=tmp_path, timeout=600,
                       capture_output=True, text=True)
    assert r.returncode != 0 and "unknown batch job" in r.stderr


def test_streams_run_to_the_end_of_an_archive(tmp_path, data_root):
    env = dict(os.environ, PYTHONPATH=str(ROOT), TZ="UTC")
    logs = [x for option, name in (("--log", "ticker_log"), ("--candle", "candle_log"))
            for x in (f"{option}-folder", f"{data_root}/sf0.001", f"{option}-glob", f"{name}.parquet")]
    subprocess.run([sys.executable, "-m", "spikewatch", "stream", "spike_decisions", *logs, "--out", str(tmp_path / "out"),
                    "--checkpoint", str(tmp_path / "ck"), "--trigger", "available-now"], check=True, env=env, cwd=tmp_path,
                   timeout=600, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    assert len(pd.read_parquet(tmp_path / "out" / "events.spike_decision")) > 0
