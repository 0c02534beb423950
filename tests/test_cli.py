"""The command line lists jobs and runs one."""

import os
import subprocess
import sys

from conftest import ROOT


def test_list_and_run(sf_small, tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    listed = subprocess.run([sys.executable, "-m", "lokerflow", "list"], capture_output=True, text=True,
                            env=env, timeout=120, check=True).stdout
    assert "transform_postings" in listed and "kpi_summary" in listed
    out = str(tmp_path / "kpis")
    subprocess.run([sys.executable, "-m", "lokerflow", "run", "kpi_summary", sf_small, "--out", out],
                   capture_output=True, text=True, env=env, timeout=300, check=True)
    assert any(name.endswith(".parquet") for name in os.listdir(out))
