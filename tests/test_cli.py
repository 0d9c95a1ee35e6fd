"""The command line runs a configured job and fails on failing checks."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args, target):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "tillroll", *args, "--target", target],
                          capture_output=True, text=True, env=env, timeout=600)


def test_config_run_reports_layer_counts(data_dir, tmp_path):
    done = run("config", "inventory", data_dir, target=str(tmp_path / "wh"))
    assert done.returncode == 0, done.stderr[-2000:]
    layers = [line.split()[0] for line in done.stdout.splitlines()
              if line.split() and line.split()[0] in ("bronze", "silver", "gold")]
    assert layers == ["bronze", "silver", "gold"]


def test_check_fails_on_dirty_sources(data_dir, tmp_path):
    done = run("check", data_dir, target=str(tmp_path / "wh"))
    assert done.returncode == 1
    assert "failed checks" in done.stderr
