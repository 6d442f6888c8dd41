"""The command line lists jobs and prints the data dictionary without starting Spark."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    return subprocess.run([sys.executable, "-m", "starfold", *args], cwd=ROOT, capture_output=True,
                          text=True, timeout=120, check=True).stdout.splitlines()


def test_dictionary_prints_every_warehouse_column():
    lines = run("dictionary")
    assert len(lines) == 49
    assert any(line.startswith("fact_review") and "review_id" in line and "key" in line for line in lines)
