"""The command line runs a job over landed tables and writes a new Parquet folder."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import tidemark
from tidemark.plans import shop
from tidemark.session import run_folder


def test_run_writes_job_result(spark, sf_small):
    out = f"{run_folder(spark, 'cli-test')}/users_mirror"
    repo = str(Path(tidemark.__file__).resolve().parents[1])
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    subprocess.run([sys.executable, "-m", "tidemark", "run", "users_mirror", "--master", "local[2]",
                    "--tables", sf_small, "--out", out], check=True, env=env, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    assert spark.read.parquet(out).count() == shop.users_mirror(spark, sf_small).count()
    again = subprocess.run([sys.executable, "-m", "tidemark", "run", "users_mirror", "--master", "local[2]",
                            "--tables", sf_small, "--out", out], env=env, timeout=600,
                           stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    assert again.returncode != 0  # an existing output folder is never replaced
