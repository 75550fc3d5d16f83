"""Tasks must run on executors that don't have this library."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tenderflow.llm import decontamination, near_duplicates, packing, repeated_passages

PARTS = [near_duplicates._sign, near_duplicates._confirm, near_duplicates._likely, packing._pack, decontamination._scan]
PARTS += [v for k, v in vars(repeated_passages).items() if callable(v) and getattr(v, "__module__", "") == repeated_passages.__name__]


@pytest.mark.parametrize("part", PARTS, ids=lambda part: f"{part.__module__.split('.')[-1]}.{part.__name__}")
def test_code_for_tasks_needs_no_installed_library(part, tmp_path):
    (tmp_path / "task").write_bytes(cloudpickle.dumps(part))
    code = "import pickle, sys; pickle.load(open('task', 'rb')); assert 'tenderflow' not in sys.modules"
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": "/usr/bin:/bin"}, check=True)
