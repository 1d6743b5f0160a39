import subprocess
import sys
from pathlib import Path


def test_the_shared_tables_are_there(shared_tables):
    assert (shared_tables / "sf0.001").is_dir() and (shared_tables / "sf0.01").is_dir()


def test_missing_test_data_dir_reports_usage_error():
    script = "import os, sys, pytest; os.environ.pop('TEST_DATA_DIR', None); sys.exit(pytest.main(sys.argv[1:]))"
    command = [
        sys.executable,
        "-c",
        script,
        f"{__file__}::{test_the_shared_tables_are_there.__name__}",
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=120
    )
    assert (
        result.returncode == 4 and b"Set TEST_DATA_DIR" in result.stdout + result.stderr
    )
