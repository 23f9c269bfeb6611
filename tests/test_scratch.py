"""Tests for the lifecycle and cleanup of materialized intermediate results."""

import os
import subprocess
import sys
from pathlib import Path

from purser.session import run_concurrently
from purser.sources.scratch import (
    materialize,
    materialize_steps,
    scratch_scope,
    shared_folder,
)


def list_scratch_folders(spark) -> set[Path]:
    return set(Path(shared_folder(spark)).glob("purser-*"))


def test_scratch_scope_cleans_up_results_from_worker_threads(spark):
    initial_folders = list_scratch_folders(spark)
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        assert len(list_scratch_folders(spark) - initial_folders) == 2
    assert list_scratch_folders(spark) == initial_folders


def test_materialize_steps_keeps_only_final_result(spark):
    initial_folders = list_scratch_folders(spark)
    result_df = materialize_steps(
        spark,
        lambda: materialize(materialize(spark.range(9)).distinct()).filter("id < 2"),
    )
    assert (result_df.count(), len(list_scratch_folders(spark) - initial_folders)) == (
        2,
        1,
    )


def test_local_session_removes_its_scratch_folder_on_exit(tmp_path):
    script = (
        "from purser.session import start_session; from purser.sources.scratch import shared_folder;"
        "print(shared_folder(start_session({'spark.master': 'local[1]'})))"
    )
    env = os.environ | {
        "PYTHONPATH": os.pathsep.join(sys.path),
        "SPARK_CONF_DIR": str(tmp_path),
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        env=env,
        capture_output=True,
        text=True,
        check=True,
    )
    folder = Path(result.stdout.splitlines()[-1])
    assert folder.name.startswith("purser-") and not folder.exists()
