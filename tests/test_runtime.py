import threading
import time
from types import SimpleNamespace

import pytest

from logkiln import runtime
from tests.support import SimulatedFailure


def test_lineage_truncation_uses_configured_checkpoint_dir(spark):
    checkpoint_root = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        checkpoint_root in file
        for file in runtime.written_out(spark.range(3)).inputFiles()
    )
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_root in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_concurrent_jobs_overlap_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def job():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert runtime.run_concurrently(spark, job, job) == ["nightly", "nightly"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_job_failure_waits_for_other_jobs_and_preserves_session_config(spark):
    original_settings = spark.conf.getAll
    completed_jobs = []

    def failing_job():
        raise SimulatedFailure

    def slow_job():
        time.sleep(0.3)
        completed_jobs.append("slow")

    with pytest.raises(SimulatedFailure):
        runtime.run_concurrently(spark, failing_job, slow_job)
    assert (completed_jobs, spark.conf.getAll) == (["slow"], original_settings)


def test_checkpoint_restores_configured_dir_after_override(spark, tmp_path):
    spark_context = spark.sparkContext
    runtime.checkpoint(spark.range(1))
    spark_context.setCheckpointDir(str(tmp_path))
    runtime.checkpoint(spark.range(1))
    assert (
        spark.conf.get(runtime.CHECKPOINT_SETTING) in spark_context.getCheckpointDir()
    )
