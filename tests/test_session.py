"""The shared folder for written tables comes from the session's settings."""

from __future__ import annotations

from ridesnap.session import RECOMMENDED_CONF, checkpoint_root, run_folder


def test_checkpoint_root_reads_the_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_are_new_each_time(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_recommended_settings_keep_adaptive_execution_and_no_ui():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
