from threading import Barrier
from types import SimpleNamespace

import pytest

from tillhouse.errors import TillhouseError
from tillhouse.session import (
    checkpoint,
    scoped_settings,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
)

SETTING = "spark.sql.files.maxRecordsPerFile"


def test_scoped_settings_are_restored_after_failure(spark):
    with pytest.raises(ZeroDivisionError), scoped_settings(
        spark, {SETTING: "5", "spark.sql.shuffle.partitions": "3"}
    ):
        assert spark.conf.get(SETTING) == "5"
        raise ZeroDivisionError
    assert spark.conf.get(SETTING, None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_setting_persists_until_last_overlapping_scope_exits(spark):
    first = scoped_settings(spark, {SETTING: "5"})
    second = scoped_settings(spark, {SETTING: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SETTING) == "5"
    assert spark.conf.get(SETTING, None) is None


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, count_rows, [7, 3]) == [7, 3]


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "work").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
