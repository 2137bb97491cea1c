"""Test shared scratch directories and execution helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from creditloom import runtime
from tests.comparing import get_physical_plan


def stub_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (runtime.new_work_dir(spark, "trial") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(runtime.CHECKPOINT_SETTING))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = stub_session_without_checkpoint_dir("local[2]")
    assert runtime.get_checkpoint_dir(session) == runtime.get_checkpoint_dir(session)


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn"))


def test_checkpoint_is_written_to_shared_storage(spark):
    checkpoint_dir = Path(runtime.get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    df = runtime.checkpointed(spark.range(0, 10, numPartitions=2))
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files) == 2
    assert df.count() == 10


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(InterruptedError), runtime.cached(df):
        raise InterruptedError
    assert not df.is_cached


@pytest.mark.parametrize(
    "rows, partitions, is_shuffled",
    [(100, 1, True), (1, 4, True), (100, 4, False), (1, 50, False)],
)
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, rows, partitions, is_shuffled
):
    df = spark.range(0, rows, numPartitions=partitions)
    assert ("Exchange" in get_physical_plan(runtime.spread(df, "id"))) == is_shuffled


@pytest.mark.parametrize("size, parts", [(0, 1), (25, 3), (300, 4), (1000, 10)])
def test_partition_count_respects_size_limits(spark, size, parts):
    assert (
        runtime.choose_partition_count(spark, size, smallest=10, largest=100) == parts
    )
