import pytest

from cohortloom import SpecError, runtime
from cohortloom.filesystem import HadoopPath


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        runtime.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path and HadoopPath(spark, first_path).exists()
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert first_path.startswith(f"{HadoopPath(spark, checkpoint_dir)}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(SpecError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(spark, "test")


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "team")
    try:
        assert runtime.run_in_parallel(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
        ) == [(n, "team") for n in range(20)]
    finally:
        sc.setLocalProperty("owner", None)
