from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from learnflow.storage import workspace
from learnflow.storage.files import Files


def test_intermediates_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.short_lived_intermediates():
        df, metrics = workspace.materialise_with_metrics(
            spark.range(5), "count(*)", "sum(id)"
        )
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert metrics == [5, 10]
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file_path.exists()
    assert not file_path.exists()


def test_release_ignores_derived_dataframes_and_deletes_files_once(spark):
    with workspace.short_lived_intermediates():
        df = workspace.materialised(spark.range(5))
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        workspace.release(df.select("id"))
        assert file_path.exists()
        workspace.release(df)
        assert not file_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_dir_is_reused_only_with_explicit_output_path(spark):
    assert workspace.resolve_job_dir(spark, "job", "/out/") == "/out/job"
    assert workspace.resolve_job_dir(spark, "job") != workspace.resolve_job_dir(
        spark, "job"
    )


def test_remove_rejects_external_path(spark, tmp_path):
    with pytest.raises(PermissionError):
        Files(spark, str(tmp_path)).remove(str(tmp_path))
    assert tmp_path.exists()
