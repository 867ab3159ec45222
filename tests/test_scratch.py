"""Tests for the library's side effects: intermediate files and session configuration."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from querytrail.scratch import SHARED_FOLDER_SETTING, get_shared_folder, staged
from querytrail.session import by_default
from tests.builders import values


def make_fake_session(master, conf):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    sc.setCheckpointDir = lambda path: setattr(sc, "getCheckpointDir", lambda: path)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_uses_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session(master, {}))


def test_local_mode_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(make_fake_session("local[2]", {})).path).parent
        == tmp_path
    )


def test_staged_dataframe_is_materialized_and_cleaned_up_on_exit(spark):
    with staged(spark.range(1).select(current_timestamp().alias("now"))) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert values(staged_df) == values(staged_df)
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_defaults_do_not_override_user_config_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_set_key = "spark.sql.shuffle.partitions"
    with by_default(spark, {unset_key: "5", user_set_key: "999"}):
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_default_stays_set_until_last_overlapping_job_ends(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first_job = ExitStack()
    first_job.enter_context(by_default(spark, {conf_key: "5"}))
    with by_default(spark, {conf_key: "5"}):
        first_job.close()
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None
