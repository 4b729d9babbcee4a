"""Path questions answered through Spark's readers, and the scratch folder."""

from __future__ import annotations

import pytest

from tablewright.sources import scratch
from tablewright.sources.paths import has_data, is_directory, path_exists


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class StubSession:
    def __init__(self, values):
        self.conf = StubConf(values)


def test_scratch_root_reads_the_session_setting():
    # A made-up location; nothing is read or written there.
    assert scratch.scratch_root(StubSession({"spark.checkpoint.dir": "s3a://bucket/scratch/"})) == "s3a://bucket/scratch"


def test_local_session_without_setting_gets_one_private_folder():
    session = StubSession({"spark.master": "local[4]", "spark.app.id": "app-for-test"})
    first = scratch.scratch_root(session)
    assert scratch.scratch_root(session) == first


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_root(StubSession({"spark.master": "yarn"}))


def test_path_helpers(spark, workdir, data_root):
    folder = f"{workdir}/table"
    spark.range(3).repartition(2).write.parquet(folder)
    single = f"{data_root}/sf0.001/region.parquet"
    assert path_exists(spark, folder) and is_directory(spark, folder)
    assert path_exists(spark, single) and not is_directory(spark, single)
    assert not path_exists(spark, f"{workdir}/nothing")
    # Folders whose names start with an underscore are not data.
    spark.range(1).write.parquet(f"{workdir}/only-hidden/_versions/v1")
    assert not has_data(spark, f"{workdir}/only-hidden")
    # A single file is one, whatever characters its path has.
    spark.range(1).coalesce(1).write.parquet(f"{workdir}/two words/t.parquet")
    part = spark.read.parquet(f"{workdir}/two words/t.parquet").select("_metadata.file_path").first()[0]
    assert not is_directory(spark, part.replace("file:", "").replace("%20", " "))
