"""Tests for reading directories with many small files. All files, including the malformed ones, are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, substring_index, unix_micros

from shelftally.jobs.response_import import import_responses
from shelftally.sources import small_files
from shelftally.sources.small_files import read_small_files
from tests.support import assert_same_rows, values


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_import_task_count_does_not_scale_with_run_count(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_import_tasks(num_runs: int) -> int:
        names = (
            f"{run}/response_tea_page_{page}.json"
            for run in range(num_runs)
            for page in (1, 2)
        )
        folder = write_files(
            tmp_path / f"files-{num_runs}", dict.fromkeys(names, b"{}")
        )
        previous_job_ids = set(tracker.getJobIdsForGroup())
        assert (
            import_responses(spark, folder, tmp_path / f"landing-{num_runs}").count()
            == 2 * num_runs
        )
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    baseline_runs = 30 * sc.defaultParallelism
    assert (
        0
        < count_import_tasks(4 * baseline_runs)
        <= count_import_tasks(baseline_runs) + sc.defaultParallelism
    )


def test_read_small_files_matches_spark_binary_file_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(small_files, "_BATCH_ENTRIES", 7)
    monkeypatch.setattr(small_files, "_BATCH_BYTES", 4)
    included = [
        "top.json",
        "1/a%2Fb+c d.json",
        "_run=2/a.json",
        "x.json/a.json",
        "a/b/c/d/e/f/deep.json",
    ]
    excluded = [
        "1/.a.json",
        "1/_a.json",
        "1/a.txt",
        "1/a.JSON",
        ".git/a.json",
        "_tmp/a.json",
        "2._COPYING_/a.json",
    ]
    contents = {name: name.encode() for name in included + excluded} | {
        "1/empty.json": b"",
        "1/cut.json": b'{"\xff\0\r\n',
    }
    contents |= {f"3/{number}.json": str(number).encode() for number in range(200)}
    folder = write_files(tmp_path / "50%41 off", contents)
    os.utime(f"{folder}/top.json", (0, 0))
    os.utime(f"{folder}/1/cut.json", ns=(0, 1_762_061_400_123_999_999))

    actual_df = read_small_files(spark, folder, "*.json")
    expected_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(folder)
    )
    columns = (
        substring_index("path", folder, -1).alias("name"),
        unix_micros("modificationTime"),
        F.hex("content"),
    )
    rows = actual_df.select(*columns).collect()
    assert len(rows) == len(included) + 201
    assert_same_rows(rows, expected_df.select(*columns))


def test_large_directory_is_read_in_parallel_without_driver_listing(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    folder = write_files(
        tmp_path, {f"1/{number}.json": b"{}" for number in range(30 * parallelism)}
    )
    files_df = read_small_files(spark, folder, "*.json")
    assert files_df.inputFiles() == []
    assert files_df.select(spark_partition_id()).distinct().count() >= parallelism


def test_import_supports_globs_and_hadoop_only_filesystems_and_raises_on_missing_path(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "files",
        {f"{run}/response_tea_page_1.json": b"{}" for run in (10, 11, 20)},
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./files", Path(folder).as_uri()
    )
    assert values(
        import_responses(spark, "viewfs://crawls/files", tmp_path / "all"), "run_id"
    ) == [10, 11, 20]
    assert values(
        import_responses(spark, f"{folder}/1*", tmp_path / "some"), "run_id"
    ) == [10, 11]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_responses(spark, f"{folder}/30", tmp_path / "none")
