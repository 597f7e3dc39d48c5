import pytest

from holdfast.sources.sinks import write_parquet
from holdfast.sources.stages import Stage, StagedJob


def job(spark, output_dir, executed_stages, size=2, stop_after=None):
    def make_stage_writer(name):
        def write(path, upstream_df=None):
            executed_stages.append(name)
            write_parquet(
                spark.range(size) if upstream_df is None else upstream_df, path
            )
            if name == stop_after:
                raise InterruptedError

        return write

    stages = {
        "a": Stage(make_stage_writer("a"), settings=size),
        "b": Stage(make_stage_writer("b"), ["a"]),
        "c": Stage(make_stage_writer("c"), ["b"]),
    }
    return StagedJob(spark, str(output_dir), stages)


def test_interrupted_job_resumes_from_incomplete_stage(spark, tmp_path):
    executed_stages = []
    with pytest.raises(InterruptedError):
        job(spark, tmp_path, executed_stages, stop_after="b").run()
    job(spark, tmp_path, executed_stages).run()
    job(spark, tmp_path, executed_stages).run()
    assert executed_stages == ["a", "b", "b", "c"]


def test_rebuilt_stages_and_changed_settings_invalidate_downstream_stages(
    spark, tmp_path
):
    executed_stages = []
    job(spark, tmp_path, []).run()
    job(spark, tmp_path, executed_stages).run(["b"])
    job(spark, tmp_path, executed_stages).run()
    assert executed_stages == ["b", "c"]
    assert job(spark, tmp_path, executed_stages, size=5).table("c").count() == 5


def test_truncated_completion_marker_is_ignored_and_unknown_stage_raises(
    spark, tmp_path
):
    staged_job = job(spark, tmp_path, [])
    staged_job.run(["a"])
    (tmp_path / "_receipts" / "a.json").write_text('{"id": ')
    assert not staged_job.is_complete("a")
    with pytest.raises(ValueError, match="Unknown stages"):
        staged_job.run(["z"])


@pytest.mark.parametrize("rows", [0, 3])
def test_partitioned_table_preserves_schema_even_when_empty(spark, tmp_path, rows):
    source_df = spark.range(rows).selectExpr("id", "concat('0', id) AS code")
    stages = {"a": Stage(lambda path: write_parquet(source_df, path, ["code"]))}
    StagedJob(spark, str(tmp_path), stages).run()
    stored_df = StagedJob(spark, str(tmp_path), stages).table("a")
    assert (
        stored_df.dtypes == source_df.dtypes
        and sorted(stored_df.collect()) == source_df.collect()
    )
