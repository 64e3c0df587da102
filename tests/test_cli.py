import pytest

from tests.support import collect_sorted_rows
from vitalgrid import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_job_discovery_finds_jobs_and_excludes_helpers():
    jobs = cli.find_jobs()
    assert {
        "hourly_datasets_run",
        "build_visit_dataset",
        "score_admissions",
        "stream_hourly_means",
    } <= jobs.keys()
    assert not {"split_source", "split_dirs", "train_variant"} & jobs.keys()


def test_options_are_passed_to_job(spark, ward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "stage_head_sample",
            ward_dir,
            "--rows",
            "3",
            "--output-dir",
            str(tmp_path / "out"),
            "--save",
            result_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_path), "row_id") == [
        (2,),
        (3,),
    ]
    assert list(tmp_path.glob("out/chart_sample/*/*.csv"))


def test_streaming_job_accepts_max_batch_bytes_option(data_dir, capsys):
    cli.main(
        [
            "stream_stage_chart_events",
            str(data_dir / "sf0.001"),
            "--max-batch-bytes",
            "1000",
        ]
    )
    assert "hour_bin" in capsys.readouterr().out
