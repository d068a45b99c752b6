"""Tests for running jobs from the command line."""

import pytest

from earlygame.__main__ import jobs, main


def test_job_accepts_parameters_and_writes_result(spark, tiny_logs, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "save_time_slice",
            tiny_logs,
            "cutoff=120",
            f"output_dir={tmp_path}",
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).agg({"times": "max"}).first()[0] == 120
    assert (tmp_path / "time_slice" / "_SUCCESS").exists()


@pytest.mark.usefixtures("spark")
def test_prints_rows_without_result_path(tiny_logs, capsys):
    main(["label_balance", tiny_logs])
    assert "radiant_win_rate" in capsys.readouterr().out


def test_unknown_parameter_error_lists_valid_parameters(tiny_logs, capsys):
    with pytest.raises(SystemExit):
        main(["max_wealth", tiny_logs, "cut=60"])
    assert "takes these parameters: cutoff" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
