import pytest

from patentloom.cli import discover_jobs, main


def test_every_job_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"patentloom {name}" in capsys.readouterr().out


def test_failed_job_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["yearly_trend", str(tmp_path)]) == 1
    assert "A required source is missing" in capsys.readouterr().err
