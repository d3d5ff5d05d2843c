"""Tests for the corpus jobs CLI."""

import pytest

from tallyweek.llm.cli import main
from tallyweek.llm.jobs import JOBS


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_accepts_parameters_and_saves_output(spark, sample_dir, tmp_path):
    main(
        [
            "document_shards",
            "--data",
            sample_dir,
            "--set",
            "shards=3",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert {
        row.shard for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {0, 1, 2}


def test_unknown_parameter_error_lists_valid_parameters(capsys):
    with pytest.raises(SystemExit):
        main(["document_shards", "--set", "colour=red"])
    assert "for: shards" in capsys.readouterr().err
