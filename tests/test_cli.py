"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from stayline import cli


def test_option_types_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "prepare_training_splits",
            "data",
            "--shares",
            "0.8",
            "0.1",
            "0.1",
            "--seed",
            "7",
        ]
    )
    assert (args.shares, args.seed, args.output_dir) == ([0.8, 0.1, 0.1], 7, None)
    assert parse_args(["validate_subscribers", "data", "--strict"]).strict is True
    assert parse_args(["export_campaign_list", "data", "--cutoff", "0.4"]).cutoff == 0.4


def test_every_job_has_help_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out and f"`{job_name}`" in readme
    assert "score_batch_files" in parser.format_help()


def test_job_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "confusion_matrix",
                small_dir,
                "--threshold",
                "2",
                "--result-path",
                str(tmp_path / "cells"),
            ]
        )
        == 0
    )
    assert "False Negative" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "cells").query("predicted == 1")[
        "n_rows"
    ].tolist() == [0, 0]


def test_missing_input_table_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["metric_bundle", str(tmp_path)]) == 1
    assert "holdout_scores" in capsys.readouterr().err
