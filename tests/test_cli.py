import json
from pathlib import Path

import pandas as pd
import pytest

from matchlens import cli


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_jobs()) > 80 and all(
        line.endswith(".") for line in lines
    )


@pytest.mark.parametrize(
    "argv",
    [
        ["collect", "--data", "d", "--archive", "a", "--platform", "console"],
        ["run", "no_such_job", "--data", "d"],
        ["run", "roc_auc", "--data", "d", "--output", "o"],
        ["run", "roc_auc", "--data", "d", "--name", "kakao", "Ann"],
    ],
)
def test_invalid_arguments_are_rejected(argv):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(argv)
    assert exc_info.value.code == 2


def test_collect_applies_options(odd_dir, tmp_path):
    options = ["--platform", "steam", "--user-type", "abnormal", "--num-matches", "1"]
    path_args = [
        "--data",
        odd_dir,
        "--archive",
        f"{tmp_path}/archive",
        "--result",
        f"{tmp_path}/rows",
    ]
    cli.main(["collect", *path_args, *options])
    assert pd.read_parquet(tmp_path / "rows").values.tolist() == [
        ["m1", 200, "steam", "squad", "abnormal"]
    ]


def test_each_player_has_one_current_report_per_model_after_two_runs(
    odd_dir, tmp_path, capsys
):
    for _ in range(2):
        cli.main(
            [
                "run",
                "export_requested_reports",
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/shelf",
            ]
        )
    reports_argv = [
        "reports",
        "--output",
        f"{tmp_path}/shelf",
        "--result",
        f"{tmp_path}/rows",
    ]
    cli.main(reports_argv)
    current_reports = pd.read_parquet(tmp_path / "rows")
    assert (
        len(current_reports) > 0
        and not current_reports.duplicated(["platform", "playerId", "model"]).any()
    )
    assert all(
        len(list(Path(location).glob("*.csv"))) == 1
        for location in current_reports["location"]
    )
    with pytest.raises(SystemExit):
        cli.main(reports_argv)
    assert "exists already" in capsys.readouterr().err


def test_summarize_reports_a_missing_model(odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["summarize", "--data", odd_dir, "--models", str(tmp_path)])
    assert "Cannot load the model" in capsys.readouterr().err
