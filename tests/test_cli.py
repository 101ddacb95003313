"""Tests for CLI job execution, setting overrides and error messages."""

import pytest

from postpulse.cli import main
from tests.support import settings, read_text_lines


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    return lambda *args: main([*args, "--input", sample_dir, "--output", str(tmp_path)])


def test_publishing_job_writes_output_and_shows_preview(run, tmp_path, capsys):
    run("top_10_posts", "--show", "2")
    assert len(read_text_lines(tmp_path / "top_10_posts")[0]) == 11
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_single_file_option_writes_one_sorted_file(spark, run, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        run("likes_per_post_iqr", "--set", "single_file=true", "--set", "factor=1")
    ((_, *lines),) = read_text_lines(tmp_path / "likes_per_post_iqr")
    assert lines and lines == sorted(lines, key=lambda line: int(line.split("|")[0]))


def test_cli_writes_result_of_non_publishing_job(run, tmp_path):
    run("page_scan", "--set", "skip=0", "--set", "limit=4")
    assert len(read_text_lines(tmp_path / "page_scan")[0]) == 5


def test_unknown_setting_error_lists_valid_settings(run, capsys):
    with pytest.raises(SystemExit):
        run("page_scan", "--set", "offset=3")
    assert "it has skip, limit" in capsys.readouterr().err


def test_fetch_requires_service_url(run, capsys):
    with pytest.raises(SystemExit):
        run("fetch_resources")
    assert "needs --set service=" in capsys.readouterr().err


def test_object_settings_are_parsed_from_json(run, tmp_path):
    run(
        "stream_consistency_alerts",
        "--set",
        'pace={"files_per_batch": 1}',
        "--show",
        "0",
    )
    assert (tmp_path / "consistency_alerts/alerts").is_dir()
