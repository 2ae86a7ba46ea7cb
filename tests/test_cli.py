"""The command-line entry starts a job with the locations it is given."""

import pytest

from tests.conftest import tables
from tributary import cli
from tributary.plans import investments, lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_job_from_the_command_line(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    cli.main([
        "digit-suffix-tokens", tables("odd"), out, ckpt,
        "--trigger", "available-now", "--format", "parquet", "--glob", "text_lines.parquet",
    ])
    assert _rows(spark.read.parquet(out)) == _rows(lines.digit_suffix_tokens(spark, tables("odd")))


def test_preview_shows_the_first_rows_of_every_batch(spark, tmp_path, capfd):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for n, words in enumerate(["a1 b2 c3 d", "e5 none", "none"]):
        (source / f"{n}.txt").write_text(words.replace(" ", "\n"))
        cli.main(["preview-digit-tokens", str(source), out, str(tmp_path / "ckpt"), "--rows", "2"])
    kept = spark.read.parquet(out).select("batch_id", "token").collect()
    assert sum(r["batch_id"] == 0 and r["token"] in ("a1", "b2", "c3") for r in kept) == 2
    assert [r["token"] for r in kept if r["batch_id"] > 0] == ["e5"]
    printed = capfd.readouterr().out
    assert all(r["token"] in printed for r in kept)


def test_report_from_the_command_line(spark, tmp_path):
    out = str(tmp_path / "report")
    cli.main(["investment-report", tables("odd") + "/investments.parquet", out, "--format", "parquet"])
    assert _rows(spark.read.parquet(out)) == _rows(investments.investment_report(spark, tables("odd")))


def test_every_job_has_a_subcommand():
    names = set(cli.parser()._subparsers._group_actions[0].choices)
    assert {"investment-report", "club-window-counts", "tag-network-posts", "publish-measures"} <= names
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["no-such-job"])
