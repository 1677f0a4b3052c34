"""Test that the CLI invokes jobs with the correct arguments."""

import pytest

from modelmill import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(cli.QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_writes_query_result_and_exports_csv(small, tmp_path, caplog):
    cli.main(["query", "top_genres", small, "--output", str(tmp_path / "genres")])
    cli.main(
        [
            "export-csv",
            str(tmp_path),
            str(tmp_path / "csv"),
            "--recursive",
            "--sep",
            ";",
        ]
    )
    assert "Exported 12 rows and 3 columns" in caplog.text
    assert (
        next((tmp_path / "csv").glob("*.csv"))
        .read_text()
        .startswith("genre;rank;n_mentions\n")
    )


def test_parses_numeric_options(spark, small, tmp_path):
    cli.main(
        [
            "prepare-tokens",
            small,
            str(tmp_path),
            "--chat",
            "--length",
            "9",
            "--samples",
            "20",
        ]
    )
    token_rows = spark.read.parquet(str(tmp_path / "chat" / "*")).collect()
    assert [len(row.input_ids) for row in token_rows] == [9] * 20


def test_unknown_query_exits_with_error(small):
    with pytest.raises(SystemExit, match="no query"):
        cli.main(["query", "nonsense", small])
