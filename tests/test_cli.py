"""Test running queries from the CLI with query-specific options."""

import pytest

from riskloom import cli
from riskloom.catalog import QUERIES
from riskloom.cross_checks import build_cross_check_sql
from riskloom.sources.csv_files import MULTI_LINE_CONF_KEY
from riskloom.sources.tables import SchemaError, load_tables
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and query.__doc__ for name, query in QUERIES.items())


def test_passes_options_to_query_and_saves_result(spark, tmp_path, messy_dir):
    options = [
        "--as-of",
        "2026-03-01",
        "--thresholds",
        "300,100",
        "--save-to",
        f"{tmp_path}/out",
    ]
    cli.main(["executive_summary", messy_dir, *options])
    sql = build_cross_check_sql("executive_summary").replace("2026-06-01", "2026-03-01")
    sql = sql.replace("< 55", "< 300").replace("< 35", "< 100")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), sql, messy_dir)


def test_prints_report_as_of_today(capsys, messy_dir):
    cli.main(["data_quality_checks", messy_dir, "--as-of", "today"])
    assert "Risks missing owner" in capsys.readouterr().out


def test_rejects_unsupported_query_option(capsys, messy_dir):
    with pytest.raises(SystemExit):
        cli.main(["control_effectiveness", messy_dir, "--as-of", "2026-03-01"])
    assert "--as-of" in capsys.readouterr().err


def test_missing_column_raises_schema_error(spark, tmp_path, messy_dir):
    actions_df = load_tables(spark, messy_dir).issues_actions
    actions_df.drop("due_date").write.parquet(f"{tmp_path}/issues_actions.parquet")
    with pytest.raises(SchemaError, match="due_date"):
        cli.main(["overdue_actions", str(tmp_path)])


def test_supports_csv_multiline_option_and_catalog_source(spark, capsys, messy_dir):
    load_tables(spark, messy_dir).issues_actions.createOrReplaceGlobalTempView(
        "issues_actions"
    )
    try:
        cli.main(
            ["overdue_actions", "catalog:global_temp", "--csv-multi-line", "false"]
        )
        assert spark.conf.get(MULTI_LINE_CONF_KEY) == "false"
    finally:
        spark.conf.unset(MULTI_LINE_CONF_KEY)
    assert "90+ days" in capsys.readouterr().out
