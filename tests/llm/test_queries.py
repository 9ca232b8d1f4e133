"""Check that corpus queries match their SQL equivalents, if any, and are exposed by the CLI."""

import pytest

from riskloom import cli
from riskloom.catalog import discover_queries
from riskloom.cross_checks import build_cross_check_sql
from riskloom.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["archived_pages", "nearest_vectors", "ranked_documents"]
)
def test_saved_result_matches_cross_check_sql(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [name, sample_dir, "--save-to", f"{tmp_path}/out"], discover_queries(queries)
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), build_cross_check_sql(name), sample_dir
    )


def test_help_lists_all_queries():
    available_queries = discover_queries(queries)
    help_text = cli.build_parser(available_queries).format_help()
    assert len(available_queries) == 13 and all(
        name in help_text for name in available_queries
    )
