"""Tests for the CLI using synthetic responses and the built-in settings."""

import json

from gleanery.cli import main
from gleanery.sources.store import open_store
from tests.builders import make_search_page, make_record, write_tables


def test_load_and_harvest_produce_valid_catalog_and_csv(spark, tmp_path, capsys):
    landing_dir, responses_dir, output_dir = (
        str(tmp_path / name) for name in ("landing", "replies", "output")
    )
    (tmp_path / "landing").mkdir()
    pages = [
        make_search_page(1, "ada", {"name": "School"}),
        make_search_page(2, "github", {"name": "left-out"}),
    ]
    lines = [
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
        for row in pages
    ]
    (tmp_path / "landing" / "day.jsonl").write_text("\n".join(lines))

    assert main(["load", landing_dir, responses_dir]) == 0
    assert main(["harvest", responses_dir, output_dir]) == 0
    assert main(["validate", f"{output_dir}/catalog"]) == 0
    (csv_path,) = tmp_path.rglob("*.csv")
    assert str(csv_path.parent) in capsys.readouterr().out
    assert csv_path.read_text().splitlines()[1:] == [
        '"7","OTHER_PROJECT","School","Sec P / Div 85 - Education","","1"'
    ]


def test_stored_catalog_can_be_updated_and_queried(spark, tmp_path, capsys):
    catalog_dir = str(tmp_path / "catalog")
    write_tables(tmp_path, {"staged_records": [make_record(1, title="School")]})
    records_path = str(tmp_path / "staged_records.parquet")

    assert main(["settings", catalog_dir]) == 0
    assert main(["write", records_path, catalog_dir, "--settings", catalog_dir]) == 0
    assert main(["validate", catalog_dir]) == 1
    assert "projects: 1 x no_files" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "taxonomy_rollup",
                catalog_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.filter("division = '85'").first().n_primary == 1
    assert main(["query", "compact_catalog", catalog_dir]) == 0
    assert "n_hits" in capsys.readouterr().out
    assert main(["settings", catalog_dir]) == 2


def test_repair_compare_and_list_superseded_tables(spark, tmp_path, capsys):
    before_dir, after_dir, diff_dir = (
        str(tmp_path / name) for name in ("before", "after", "differences")
    )
    write_tables(
        tmp_path, {"staged_records": [make_record(1), make_record(2, files=["a.pdf"])]}
    )
    for catalog_dir in (before_dir, after_dir):
        assert (
            main(["write", str(tmp_path / "staged_records.parquet"), catalog_dir]) == 0
        )
    assert main(["repair", after_dir]) == 0
    assert "projects: 1 x set_aside" in capsys.readouterr().out
    assert main(["compare", before_dir, after_dir, diff_dir]) == 0
    assert sorted(row.status for row in spark.read.parquet(diff_dir).collect()) == [
        "lost",
        "same",
    ]
    assert main(["superseded", after_dir]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 5


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox",
        {"staged_records": [make_record(1), make_record(1), make_record(2)]},
    )
    assert main(["stream", input_dir, str(tmp_path / "live"), "--job", "classes"]) == 0
    assert (
        open_store(spark, tmp_path / "live").read("class_counts").first().n_projects
        == 2
    )


def test_queries_can_be_listed_and_run(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    assert "catalog_summary" in capsys.readouterr().out
    assert main(["query", "catalog_summary", sample_dir]) == 0
    assert "n_repositories" in capsys.readouterr().out


def test_missing_catalog_reports_clear_error(spark, tmp_path, capsys):
    assert main(["compact", str(tmp_path)]) == 2
    assert "no finished table" in capsys.readouterr().err
