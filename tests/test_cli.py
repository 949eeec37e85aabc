"""Test the CLI usage documented in the README."""

import pytest

from kickabout.cli import main
from kickabout.jobs import batch_jobs
from kickabout.sources.warehouse import Warehouse
from tests.support.tables import multiset, hours, rows_of, write_rows


def test_jobs_can_be_chained_in_place(spark, make_source, target, tmp_path):
    source = make_source(
        stadiums=[(1, "Main St", "photo", 2)],
        match_offer=[(1, 1, hours(-24 * 40)), (2, 1, hours(48))],
        matches_players=[(1, 7)],
        booking_requests=[(1, "book", 2, 7)],
    )
    in_place_args = ["--source", target, "--target", target]
    main(["run", "booking_database_load", "--source", source, "--target", target])
    main(["run", "booking_intake", *in_place_args, "--gap", "4h"])
    main(["run", "archive_and_purge", *in_place_args, "--now", "2024-06-16T00:00"])

    sql = "SELECT id, places, free_places(stadium_id, id) AS free FROM match_offer"
    main(["sql", sql, "--source", target, "--output", str(tmp_path / "answer")])
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [(2, 1, 1)]


def test_stream_and_load_text_commands_ingest_files(
    spark, empty_folder, target, tmp_path
):
    write_rows(tmp_path / "inbox/players/1.parquet", "players", [(1,), (2,)])
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--source",
        empty_folder,
        "--target",
        target,
    ]
    main(["stream", "log_new_players", *path_args, "--max-batch-bytes", "1000000"])
    (tmp_path / "likes.txt").write_text('"1","2"\n')
    main(
        [
            "load-text",
            "likes",
            "--files",
            str(tmp_path / "likes.txt"),
            "--target",
            target,
        ]
    )

    db = Warehouse(spark, target)
    assert multiset(db.read("arrival_log").select("player_id")) == multiset(
        [(1,), (2,)]
    )
    assert rows_of(db.read("likes")) == [(1, 2)]


def test_sql_command_registers_views_whose_tables_exist(spark, tmp_path, capsys):
    write_rows(tmp_path / "player_profiles.parquet", "player_profiles", [])
    main(["sql", "SELECT count(*) AS days FROM overview", "--source", str(tmp_path)])
    assert "31" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(batch_jobs()) <= set(capsys.readouterr().out.split())
