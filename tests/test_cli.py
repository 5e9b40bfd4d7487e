"""Test the CLI import, stream and jobs commands, and the job guide. All game data is synthetic."""

import io
import json
from pathlib import Path

from rosterlake.cli import main
from rosterlake.jobs import find_jobs
from rosterlake.model import PAGE_FETCHES
from tests.support import make_fetch, game, write_table

RECORDS_CSV = """\
,name,gender,region,release_date
0,Ada,Female,North,"May 2, 2021"
1,Bo,Male,North,Unknown
2,Cy,Male,South,"June 30, 2022"
"""


def test_invalid_config_does_not_overwrite_existing_data(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    config_path = tmp_path / "games.json"
    config_path.write_text(json.dumps([game(1)]))
    main(["import", lake_dir, "--games", str(config_path)])
    config_path.write_text(json.dumps([game(2, wiki_url=None)]))
    assert main(["import", lake_dir, "--games", str(config_path)]) == 1
    assert "lacks one of" in capsys.readouterr().err
    assert spark.read.parquet(f"{lake_dir}/games.parquet").first().game_id == 1


def test_stream_processes_available_data_and_exits(spark, tmp_path, output_dir):
    (tmp_path / "landing").mkdir()
    write_table(
        tmp_path / "landing" / "1.parquet", PAGE_FETCHES, [make_fetch(1, 1, "Ada")]
    )
    assert (
        main(
            [
                "stream",
                "fetch_health",
                str(tmp_path),
                f"--landing={tmp_path}/landing",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{output_dir}/fetch_health.parquet").first().ok_count == 1
    )


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in guide] == []
