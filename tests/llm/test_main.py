import json

import pytest

from linklake.llm.__main__ import main
from tests.support import read_table_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [("weighted_fingerprints", "documents"), ("warc_round_trip", "pages")],
)
def test_cli_runs_job_by_name(spark, sample_dir, tmp_path, capsys, job, table):
    archive_args = ["--root", str(tmp_path / "archive")] if table == "pages" else []
    main(
        [
            job,
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "result.parquet"),
            *archive_args,
        ]
    )
    n_rows = json.loads(capsys.readouterr().out.splitlines()[-1])["rows"]
    assert (
        n_rows
        == len(read_table_rows(tmp_path, "result"))
        == len(read_table_rows(sample_dir, table))
    )
    assert (tmp_path / "archive" / "records").exists() == bool(archive_args)
