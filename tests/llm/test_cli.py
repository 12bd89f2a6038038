"""Tests for the corpus job CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.builders import rows
from tests.llm.texts import make_documents_df
from trendlens.llm import cli


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    make_documents_df(spark, [(1, "the a"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["piece_round_trip", str(tmp_path), f"{tmp_path}/tokens"]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert rows(spark.read.parquet(argv[-1]), "doc_id", "n_tokens") == [(1, 2), (2, 0)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)
