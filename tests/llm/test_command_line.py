"""Test the command-line interface for corpus queries."""

import pytest

from offblock.llm import queries
from offblock.llm.__main__ import main
from tests.support.compare import assert_same_rows


def test_writes_output_and_refuses_to_overwrite(spark, odd_corpus, tmp_path, capsys):
    argv = ["quality_scores", odd_corpus, str(tmp_path / "scores")]
    main(argv)
    with pytest.raises(SystemExit):
        main(argv)
    assert "already exists" in capsys.readouterr().err
    assert_same_rows(
        spark.read.parquet(argv[-1]), queries.quality_scores(spark, odd_corpus)
    )
