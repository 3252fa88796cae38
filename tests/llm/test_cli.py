"""Test that the CLI writes the full query result and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from reelmart.llm.cli import main
from tests.llm.corpus import sort_rows, documents


def test_writes_result_and_fails_if_output_exists(spark, tmp_path):
    documents(spark, [(1, "ab"), (2, "a b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "out")
    arguments = ["exact_copies", "--data", str(tmp_path), "--out", output_dir]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    assert sort_rows(spark.read.parquet(output_dir).select("doc_id", "keep_id")) == [
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("arguments", [[], ["unknown"], ["exact_copies"]])
def test_rejects_missing_or_unknown_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
