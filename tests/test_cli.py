"""The command-line runner lists the jobs that take (spark, folder) and optional parameters."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from supplygrid.__main__ import main


def test_job_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "trend")
    assert main(["sccf_trend", f"{data_root}/sf0.001", out, "--as-of", "2024-05-31"]) == 0
    rows = spark.read.parquet(out).count()
    assert rows > 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["sccf_trend", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == rows
