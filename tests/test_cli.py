import pytest

from quarry.__main__ import main


def test_cli_writes_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "describe")
    main(["loans.loan_describe", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 13


def test_cli_rejects_bare_name(sf001):
    with pytest.raises(SystemExit):
        main(["loan_describe", sf001])
