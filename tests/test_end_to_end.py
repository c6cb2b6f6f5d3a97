from __future__ import annotations

import re
from dataclasses import replace

import pandas as pd
import pytest

from panelrisk import cli
from panelrisk.plans.panel_sql import EXPOSURE_AVERAGES, STATEMENT_RECENCY
from panelrisk.session import AS_OF_SETTING
from tests.helpers import assert_same_table, read_pandas, run_sql


@pytest.fixture(scope="module")
def folders(small, tmp_path_factory):
    """Return an input directory holding one statements CSV with a mixed-case header, and an output directory."""
    input_dir = tmp_path_factory.mktemp("files")
    statements = read_pandas(small, "statements").rename(columns=str.upper)
    statements.rename(columns={"CUSTOMER_ID": "customer_ID"}).to_csv(
        input_dir / "statements.csv", index=False
    )
    return input_dir, tmp_path_factory.mktemp("run")


def read_output(folders, name: str) -> pd.DataFrame:
    part_files = sorted((folders[1] / name).glob("part-*"))
    return pd.concat(
        pd.read_csv(path) if path.suffix == ".csv" else pd.read_parquet(path)
        for path in part_files
    )


def test_cli_as_of_option_overrides_default_dates(spark, odd, tmp_path):
    try:
        for job in ("exposure_averages", "statement_recency"):
            cli.main(
                [
                    job,
                    "--data-dir",
                    odd,
                    "--out-dir",
                    str(tmp_path),
                    "--as-of",
                    "2017-12-31",
                ]
            )
    finally:
        spark.conf.unset(AS_OF_SETTING)

    def replace_dates(sql: str) -> str:
        return re.sub("2018-03-31|2018-04-30", "2017-12-31", sql).replace(
            "2017-10-01", "2017-07-01"
        )

    for job, sql in (
        ("exposure_averages", EXPOSURE_AVERAGES),
        ("statement_recency", STATEMENT_RECENCY),
    ):
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/results/{job}"),
            run_sql(replace_dates(sql), odd),
        )
