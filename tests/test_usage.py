"""Tests for the CLI and the README examples."""

import re
from pathlib import Path

import pytest

from sparksift.cli import discover_jobs, main
from sparksift.jobs.shop import SCHEMAS, Shop
from sparksift.sources.store import Store

README = Path(__file__).parents[1] / "README.md"
EXAMPLES = re.findall(
    r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_readme_example(spark, data_dir, destination, number):
    shop = Shop(spark, data_dir)
    tables = {"products": shop.table("products"), "lines": shop.log_lines("app")}
    feed_args = {"folder": shop.path("web_requests"), "schema": SCHEMAS["web_requests"]}
    exec(
        EXAMPLES[number],
        {"spark": spark, "destination": destination, **tables, **feed_args},
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_writes_output_and_store_tables(spark, data_dir, tmp_path, destination):
    main(
        [
            "update_by_query",
            data_dir,
            "--destination",
            destination,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    updated_df = spark.read.parquet(str(tmp_path / "result")).filter(
        "result = 'updated'"
    )
    assert updated_df.count() == Store(spark, destination).notes["updated"] > 0
