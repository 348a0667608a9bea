"""Smoke tests for the CLI and the example in the package README."""

import re
import runpy
import sys
from pathlib import Path

from sparksift.llm import jobs
from tests.llm.corpus import documents, generate_prose, tokenizer_path


def test_readme_example(capsys):
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example,
        {
            "docs": documents([generate_prose(0), generate_prose(0), ""]),
            "tokenizer_file": tokenizer_path(jobs.TOKENIZER_FILE),
        },
    )
    assert capsys.readouterr().out.count("|[") == 1


def test_cli_writes_job_output(spark, data_dir, destination, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["sparksift.llm", "quality_rules", data_dir, "--output", destination],
    )
    runpy.run_module("sparksift.llm", run_name="__main__")
    assert (
        spark.read.parquet(destination).count()
        == jobs.read_table(spark, data_dir, "documents").count()
    )
