"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from bidwright import queries
from bidwright.sources.datasets import dataset_path

ROOT = Path(__file__).resolve().parents[1]


def test_readme_python_example_runs(spark, small_data, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace(
        "snapshots.parquet", dataset_path(small_data, "ad_snapshots")
    )
    exec(re.sub(r"n_rounds=\d+", "n_rounds=1", example), {})
    assert "lift_rank" in capsys.readouterr().out
