"""The command line runs a named query and writes its result to a new folder."""

from __future__ import annotations

import os

import pytest

from contactlab.__main__ import main
from contactlab.catalog import queries


def test_catalogue_lists_the_queries():
    names = queries()
    assert {"entry_contact_accuracy", "roc_auc_by_run", "forest_class_job", "stream_score_ingest"} <= set(names)


def test_run_and_write(spark, small, tmp_path, capsys):
    assert main(["class_distribution", small]) == 0
    assert "class_value" in capsys.readouterr().out
    out = str(tmp_path / "auc")
    assert main(["roc_auc_by_run", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["roc_auc_by_run", small, "--out", out])
    assert any(f.startswith("part-") for f in os.listdir(out))
