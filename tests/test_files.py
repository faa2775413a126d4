"""Headerless CSV files: declared reads, malformed lines, inference, writes."""

from __future__ import annotations

import os

import pytest

from contactlab.plans import files
from contactlab.plans.class_file import write_class_file
from contactlab.sources.csv_files import gathered, infer_csv_schema
from contactlab.sources.tables import read_table
from tests.helpers import bag


def data_files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_write_gives_n_files_and_refuses_existing_folder(spark, small, tmp_path):
    pairs = read_table(spark, small, "pair_class")
    out = str(tmp_path / "out")
    back = write_class_file(pairs, out, n_files=3)
    assert len(data_files(out)) == 3
    assert bag(back.collect()) == bag(pairs.collect())
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        write_class_file(pairs, out, n_files=1)
    assert sorted(os.listdir(out)) == before


def test_one_file_is_written_from_compact_rows(spark, small, tmp_path):
    pairs = read_table(spark, small, "pair_class").repartition(4)
    out = str(tmp_path / "one")
    assert bag(write_class_file(pairs, out).collect()) == bag(pairs.collect())
    [file] = data_files(out)
    rows = gathered(pairs)
    assert rows.rdd.getNumPartitions() == 1
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    read = sum(os.path.getsize(f.removeprefix("file://")) for f in rows.inputFiles())
    assert read < os.path.getsize(f"{out}/{file}") / 2
