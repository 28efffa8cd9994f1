"""Stored tables: a new write leaves earlier readers intact, and jobs can run again in one session."""

from __future__ import annotations

import pytest

from conftest import data_dir
from propensia.plans import features, modeling, store


def test_rewriting_a_table_keeps_earlier_readers(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, path)
    first = store.write_table(spark.range(3), path)
    second = store.write_table(spark.range(5), path)
    assert (first.count(), second.count(), store.read_table(spark, path).count()) == (3, 5, 5)


def test_scores_stay_readable_when_the_model_input_is_written_again(spark):
    root = data_dir("sf0.001")
    first = modeling.score_accounts(spark, root)
    features.model_input(spark, root)
    again = modeling.score_accounts(spark, root)
    assert sorted(first.collect()) == sorted(again.collect())


def test_a_uri_gives_one_folder_from_any_working_directory(spark, tmp_path, monkeypatch):
    here = store.location(spark, "s3://bucket/feeds", "t")
    monkeypatch.chdir(tmp_path)
    assert store.location(spark, "s3://bucket/feeds/", "t") == here
