"""File sources, the paged REST source and file listings on files the tests write."""

import io
import json
import os

import pytest

from strata.session import fresh_folder
from strata.sources.manifest import batch_stats, list_files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def pages(spark):
    folder = fresh_folder(spark, "t-pages")
    os.makedirs(_local(folder))
    content = {1: [{"id": 1, "name": "a"}], 2: [{"id": 2, "name": None}, {"id": 3}], 3: []}
    for n, records in content.items():
        with open(os.path.join(_local(folder), f"page={n}.json"), "w") as fh:
            json.dump(records, fh)
    return folder


def test_listing_skips_markers_and_sums_bytes(spark):
    folder = fresh_folder(spark, "t-listing")
    os.makedirs(_local(folder))
    for name, body in (("a.csv", "x" * 10), ("b.csv", "y" * 5), ("_SUCCESS", ""), (".hidden", "z")):
        with open(os.path.join(_local(folder), name), "w") as fh:
            fh.write(body)
    files = list_files(spark, folder)
    assert sorted(r.name for r in files.collect()) == ["a.csv", "b.csv"]
    stats = batch_stats(files).first()
    assert (stats.file_count, stats.total_size_bytes) == (2, 15)
    assert list_files(spark, folder + "/missing").count() == 0
