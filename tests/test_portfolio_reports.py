"""Reports over whole feeds against SQL, and the operators they add, on small tables with odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.graph import reachable
from strata.operators.quantiles import group_quantiles
from strata.plans import  quarantine
from strata.sinks import Audit, Lake


def test_reachable_with_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b"), ("x", "x"), ("a", "d"), (None, "a"), ("d", None)]
    got = {(r.source, r.target): r.hops for r in reachable(spark.createDataFrame(edges, "source string, target string")).collect()}
    ring = {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1, ("a", "c"): 2, ("b", "a"): 2, ("c", "b"): 2, ("a", "a"): 3, ("b", "b"): 3, ("c", "c"): 3}
    assert got == ring | {("c", "d"): 1, ("a", "d"): 1, ("b", "d"): 2, ("x", "x"): 1}
    assert reachable(spark.createDataFrame([], "source string, target string")).count() == 0


def test_quantiles_of_a_hot_group(spark):
    r = random.Random(1)
    groups = {"hot": [r.choice([1.0, 2.5, r.random() * 100]) for _ in range(5000)], "one": [7.0], "two": [1.0, 2.0], "tied": [3.0] * 9}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("hot", None), ("hot", float("nan")), ("none", None)]
    found = group_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"a": 0.25, "b": 0.9, "c": 1.0})
    got = {x.g: (x.a, x.b, x.c) for x in found.collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(tuple(np.quantile(values, [0.25, 0.9, 1.0])))


def test_split_feeds_keep_all_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, -1.0, None), (1, -1.0, None), (2, None, 5), (3, 4.0, None)], "id long, a double, b long")
    accepted, rejected = quarantine.split_feed(lake, "feed", rows, {"b": "b IS NOT NULL", "a": "a >= 0"})
    assert [tuple(r) for r in accepted.collect()] == [(2, None, 5)]
    assert sorted((r.id, r.failed_columns) for r in rejected.collect()) == [(1, ["a", "b"]), (1, ["a", "b"]), (3, ["b"])]
    log = Audit(lake).table("transformation_validations").select("rule", "invalid_count").collect()
    assert {tuple(r) for r in log} == {("b IS NOT NULL", 3), ("a >= 0", 2)}
    # one side can stay without rows
    accepted, rejected = quarantine.split_feed(lake, "feed", rows.where("id = 2"), {"a": "a >= 0"})
    assert (accepted.count(), rejected.count()) == (1, 0)
    with pytest.raises(ValueError):
        quarantine.split_feed(lake, "feed", rows.withColumn("failed_columns", F.lit(1)), {"a": "a >= 0"})
