"""One pipeline run through the selected layers, logged under one run id.

Layers run in order - landing, raw, harmonize, refined - each spec in
list order. Expectation suites run right after the layer whose tables
they check, and a failing suite fails the run. The run log gets a
``running`` row first and then a ``success`` or ``failed`` row with the
same run id and start time; ``failed`` carries the error as JSON and the
error is raised again. There is no scheduler here: each layer is a set
of Spark jobs started in order from the driver.

Config sections (each a list, all optional): landing_sources, sources,
transformations, consumption, views (name, schema, sql), or their layers'
names, and expectations (suites, each with a ``layer`` and optionally
``on_failure: warn`` to log failures without failing the run).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from strata.plans import landing as ld
from strata.plans import quality as qc
from strata.plans import raw
from strata.plans.refined import apply_consumption
from strata.plans.transform import run_transformation
from strata.sinks.audit import Audit, as_time, now
from strata.sinks.lake import Lake

LAYERS = ("landing", "raw", "harmonize", "refined")
STAGES = {
    "all": LAYERS,
    "landing": ("landing",),
    "raw": ("raw",),
    "harmonize": ("harmonize",),
    "refined": ("refined",),
    "raw_harmonize": ("raw", "harmonize"),
    "harmonize_refined": ("harmonize", "refined"),
}


#: Sections of a configuration file and the layer that runs their specs.
SECTION_LAYERS = {"landing_sources": "landing", "sources": "raw", "transformations": "harmonize", "consumption": "refined", "views": "refined"}


def layered(config: Mapping) -> dict:
    """The configuration by layer, whether it names layers or the sections of a file; other names raise."""
    layers: dict = {layer: [] for layer in LAYERS}
    for section, specs in config.items():
        if section == "expectations":
            layers[section] = specs
        elif section in LAYERS or section in SECTION_LAYERS:
            if section == "views":
                specs = [{"name": v["name"], "type": "view", "target_table": f"{v['schema']}.{v['name']}", "sql": v["sql"]} for v in specs or []]
            layers[SECTION_LAYERS.get(section, section)] += list(specs or [])
        else:
            raise ValueError(f"unknown configuration section {section!r}")
    return layers


def run_layer(spark: SparkSession, lake: Lake, layer: str, config: Mapping, as_of=None, credentials=None) -> list:
    """Run every spec of one layer; returns a short summary per spec."""
    done = []
    for spec in config.get(layer) or []:
        if layer == "landing":
            ld.load_landing(spark, lake, spec, as_of)
        elif layer == "raw":
            raw.ingest(spark, lake, spec, as_of, (credentials or {}).get(spec["name"]))
        elif layer == "harmonize":
            run_transformation(spark, lake, spec, run_time=as_time(as_of))
        elif layer == "refined":
            apply_consumption(lake, spec, run_time=as_time(as_of))
        done.append(spec["name"])
    for suite in config.get("expectations") or []:
        if suite.get("layer") == layer:
            rows = qc.run_expectations(lake, suite, run_time=as_time(as_of))
            if suite.get("on_failure", "fail") == "fail":
                qc.raise_if_failed(suite, rows)
            done.append(suite["name"])
    return done


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    config: Mapping,
    stage: str = "all",
    run_id: str | None = None,
    as_of=None,
    credentials: Mapping | None = None,
) -> str:
    """Run the stage's layers in order and log the run; returns the run id."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {sorted(STAGES)}")
    audit = Audit(lake)
    config = layered(config)
    run_id = run_id or str(uuid.uuid4())
    start, began = as_time(as_of) or now(), time.monotonic()
    audit.log_run(run_id, stage, "running", start)
    summary = {}

    def ended() -> dt.datetime:
        """The start plus the time taken, so that both are read off one clock."""
        return start + dt.timedelta(seconds=time.monotonic() - began)

    try:
        for layer in STAGES[stage]:
            summary[layer] = run_layer(spark, lake, layer, config, as_of, credentials)
    except Exception as exc:
        audit.log_run(run_id, stage, "failed", start, ended(), {"error": f"{type(exc).__name__}: {exc}", "done": summary})
        raise
    audit.log_run(run_id, stage, "success", start, ended(), {"done": summary})
    return run_id
