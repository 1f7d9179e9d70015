"""Connected components for similarity graphs, whose components are mostly small and dense."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from claimloom.llm.tasks import ship_package
from claimloom.operators.graph import connected_components
from claimloom.scratch import materialize, materialize_with_metrics, release

LINKS_AT_ONCE = 1 << 19


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each component to a star in which every other node points to the lowest node id."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "component": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def contract(
    batches: Iterator[pa.RecordBatch], limit: int = LINKS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about `limit` edges to at most one edge per node, preserving connectivity."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= limit:
            yield _contract_to_stars(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _contract_to_stars(pa.concat_batches(pending))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list, as a materialized table of `node` and `component`.

    A component is labelled with its lowest node id, which has no row of its own. Each task first contracts a
    bounded partition of the edges to stars. This saves most iterations of the distributed algorithm, which is
    skipped entirely if there is only one partition.
    """
    ship_package(edges.sparkSession)
    materialized_edges, metrics = materialize_with_metrics(edges, rows=count("*"))
    num_partitions = math.ceil((metrics["rows"] or 1) / LINKS_AT_ONCE)
    contracted = materialized_edges.coalesce(num_partitions).mapInArrow(
        partial(contract, limit=LINKS_AT_ONCE), "node long, component long"
    )
    components = stars = materialize(contracted)
    release(materialized_edges)
    if num_partitions > 1:
        components = materialize(connected_components(stars))
        release(stars)
    return components
