"""Closed-form removal effects for all states of an absorbing Markov chain.

Let A be the diagonal matrix of state visit counts minus the matrix of transition counts, and let G be its inverse.
With n paths, a path reaches state c with probability ``1 / (n * G[c, c])``, and succeeds from there with probability
``(G @ successes)[c]``. Removing c reduces the success probability by the product of the two.
See Kemeny and Snell, "Finite Markov Chains".
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from afterclick.sources.workspace import Workspace

# Approximate number of rows and columns per matrix block. A task holds at most four blocks.
_BLOCK_SIZE = 1000


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Return each ``state`` with the chain's ``base_probability`` of success and the ``probability_without`` it.

    ``transitions`` holds the transition counts of complete paths: ``state``, ``next_state`` (null at the end of a
    path), ``is_first``, ``succeeds`` (true only at the end of a successful path) and ``count``.
    """
    aggs = (
        "sum(count) AS n",
        "sum(if(is_first, count, 0)) AS starts",
        "sum(if(succeeds, count, 0)) AS successes",
    )
    edges = Workspace(transitions.sparkSession).store(
        transitions.groupBy("state", "next_state").agg(*map(expr, aggs))
    )
    states = edges.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in ("n", "starts", "successes"))
    )
    n_states, n_paths, n_successes = states.agg(
        count("*"), F.sum("starts"), F.sum("successes")
    ).first()

    visits = states.selectExpr("state AS row", "state AS col", "double(n) AS value")
    outflow = edges.where("next_state IS NOT NULL").selectExpr(
        "state", "next_state", "-double(n)"
    )
    inverse = _invert_matrix(visits.union(outflow), math.ceil(n_states / _BLOCK_SIZE))

    lost_successes = expr("sum(value * successes) / sum(if(row = col, value, 0))")
    return (
        inverse.join(states.selectExpr("state AS col", "successes"), "col")
        .groupBy(col("row").alias("state"))
        .agg(greatest(lit(0.0), least(lost_successes, lit(n_successes))).alias("lost"))
        .select(
            "state",
            (lit(n_successes) / lit(n_paths)).alias("base_probability"),
            ((lit(n_successes) - col("lost")) / lit(n_paths)).alias(
                "probability_without"
            ),
        )
    )


def _invert_matrix(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Invert a diagonally dominant matrix, given as ``row``, ``col`` and ``value``, by block Gauss-Jordan elimination.

    Each pass replicates the pivot block row and block column to the blocks that they update.
    """
    workspace = Workspace(entries.sparkSession)
    for pivot in range(n_blocks):
        replicated = entries
        for axis in ("row", "col"):
            block = f"int(pmod(xxhash64({axis}), {n_blocks}))"
            targets = f"explode(if({block} = {pivot}, sequence(0, {n_blocks - 1}), array({block}))) AS {axis}_cell"
            replicated = replicated.selectExpr(
                "*", f"{block} = {pivot} AS pivot_{axis}", targets
            )
        entries = workspace.store_instead(_eliminate_pivot_block(replicated, pivot))
    return entries


def _eliminate_pivot_block(entries: DataFrame, pivot: int) -> DataFrame:
    """Run one elimination pass over the replicated matrix entries.

    With P the inverse of the pivot block A, ``[[A, B], [C, D]]`` becomes ``[[P, PB], [-CP, D - CPB]]``.
    """

    def update_block(block_index: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        def dense_block(pivot_row: bool, pivot_col: bool) -> pd.DataFrame:
            subset = pdf[
                (pdf["pivot_row"] == pivot_row) & (pdf["pivot_col"] == pivot_col)
            ]
            rows = np.unique(pdf.loc[pdf["pivot_row"] == pivot_row, "row"])
            cols = np.unique(pdf.loc[pdf["pivot_col"] == pivot_col, "col"])
            values = np.zeros((len(rows), len(cols)))
            np.add.at(
                values,
                (rows.searchsorted(subset["row"]), cols.searchsorted(subset["col"])),
                subset["value"],
            )
            return pd.DataFrame(values, rows, cols)

        result = dense_block(True, True)
        result[:] = np.linalg.inv(result.to_numpy())
        if block_index[1] != pivot:
            result = result @ dense_block(True, False)
        if block_index[0] != pivot:
            result = -dense_block(False, True) @ result
        if pivot not in block_index:
            result += dense_block(False, False)
        values = result.to_numpy()
        rows, cols = values.nonzero()
        return pd.DataFrame(
            {
                "row": result.index[rows],
                "col": result.columns[cols],
                "value": values[rows, cols],
            }
        )

    return entries.groupBy("row_cell", "col_cell").applyInPandas(
        update_block, entries.select("row", "col", "value").schema
    )
