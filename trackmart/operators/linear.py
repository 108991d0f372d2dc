"""Linear algebra on DataFrames: sparse vector products and large symmetric linear systems."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.sources.scratch import IterationStore

# Maximum dimension of a matrix held as a local dense array (8 MB).
MAX_DENSE_SIZE = 1024


def make_dense_reader(column: str, size: int):
    """Return a function converting an Arrow batch's sparse (index, value) vectors to a dense matrix.

    The closure is serialized by value, so executors do not need this package installed.
    """

    def to_dense(batch: pa.RecordBatch) -> np.ndarray:
        vectors = batch.column(column)
        entries = vectors.flatten()
        row_indices = np.repeat(
            np.arange(len(vectors)), vectors.value_lengths().to_numpy()
        )
        matrix = np.zeros((len(vectors), size))
        matrix[row_indices, entries.field("index").to_numpy()] = entries.field(
            "value"
        ).to_numpy()
        return matrix

    return to_dense


def outer_product_sum(
    df: DataFrame, left: str, right: str, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the outer products of two sparse vector columns using per-partition partial sums."""
    if max(shape) > MAX_DENSE_SIZE:
        raise ValueError(f"a matrix of {shape} has a side of over {MAX_DENSE_SIZE}")
    read_left = make_dense_reader(left, shape[0])
    read_right = make_dense_reader(right, shape[1])

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            total += read_left(batch).T @ read_right(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.select(*{left, right}).mapInArrow(
        sum_partition, "cell long, value double"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return matrix


def conjugate_gradients(
    equations_df: DataFrame,
    multiply: Callable[[DataFrame], DataFrame],
    precondition: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-10,
) -> DataFrame:
    """Solve a symmetric positive definite system with preconditioned conjugate gradients.

    Reads the right-hand side from the `target` column and adds a `solution` column.

    `multiply` must add `image`, the product of the matrix and the `direction` column.
    `precondition` must add `guess`, the product of an approximate inverse and the `residual`
    column. A better preconditioner needs fewer iterations; an exact inverse converges in one.
    """
    store = IterationStore(equations_df.sparkSession, "conjugate_gradients")
    initial_cols = {
        "solution": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.lit(0.0),
    }
    state_df = precondition(store.advance(equations_df.withColumns(initial_cols)))
    error = prev_error = initial_error = _sum_expression(state_df, "residual * guess")
    while error > tolerance**2 * initial_error:
        direction = F.col("guess") + error / prev_error * F.col("direction")
        state_df = store.advance(
            multiply(state_df.withColumn("direction", direction).drop("guess"))
        )
        step_size = error / _sum_expression(state_df, "direction * image")
        updated_cols = {
            "solution": F.col("solution") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("image"),
        }
        state_df = precondition(state_df.withColumns(updated_cols).drop("image"))
        error, prev_error = _sum_expression(state_df, "residual * guess"), error
    return state_df.select(*equations_df.columns, "solution")


def _sum_expression(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"sum({expr})").first()[0] or 0.0
