"""Decompose yield into a persistent lot effect and a season-crop effect.

The model is ln(yield) = a[lot] + b[season, crop], fitted by least squares with an L2 penalty on a.
Given b, each lot's optimal a is a shrunken mean, so a can be eliminated. That leaves a symmetric,
diagonally dominant system A b = c, which is solved by preconditioned conjugate gradients. The
solver is matrix-free: multiplying by A takes two aggregations over the (lot, season, crop) cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from contractlake.operators.combine import union_all
from contractlake.operators.skew import LOAD_COLUMN, join_salted
from contractlake.sources.scratch import IterationCheckpoints, materialize

GROUP_KEYS = ["campana", "cultivo"]


def fit_effects(
    harvests_df: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a `factor` per lot and per season-crop group, whose product is the expected yield.

    The logarithm of every factor is within `tolerance` of the exact solution.
    """
    cells_df = materialize(
        harvests_df.filter(col("rinde_kg_ha") > 0)
        .dropna(subset=["lote", *GROUP_KEYS])
        .groupBy("lote", *GROUP_KEYS)
        .agg(count("*").alias("n"), F.sum(log("rinde_kg_ha")).alias("log_sum"))
    )
    groups_df = _solve_group_effects(cells_df, penalty, tolerance, max_iterations)
    lots_df = (
        _join_groups(cells_df, groups_df)
        .groupBy("lote")
        .agg(
            F.sum("n").alias("observations"),
            _lot_effect(_group_residual(), penalty).alias("a"),
        )
    )
    effect_dfs = [
        lots_df.withColumns({"effect": lit("lot"), "factor": exp("a")}),
        groups_df.withColumns({"effect": lit("season_crop"), "factor": exp("b")}),
    ]
    return union_all(effect_dfs).select(
        "effect", "lote", *GROUP_KEYS, "observations", "factor"
    )


def _solve_group_effects(
    cells_df: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Compute each group's `b` and `observations`, checkpointing iterations to truncate lineage."""
    means_df = cells_df.groupBy(*GROUP_KEYS).agg(
        F.sum("n").alias("observations"), (F.sum("log_sum") / F.sum("n")).alias("b")
    )
    # `margin` is the row's diagonal dominance margin, used to bound the remaining error.
    initial_df = _with_net_sums(
        means_df, cells_df, penalty, residual=_group_residual(), margin=col("n")
    )
    residual, direction, matvec = map(col, ("residual", "direction", "image"))
    group_size = col("observations")
    checkpoints = IterationCheckpoints("effects")
    state_df = checkpoints.store(initial_df).withColumn(
        "direction", residual / group_size
    )

    for _ in range(max_iterations):
        state_df = checkpoints.store(
            _with_net_sums(state_df, cells_df, penalty, image=col("n") * direction)
        )
        stats = state_df.agg(
            F.max(F.abs(residual) / col("margin")).alias("error_bound"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * residual / group_size).alias("norm"),
            F.sum(residual * matvec / group_size).alias("overlap"),
            F.sum(matvec * matvec / group_size).alias("image_norm"),
        ).first()
        if (stats.error_bound or 0) <= tolerance:
            return state_df
        step_size = stats.norm / stats.curvature
        next_norm = (
            stats.norm - 2 * step_size * stats.overlap + step_size**2 * stats.image_norm
        )
        state_df = (
            state_df.withColumn("b", col("b") + step_size * direction)
            .withColumn("residual", residual - step_size * matvec)
            .withColumn(
                "direction",
                residual / group_size + max(next_norm, 0) / stats.norm * direction,
            )
            .drop("image")
        )
    raise RuntimeError(f"The effects did not converge within {max_iterations} steps")


def _with_net_sums(
    groups_df: DataFrame, cells_df: DataFrame, penalty: float, **cell_exprs: Column
) -> DataFrame:
    """Add each group's sum of every per-cell expression, after subtracting the lot effects."""
    values_df = _join_groups(cells_df, groups_df).select(
        "lote",
        *GROUP_KEYS,
        "n",
        *[expr.alias(name) for name, expr in cell_exprs.items()],
    )
    lots_df = values_df.groupBy("lote").agg(
        *[_lot_effect(col(name), penalty).alias(f"lot_{name}") for name in cell_exprs]
    )
    net_sums = [
        F.sum(col(name) - col("n") * col(f"lot_{name}")).alias(name)
        for name in cell_exprs
    ]
    return groups_df.join(
        values_df.join(lots_df, "lote").groupBy(*GROUP_KEYS).agg(*net_sums), GROUP_KEYS
    )


def _join_groups(cells_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join cells to their season-crop group, with salting since one group may hold most cells."""
    return join_salted(
        cells_df, groups_df.withColumn(LOAD_COLUMN, col("observations")), GROUP_KEYS
    )


def _group_residual() -> Column:
    """Return a cell's summed log yield after subtracting the group effect."""
    return col("log_sum") - col("n") * col("b")


def _lot_effect(cell_expr: Column, penalty: float) -> Column:
    return F.sum(cell_expr) / (F.sum("n") + penalty)
