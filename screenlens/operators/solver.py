"""Solver for sparse linear systems whose unknowns are coupled through shared hubs, such as people through works."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from screenlens.operators.joins import skew_safe_join
from screenlens.sources.bucketed import BucketedTable, estimate_bucket_count
from screenlens.sources.workspace import Scratch, checkpoint

# Approximate memory per link in the hash tables of the task that reads its bucket.
_BYTES_PER_LINK = 100

# A node or hub whose links exceed 1 / _PARTS_PER_BUCKET of a bucket is salted across several buckets.
_PARTS_PER_BUCKET = 16


def solve_two_sided(
    nodes: DataFrame, links: DataFrame, max_iterations: int = 1000
) -> DataFrame:
    """Solve ``diagonal * x - received(x) = target`` at every node and add x to the nodes as ``solution``.

    Each hub sums ``weight * x`` over its links, multiplies the sum by its ``hub_factor`` and sends it back along
    the same links, again multiplied by ``weight``; ``received`` is the total at each node. Node pairs are never
    materialized, regardless of hub size. The links are bucketed once per direction, so an iteration neither shuffles
    nor sorts them: only the values and each bucket's partial sums are shuffled.

    ``nodes`` has one row per ``node``, with ``diagonal``, ``target`` and ``allowed``; ``links`` has ``node``, ``hub``,
    ``weight`` and ``hub_factor``. The system must be positive definite. It is solved by the Jacobi-preconditioned
    conjugate gradient method, iterating until every node's residual is within its ``allowed`` tolerance.
    """
    with Scratch(nodes.sparkSession) as scratch, ExitStack() as stack:
        links, n_links = scratch.save_counted(
            links.select("node", "hub", "weight", "hub_factor")
        )
        send_to_hubs = stack.enter_context(
            _sparse_matvec(links, n_links, "node", "hub", "weight * hub_factor")
        )
        send_to_nodes = stack.enter_context(
            _sparse_matvec(links, n_links, "hub", "node", "weight")
        )
        nodes = scratch.save(nodes)
        state = nodes.selectExpr(
            "node",
            "diagonal",
            "allowed",
            "0D AS solution",
            "target AS residual",
            "target / diagonal AS direction",
        )
        for _ in range(max_iterations):
            if state.filter("abs(residual) > allowed").isEmpty():
                return checkpoint(
                    skew_safe_join(nodes, state.select("node", "solution"), ["node"])
                )
            received = send_to_nodes(
                send_to_hubs(state.selectExpr("node", "direction AS value"))
            )
            joined = state.join(
                received.withColumnRenamed("value", "received"), "node", "left"
            )
            saved_state, dot_products = scratch.save_measured(
                joined.selectExpr(
                    "* EXCEPT (received)",
                    "diagonal * direction - ifnull(received, 0) AS effect",
                ),
                size=expr("sum(residual * residual / diagonal)"),
                overlap=expr("sum(residual * effect / diagonal)"),
                effect_size=expr("sum(effect * effect / diagonal)"),
                curvature=expr("sum(direction * effect)"),
            )
            state = _run_solver_step(saved_state, dot_products)
    raise ArithmeticError(
        f"The system did not settle within {max_iterations} iterations."
    )


@contextmanager
def _sparse_matvec(
    links: DataFrame, n_links: int, sender: str, receiver: str, factor: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a sparse matrix-vector product: given sender values, it sums ``factor * value`` per receiver."""
    n_buckets = estimate_bucket_count(links.sparkSession, n_links * _BYTES_PER_LINK)
    part_size = n_links // (n_buckets * _PARTS_PER_BUCKET) + 1
    part_counts = links.groupBy(sender).agg(
        expr(f"int(ceil(count(*) / {part_size})) AS n_parts")
    )
    # There are fewer hot keys than parts across all buckets, so they are always small enough to broadcast.
    hot_keys = broadcast(checkpoint(part_counts.filter("n_parts > 1")))

    def salt_keys(df: DataFrame, salt: str, *columns: str) -> DataFrame:
        salted = (
            skew_safe_join(df, hot_keys, [sender], "left")
            .fillna({"n_parts": 1})
            .selectExpr("*", f"{salt} AS part")
        )
        # A struct key is null-safe without <=>, which would prevent the join from using the bucketing.
        return salted.selectExpr(f"struct({sender}, part) AS key", *columns)

    salted_links = salt_keys(
        links, f"pmod(hash({receiver}), n_parts)", receiver, f"{factor} AS factor"
    )
    with BucketedTable.temporary(salted_links, ["key"], n_buckets) as table:

        def multiply(vector: DataFrame) -> DataFrame:
            replicated = salt_keys(
                vector, "explode(sequence(0, n_parts - 1))", "value"
            ).hint("shuffle_hash")
            return (
                table.rows.join(replicated, "key")
                .groupBy(receiver)
                .agg(expr("sum(factor * value) AS value"))
            )

        yield multiply


def _run_solver_step(state: DataFrame, dot_products: dict) -> DataFrame:
    """Run one conjugate gradient step. The next residual norm is derived from ``dot_products`` to save a pass."""
    alpha = dot_products["size"] / dot_products["curvature"]
    next_rho = (
        dot_products["size"]
        - 2 * alpha * dot_products["overlap"]
        + alpha * alpha * dot_products["effect_size"]
    )
    beta = max(next_rho, 0.0) / dot_products["size"]
    residual = f"(residual - {alpha!r}D * effect)"
    return state.selectExpr(
        "* EXCEPT (solution, residual, direction, effect)",
        f"solution + {alpha!r}D * direction AS solution",
        f"{residual} AS residual",
        f"{residual} / diagonal + {beta!r}D * direction AS direction",
    )
