"""Separate learner ability from the difficulty of the sessions each learner took.

Each score is modelled as the overall mean plus a learner effect plus a session effect, fitted by
ridge regression. Given the session effects, the learner effects have a closed form, so only the
session equations are solved, using the Chronopoulos and Gear (1989) variant of preconditioned
conjugate gradients. The unknowns stay in a DataFrame; each iteration collects three scalars.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import union_with_labels
from peerbench.operators.joins import PartitionedTable
from peerbench.scratch import checkpoint, release, materialize

_MAX_ITERATIONS = 1000


def session_adjusted_scores(
    eligible: DataFrame, penalty: float = 5.0, tolerance: float = 1e-4
) -> DataFrame:
    """Compute raw and adjusted mean scores for every learner and session.

    Learner scores are adjusted for session effects, and session scores for learner effects.

    Args:
        eligible: The results to use, with `learner_id`, `session_id` and `score_pct`.
        penalty: The L2 regularization strength, which shrinks small samples towards the mean.
        tolerance: A guaranteed bound on the relative error of each adjusted score.
    """
    with closing(_Sittings(eligible, penalty)) as matrix:
        return _fit_adjusted_scores(matrix, tolerance)


def _fit_adjusted_scores(matrix: "_Sittings", tolerance: float) -> DataFrame:
    sessions = matrix.session_equations()
    # Adjusted scores are not known yet, so base the bound on half the mean and tighten as needed.
    error_bound = tolerance * matrix.mean / 2
    while True:
        sessions = _solve_session_effects(matrix, sessions, error_bound)
        adjusted = checkpoint(
            union_with_labels(
                {
                    "learner": _effects_to_scores(
                        matrix.learner_effects(sessions), "learner_id", matrix
                    ),
                    "session": _effects_to_scores(sessions, "session_id", matrix),
                },
                "entity",
            )
        )
        min_abs_score = (
            adjusted.agg(F.min(F.abs("adjusted_score_pct"))).first()[0] or 0.0
        )
        if error_bound <= max(tolerance * min_abs_score, 1e-12):
            return adjusted
        error_bound = tolerance * min_abs_score / 2


class _Sittings:
    """Sparse learner-by-session matrix of result counts for the regression.

    One copy is partitioned by learner and one by session, so an iteration shuffles only values
    and sums.
    """

    def __init__(self, eligible: DataFrame, penalty: float):
        self._penalty = penalty
        cells = checkpoint(
            eligible.groupBy("learner_id", "session_id").agg(
                F.count("*").alias("n"), F.sum("score_pct").alias("total")
            )
        )
        self._learners = checkpoint(cells.groupBy("learner_id").agg(*_sum_aggregates()))
        self.mean = (
            self._learners.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
            or 0.0
        )
        self._cells = {
            key: PartitionedTable(cells, key) for key in ("learner_id", "session_id")
        }

    def close(self) -> None:
        """Release both partitioned tables."""
        for table in self._cells.values():
            table.close()

    def session_equations(self) -> DataFrame:
        """Build one equation row per session, with `effect` initialized to zero.

        `residual` is the equation's initial residual, and `margin` is the sum of its coefficients.
        """
        n = F.col("n")
        learners = self._learners.select(
            "learner_id",
            (self._excess() / self._diagonal()).alias("own_effect"),
            (self._penalty / self._diagonal()).alias("slack"),
        )
        return checkpoint(
            self._spread(learners, "learner_id")
            .groupBy("session_id")
            .agg(
                *_sum_aggregates(),
                F.sum(n * F.col("own_effect")).alias("explained"),
                (self._penalty + F.sum(n * F.col("slack"))).alias("margin"),
            )
            .withColumns(
                {
                    "diagonal": self._diagonal(),
                    "residual": self._excess() - F.col("explained"),
                    "effect": F.lit(0.0),
                }
            )
            .drop("explained")
        )

    def echo(self, sessions: DataFrame, value: Column) -> DataFrame:
        """Multiply the per-session vector `value` by `N^T D^-1 N`.

        `N` is the count matrix and `D` is the diagonal matrix of regularized learner counts.
        """
        learner_values = self._received(sessions, value).select(
            "learner_id", (F.col("received") / self._diagonal()).alias("value")
        )
        return (
            self._spread(learner_values, "learner_id")
            .groupBy("session_id")
            .agg(F.sum(F.col("n") * F.col("value")).alias("echo"))
        )

    def learner_effects(self, sessions: DataFrame) -> DataFrame:
        """Compute the optimal `effect` for each learner, given the session effects."""
        effect = (self._excess() - F.col("received")) / self._diagonal()
        return self._received(sessions, F.col("effect")).withColumn("effect", effect)

    def _received(self, sessions: DataFrame, value: Column) -> DataFrame:
        return (
            self._spread(
                sessions.select("session_id", value.alias("value")), "session_id"
            )
            .groupBy("learner_id")
            .agg(
                *_sum_aggregates(), F.sum(F.col("n") * F.col("value")).alias("received")
            )
        )

    def _spread(self, values: DataFrame, join_key: str) -> DataFrame:
        return self._cells[join_key].join(values)

    def _excess(self) -> Column:
        return F.col("total") - self.mean * F.col("n")

    def _diagonal(self) -> Column:
        return F.col("n") + self._penalty


def _solve_session_effects(
    matrix: _Sittings, sessions: DataFrame, error_bound: float
) -> DataFrame:
    """Run conjugate gradients until every session effect is within `error_bound` of the optimum.

    The system is diagonally dominant with no positive off-diagonal coefficients, so the largest
    ratio of residual to margin bounds the error of every session and learner effect.
    """
    residual = F.col("residual")
    scaled_residual = residual / F.col("diagonal")
    matvec = residual - F.col("echo")
    sessions = sessions.withColumns({"direction": F.lit(0.0), "image": F.lit(0.0)})
    prev_gamma = alpha = 0.0
    materialized = sessions
    for _ in range(_MAX_ITERATIONS):
        error = sessions.agg(F.max(F.abs(residual) / F.col("margin"))).first()[0] or 0.0
        if error <= max(error_bound, 1e-13):
            return sessions
        sessions = materialize(
            sessions.join(matrix.echo(sessions, scaled_residual), "session_id")
        )
        release(materialized)
        materialized = sessions
        gamma, delta = sessions.agg(
            F.sum(residual * scaled_residual), F.sum(matvec * scaled_residual)
        ).first()
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / alpha if beta else 0.0))
        prev_gamma = gamma
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("image")
        sessions = sessions.withColumns(
            {
                "direction": direction,
                "image": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        ).drop("echo")
    raise ArithmeticError(
        f"The session effects did not settle in {_MAX_ITERATIONS} steps"
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("total").alias("total")]


def _effects_to_scores(
    effects: DataFrame, id_column: str, matrix: _Sittings
) -> DataFrame:
    return effects.select(
        F.col(id_column).alias("normalized_id"),
        F.col("n").alias("event_count"),
        (F.col("total") / F.col("n")).alias("avg_score_pct"),
        (matrix.mean + F.col("effect")).alias("adjusted_score_pct"),
    )
