"""Table-to-table stages and chains of them.

A stage is a named function ``DataFrame -> DataFrame``. ``FunctionStage`` wraps
one as a ``pyspark.ml.Transformer`` so Spark's own ``Pipeline`` can chain it
with any other transformer; ``run_chain`` applies a list of stages in order.
Stages only add lazy plan nodes, so a chain of projections runs as one fused
projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Stage:
    """A named table-to-table step. ``stored`` is False for a step whose
    output need not be kept by resumable runs (for example reading the input,
    which is already stored where it came from)."""

    name: str
    fn: Callable[[DataFrame], DataFrame]
    stored: bool = True

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.fn(df)


class FunctionStage(Transformer):
    """A ``pyspark.ml.Transformer`` that applies a table-to-table function."""

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.stage.fn(dataset)


def as_pipeline(stages: Sequence[Stage]) -> Pipeline:
    """A Spark ML ``Pipeline`` of the stages, in order."""
    return Pipeline(stages=[FunctionStage(s) for s in stages])


def run_chain(source: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply ``stages`` in order to ``source`` through a Spark ML pipeline."""
    return as_pipeline(stages).fit(source).transform(source)
