"""The funnel's stage ladder.

The ladder (``funnel_steps``) is a small configuration table: stage names in order, the
event types that count as each stage and the exit reasons recorded just before it.  It is
read once to the driver (with a hard size bound) and turned into literal map expressions, so
mapping a stage or event type to its index is a hash lookup inside generated code; no join
and no shuffle is needed on the large side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfunnel.config import collect_bounded
from sparkfunnel.functions.text import normalized


@dataclass(frozen=True)
class Ladder:
    """Ordered funnel stages with their event types."""

    steps: tuple  # ((step_idx, stage, (event types...), (exit reasons...)), ...) by step_idx

    @classmethod
    def from_table(cls, funnel_steps: DataFrame) -> Ladder:
        rows = collect_bounded(funnel_steps.select("step_idx", "stage", "event_types", "exit_reasons"))
        steps = sorted(
            (
                int(r["step_idx"]),
                r["stage"],
                tuple(r["event_types"] or ()),
                tuple(r["exit_reasons"] or ()),
            )
            for r in rows
        )
        return cls(tuple(steps))

    @classmethod
    def from_stages(cls, stages, event_types=None) -> Ladder:
        event_types = event_types or {}
        return cls(
            tuple(
                (i, s, tuple(event_types.get(s, (s,))), ()) for i, s in enumerate(stages)
            )
        )

    @property
    def stages(self) -> list:
        return [s for _, s, _, _ in self.steps]

    @property
    def indexes(self) -> list:
        return [i for i, _, _, _ in self.steps]

    @property
    def first_index(self) -> int:
        return self.steps[0][0]

    @property
    def last_stage(self) -> str:
        return self.steps[-1][1]

    @property
    def last_index(self) -> int:
        return self.steps[-1][0]

    def index_of(self, stage: str) -> int:
        for i, s, _, _ in self.steps:
            if s == stage:
                return i
        raise KeyError(f"unknown stage {stage!r}")

    def stage_index(self, stage_col) -> Column:
        """step_idx of a stage name (compared as given), NULL when it names no stage."""
        pairs = []
        for i, s, _, _ in self.steps:
            pairs += [F.lit(s), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), _c(stage_col))

    def stage_name(self, idx_col) -> Column:
        """Stage name of a step_idx."""
        pairs = []
        for i, s, _, _ in self.steps:
            pairs += [F.lit(i), F.lit(s)]
        return F.try_element_at(F.create_map(*pairs), _c(idx_col))

    def event_stage_index(self, event_type_col) -> Column:
        """step_idx of a trimmed, lower-cased event type; NULL for types of no stage."""
        pairs = []
        seen = set()
        for i, _, types, _ in self.steps:
            for t in types:
                if t not in seen:
                    seen.add(t)
                    pairs += [F.lit(t), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), normalized(_c(event_type_col)))

    def stages_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("step_idx", T.IntegerType()), T.StructField("stage", T.StringType())]
        )
        return spark.createDataFrame([(i, s) for i, s, _, _ in self.steps], schema)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
