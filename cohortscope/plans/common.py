"""Shared steps of the cluster-scoring jobs.

Every scoring job follows the same chain:

1. data rows: drop repeated header lines and rows of the wrong width;
2. label each row with its arm and keep only rows in an arm (before melting);
3. resolve the catalogue's member lists to matrix positions;
4. add up the members' cells per (set, observation), co-locating each
   observation's rows first when that moves fewer bytes.

A report of the arms takes the scores as arrays, so no score becomes a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.cohorts import CASE_CODES, CONTROL_CODES, arm_of
from cohortscope.operators.arrays import grouped_statistics
from cohortscope.operators.members import resolved_members
from cohortscope.operators.rows import data_rows, is_header_line
from cohortscope.operators.scoring import OBSERVATION_KEYS, ScoreArrays, every_task_can_hold, observation_scores, score_arrays
from cohortscope.operators.stats import report_of, statistics_by_set, t_report
from cohortscope.sources.tables import Inputs

ArmRule = Callable[[Column], Column]


def allow_list_arms(case_codes: Sequence[str] = CASE_CODES,
                    control_codes: Sequence[str] = CONTROL_CODES) -> ArmRule:
    return lambda diagnosis: arm_of(diagnosis, case_codes, control_codes)


def rows_in_arms(rows: DataFrame, arm_rule: ArmRule) -> DataFrame:
    return rows.withColumn("arm", arm_rule(F.col("diagnosis"))).where(F.col("arm").isNotNull())


def scored_observations(inputs: Inputs, arm_rule: ArmRule | None = None,
                        rows: DataFrame | None = None, catalogue: DataFrame | None = None,
                        set_keys: Sequence[str] = (), keys: Sequence[str] = OBSERVATION_KEYS
                        ) -> DataFrame:
    """Per set and observation: score, strict_score, missing_cells and arm.

    ``rows`` defaults to the data rows; ``catalogue`` to the whole catalogue.
    ``set_keys`` extends the set key beyond ``set_id`` (e.g. organism).
    """
    arm_rule = arm_rule or allow_list_arms()
    asked = _scoring_inputs(inputs, arm_rule, rows, catalogue, set_keys, keys)
    return observation_scores(**asked).withColumn("arm", arm_rule(F.col("diagnosis")))


def _scoring_inputs(inputs: Inputs, arm_rule: ArmRule, rows: DataFrame | None, catalogue: DataFrame | None = None,
                    set_keys: Sequence[str] = (), keys: Sequence[str] = OBSERVATION_KEYS) -> dict:
    if rows is None:
        rows = data_rows(inputs.matrix, inputs.layout)
    members = resolved_members(catalogue if catalogue is not None else inputs.catalogue,
                               inputs.header, *set_keys, header_rows=len(inputs.layout.names))
    # Hot observations are looked for among all stored rows in an arm: a superset
    # of ``rows`` that needs only the two key columns.
    key_source = rows_in_arms(inputs.matrix.where(~is_header_line()).select(*keys), arm_rule)
    return {"rows": rows_in_arms(rows, arm_rule).select(*keys, "cells"), "members": members, "keys": keys, "set_keys": ("set_id", *set_keys),
            "width": inputs.layout.width, "key_source": key_source.select(*keys)}


def scored_profiles(inputs: Inputs, arm_rule: ArmRule | None = None, rows: DataFrame | None = None) -> ScoreArrays:
    """Per observation its scores on all clusters as one array, with its arm."""
    arm_rule = arm_rule or allow_list_arms()
    found = score_arrays(**_scoring_inputs(inputs, arm_rule, rows))
    return replace(found, rows=found.rows.withColumn("arm", arm_rule(F.col("diagnosis"))))


def arm_report(asked: dict, arm_rule: ArmRule, strict: bool = False) -> DataFrame:
    """The t report of the sets in ``asked``, the arguments of :func:`observation_scores`."""
    set_keys = asked["set_keys"]
    if not every_task_can_hold(asked["members"]):
        scores = observation_scores(**asked).withColumn("arm", arm_rule(F.col("diagnosis")))
        return t_report(scores, set_keys, "strict_score" if strict else "score")
    found = score_arrays(**asked, with_missing=strict)
    return report_of(profile_statistics(found, found.rows.withColumn("arm", arm_rule(F.col("diagnosis"))), set_keys, strict), set_keys)


def profile_statistics(found: ScoreArrays, rows: DataFrame, set_keys: Sequence[str] = ("set_id",), strict: bool = False) -> DataFrame:
    """Each set's arm statistics from ``rows``, the profiles of ``found`` with their arm."""
    parts = grouped_statistics(rows.select("arm", found.scores(strict).alias("scores")), ("arm",), "scores", found.n_sets)
    return statistics_by_set(parts, found.sets, set_keys)


def scored_report(inputs: Inputs, arm_rule: ArmRule | None = None, rows: DataFrame | None = None, catalogue: DataFrame | None = None,
                  set_keys: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Each set's t-score with both arms' statistics; the arguments are those of :func:`scored_observations`."""
    arm_rule = arm_rule or allow_list_arms()
    return arm_report(_scoring_inputs(inputs, arm_rule, rows, catalogue, set_keys), arm_rule, strict)
