"""Diagnosis codes, cohorts and comparison arms.

Codes are compared as exact text: ``' 4'`` and ``'4.0'`` are not ``'4'``.

Documented consensus codes: ``1`` no cognitive impairment (NCI), ``2`` and ``3``
mild cognitive impairment (MCI), ``4`` and ``5`` Alzheimer's disease (AD),
``6`` and ``NA`` other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The diagnosis texts the study documents.
DOCUMENTED_CODES = ("1", "2", "3", "4", "5", "6", "NA")

# Cohort of each documented code; every other text falls into "other".
COHORT_CODES: Mapping[str, Sequence[str]] = {"nci": ("1",), "mci": ("2", "3"), "ad": ("4", "5")}

# The split as the original export coded it, where code 5 lands in "other".
AS_CODED_COHORT_CODES: Mapping[str, Sequence[str]] = {"nci": ("1",), "mci": ("2", "3"), "ad": ("4",)}

COHORTS = ("nci", "mci", "ad", "other")
OTHER_COHORT = "other"

# Comparison arms: Alzheimer's cases against unimpaired controls.
CASE_CODES = ("4", "5")
CONTROL_CODES = ("1",)

# Codes the original ranking dropped before scoring (MCI, other and NA).
DENY_CODES = ("NA", "2", "3", "6")

CASE = "case"
CONTROL = "control"


def cohort_of(diagnosis: Column, mapping: Mapping[str, Sequence[str]] = COHORT_CODES,
              default: str = OTHER_COHORT) -> Column:
    """Exactly one cohort per row; unlisted text (and null) goes to ``default``."""
    expr = None
    for cohort, codes in mapping.items():
        cond = diagnosis.isin(list(codes))
        expr = F.when(cond, F.lit(cohort)) if expr is None else expr.when(cond, F.lit(cohort))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def arm_of(diagnosis: Column, case_codes: Sequence[str] = CASE_CODES,
           control_codes: Sequence[str] = CONTROL_CODES) -> Column:
    """``'case'``, ``'control'`` or null (not in either allow-list)."""
    overlap = set(case_codes) & set(control_codes)
    if overlap:
        raise ValueError(f"codes in both arms: {sorted(overlap)}")
    return (F.when(diagnosis.isin(list(control_codes)), F.lit(CONTROL))
             .when(diagnosis.isin(list(case_codes)), F.lit(CASE)))


def deny_list_arm(diagnosis: Column, deny_codes: Sequence[str] = DENY_CODES,
                  control_codes: Sequence[str] = CONTROL_CODES) -> Column:
    """The original ranking's arms: drop the deny-list, ``1`` control, rest case."""
    return (F.when(diagnosis.isin(list(deny_codes)), F.lit(None).cast("string"))
             .when(diagnosis.isin(list(control_codes)), F.lit(CONTROL))
             .otherwise(F.lit(CASE)))


def arm_filter(diagnosis: Column, case_codes: Sequence[str] = CASE_CODES,
               control_codes: Sequence[str] = CONTROL_CODES) -> Column:
    """Row filter keeping only rows in an arm; applied before any melt."""
    return diagnosis.isin(list(case_codes) + list(control_codes))
