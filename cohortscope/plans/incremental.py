"""Incremental jobs: refresh stored results from rows loaded since the last run.

Rows reach the store in ``loaded_at`` order, so the largest ``loaded_at`` a run
has consumed (its mark) tells the next run where to start.  Rows loaded exactly at
the mark, or without a load time, may arrive after it; each run therefore stores how
often it has seen each of those, and the next one takes only further copies.  State
lives in a :class:`~cohortscope.sources.store.VersionedTable`, so a rerun with no new
rows commits nothing and a failed run leaves the previous version current.  Scores and
profiles are split by subject, and a run rewrites only the buckets of the subjects it meets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.arrays import grouped_statistics, merged_groups
from cohortscope.operators.rows import data_rows, latest_rows
from cohortscope.operators.scoring import ScoreArrays
from cohortscope.operators.stats import REPORT_COLUMNS, moments_of, report_of, statistics_by_set, t_report
from cohortscope.plans.common import allow_list_arms, rows_in_arms, scored_profiles
from cohortscope.session import run_folder
from cohortscope.sources.store import Version, VersionedTable, bucket_of, buckets_in
from cohortscope.sources.tables import MATRIX_COLUMNS, Inputs, load_inputs


def _moment(mark: int) -> Column:
    """A mark as a time.  Compared with the stored column as it is, it lets Parquet skip what was loaded at other times."""
    return F.timestamp_micros(F.lit(mark))


def _at_mark(rows: DataFrame, mark: int | None) -> DataFrame:
    """Rows without a load time or loaded exactly at ``mark``, with a digest of all columns."""
    times = [F.unix_micros(c).alias(c) for c in ("run_at", "loaded_at")]
    digest = F.md5(F.to_json(F.struct("subject_id", "diagnosis", "cells", "batch_id", *times)))
    at = F.col("loaded_at").isNull()
    if mark is not None:
        at |= F.col("loaded_at") == _moment(mark)
    return rows.where(at).withColumn("digest", digest)


def seen_at(rows: DataFrame, mark: int | None) -> DataFrame:
    """How often each row without a load time, or loaded at ``mark``, is stored."""
    return _at_mark(rows, mark).groupBy("digest").agg(F.count(F.lit(1)).alias("n_seen"))


def arrived_rows(rows: DataFrame, store: VersionedTable, current: Version | None,
                 until: int | None = None) -> DataFrame:
    """Rows that ``current`` hasn't consumed, loaded no later than ``until`` (micros) if given."""
    loaded = F.col("loaded_at")
    if until is not None:
        rows = rows.where(loaded.isNull() | (loaded <= _moment(until)))
    if current is None:
        return rows
    later = rows.where(loaded.isNotNull() if current.mark is None else loaded > _moment(current.mark))
    further = F.col("n") - F.coalesce("n_seen", F.lit(0))
    copies = (_at_mark(rows, current.mark).groupBy("digest")
              .agg(F.first(F.struct(*rows.columns)).alias("row"), F.count(F.lit(1)).alias("n"))
              .join(store.read(current, "seen"), "digest", "left").where(further > 0)
              .select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), further))).select("row.*"))
    return later.unionByName(copies)


def next_mark(rows: DataFrame, current: Version | None) -> tuple[bool, int | None]:
    """Whether there are ``rows``, and the mark after consuming them."""
    n, newest = rows.agg(F.count(F.lit(1)), F.max(F.unix_micros("loaded_at"))).first()
    marks = [m for m in (newest, current.mark if current else None) if m is not None]
    return n > 0, max(marks, default=None)


def placed_scores(store: VersionedTable, base: Version | None, found: ScoreArrays) -> tuple[Column, DataFrame, int]:
    """The scores of ``found`` in the order of the stored sets, with these sets and their number.

    Sets that the store hasn't met take the places after its own, so stored arrays stay as they are.
    """
    new = {r["set_id"]: r["place"] for r in found.sets.collect()}
    known = {} if base is None else {r["set_id"]: r["place"] for r in store.read(base, "sets").collect()}
    ids = [*sorted(known, key=known.get), *(i for i in new if i not in known)]
    sets = store.spark.createDataFrame(list(enumerate(ids)), "place int, set_id long")
    if ids == list(new):
        return found.scores(), sets, len(ids)
    places = F.lit([new.get(i, -1) for i in ids]).cast("array<int>")
    return F.transform(places, lambda p: F.when(p >= 0, F.get("sums", p))), sets, len(ids)


def _added(old: Column, new: Column, n_sets: int) -> Column:
    """Both observations' scores added up, set by set; a set that only one has keeps its score."""
    both = F.zip_with(old, new, lambda a, b: F.coalesce(a + b, a, b))
    filled = F.concat(old, F.array_repeat(F.lit(None).cast("double"), F.lit(n_sets) - F.size(old)))
    return F.when(old.isNull(), new).when(new.isNull(), filled).otherwise(both)


def fold_partial_scores(store: VersionedTable, base: Version | None, version: int, found: ScoreArrays, touched: list[int], mark: int | None,
                        extra_keys: tuple[str, ...] = (), seen: DataFrame | None = None) -> Version:
    """Fold new rows' partial observation scores into the stored scores, moments and t report.

    ``touched``: the buckets that the new rows' subjects fall into.  Only the stored
    scores of those are joined with the partial sums and written as the buckets' new
    scores.  Both arms' statistics are stored for each bucket, so those of the other buckets are
    merged with the new ones as they are.  With ``seen`` the version also holds the rows
    counted by :func:`seen_at`.
    """
    keys, group_keys = [*extra_keys, "subject_id", "diagnosis"], (*extra_keys, "set_id")
    scores, sets, n_sets = placed_scores(store, base, found)
    joined = found.rows.select(*keys, scores.alias("scores"))
    stored = store.read(base, "scores", touched)
    if stored is not None:
        new = joined.withColumnRenamed("scores", "_new")
        joined = stored.withColumnRenamed("scores", "_old").join(new, keys, "full_outer").select(
            *keys, _added(F.col("_old"), F.col("_new"), n_sets).alias("scores"))
    split = store.write_split(version, "scores", joined, base)
    current = Version(version, mark, {"scores": split})
    rewritten = store.read(current, "scores", [b for b, v in split.versions.items() if v == version])

    by = ("bucket", *extra_keys, "arm")
    in_arms = rewritten.select("bucket" if "bucket" in rewritten.columns else bucket_of().alias("bucket"), *extra_keys,
                               allow_list_arms()(F.col("diagnosis")).alias("arm"), "scores")
    fresh = grouped_statistics(in_arms, by, "scores", n_sets)
    kept = store.read(base, "statistics")
    statistics = fresh if kept is None else fresh.unionByName(kept.where(~F.col("bucket").isin(touched)))
    statistics.write.mode("overwrite").parquet(store.part_path(version, "statistics"))
    merged = merged_groups(store.read(current, "statistics").drop("bucket"), by[1:], n_sets)
    whole = statistics_by_set(merged, sets, group_keys)
    whole.write.mode("overwrite").parquet(store.part_path(version, "arms"))
    whole = store.read(current, "arms")
    parts = {"sets": sets, "moments": moments_of(whole, group_keys), "report": report_of(whole, group_keys)}
    if seen is not None:
        parts["seen"] = seen
    return store.commit(version, parts, mark, current.split)


def refresh_cluster_report(inputs: Inputs, state_path: str, until: int | None = None) -> DataFrame:
    """Score rows loaded since the stored mark, merge them into the stored
    observation scores and moments, and return the refreshed t report.

    Only the new rows are melted and joined to the catalogue.  The report merges
    the arms' means and variances per bucket of subjects, which stays exact for arms whose
    scores are nearly equal, where differences of raw sums would cancel.
    """
    store = VersionedTable(inputs.spark, state_path)
    current = store.current()
    data = data_rows(inputs.matrix, inputs.layout)
    rows = arrived_rows(data, store, current, until)
    some, mark = next_mark(rows, current)
    if some:
        touched = buckets_in(rows_in_arms(rows, allow_list_arms())) if current else []  # nothing is stored before the first run
        current = fold_partial_scores(store, current, (current.number + 1) if current else 1, scored_profiles(replace(inputs, matrix=rows), rows=rows),
                                      touched, mark, seen=seen_at(data, mark))
    report = store.read(current, "report") if current else t_report(_empty_scores(inputs.spark))
    return report.select(*REPORT_COLUMNS)


def stored_moments(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The per-set arm moments of the newest committed version."""
    store = VersionedTable(spark, state_path)
    return store.read(store.current(), "moments")


def _empty_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "set_id bigint, subject_id string, diagnosis string, arm string, score double")


def incremental_cluster_report(spark: SparkSession, folder: str, state_path: str | None = None
                               ) -> DataFrame:
    """Bring the cluster t report kept in ``state_path`` up to date with the stored matrix.

    Each call consumes the rows loaded since the last one with the same ``state_path``; without
    one, it starts from nothing.
    """
    return refresh_cluster_report(load_inputs(spark, folder), state_path or run_folder(spark, "incremental_cluster_report"))


def upsert_profiles(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge arriving data rows into a table of each subject's latest profile.

    The newest row wins (loaded_at, then run_at, then batch_id); an older row
    arriving late only adds to ``n_profiles``.
    """
    incoming = arriving.select(*MATRIX_COLUMNS).withColumn("n_profiles", F.lit(1).cast("bigint"))
    both = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_rows(both, count_column="n_profiles").select(
        "subject_id", "diagnosis", "cells", "batch_id", "run_at", "loaded_at", "n_profiles")


def refresh_subject_profiles(inputs: Inputs, state_path: str, until: int | None = None) -> DataFrame:
    """Upsert data rows loaded since the stored mark into the subject table."""
    store = VersionedTable(inputs.spark, state_path)
    current = store.current()
    data = data_rows(inputs.matrix, inputs.layout)
    rows = arrived_rows(data, store, current, until)
    some, mark = next_mark(rows, current)
    if not some:
        return store.read(current, "profiles") if current else upsert_profiles(None, rows)
    number = (current.number + 1) if current else 1
    merged = upsert_profiles(store.read(current, "profiles", buckets_in(rows)), rows)
    version = store.commit(number, {"seen": seen_at(data, mark)}, mark,
                           {"profiles": store.write_split(number, "profiles", merged, current)})
    return store.read(version, "profiles")


def subject_profile_upsert(spark: SparkSession, folder: str, state_path: str | None = None
                           ) -> DataFrame:
    """Each subject's latest profile: upserts the rows loaded since the last call with the same
    ``state_path``; without one, it starts from nothing."""
    return refresh_subject_profiles(load_inputs(spark, folder), state_path or run_folder(spark, "subject_profile_upsert"))
