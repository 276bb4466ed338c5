"""Refreshes of the stored results: cleaned table, summary mart, views, weekly run.

All results are published together (see ``sources.results``), so a reader
never sees a new mart beside an old cleaned table. Incremental refreshes ask
which monthly files of the raw table are not the ones that the results were
made from: new files, files that more rows have arrived for, and replaced
ones. Only these are read, whatever brought them.

The mart is kept with the exact sums and counts behind its rounded measures,
for each monthly file and mart group. A changed file's states take the place
of its old ones, and the years that either touch are finished anew from all
states: a few million rows, next to which scanning trips would be dear.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import measures as M
from meterflow.operators.audits import gate_passed, quality_gate, reupload_conflicts
from meterflow.operators.clean import clean_trips, ml_dataset, stg_trips
from meterflow.operators.reports import DASHBOARD_VIEWS, MART_KEYS, MART_MEASURES, finish_mart, mart_states
from meterflow.plans.load import ensure_log, load_new_files, unfinished_files, write_log
from meterflow.sources.results import VIEW, Results, Snapshot, Stored, key_text
from meterflow.sources.tables import Warehouse, files_by_month, overwrite_partitions

CLEANED, MART, MART_STATE, ML, GATE, ZONES = "clean_trips", "mart_trips_summary", "mart_state", "ml_dataset", "quality_gate", "taxi_zones"
#: Views over the stored cleaned trips and zones: the staging model and the six reports.
VIEWS = {"stg_trips": lambda cleaned, zones: stg_trips(cleaned), **DASHBOARD_VIEWS}
#: What a dashboard reads.
DASHBOARD = [CLEANED, MART, *VIEWS]
_MONTH = "source_file"


@dataclass(frozen=True)
class TripStore:
    """The raw trip table, its load log, and the results made from it."""

    raw: str
    log: str
    results: Results

    @classmethod
    def in_warehouse(cls, spark: SparkSession, wh: Warehouse) -> TripStore:
        return cls(wh.table("trips"), wh.table("trips_load_log"), Results(spark, f"{wh.location}/results"))


def read_result(snapshot: Snapshot, name: str) -> DataFrame:
    """A stored table, or a view over the cleaned trips and zones stored with it."""
    if snapshot.results[name].kind == VIEW:
        return VIEWS[name](snapshot.table(CLEANED), snapshot.table(ZONES))
    return snapshot.table(name)


def count_results(snapshot: Snapshot, names: Iterable[str]) -> dict[str, int]:
    """Rows that a reader gets from each result, counted in one job."""
    counts = [read_result(snapshot, name).agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n") for name in names]
    return {r.name: r.n for r in functools.reduce(DataFrame.unionByName, counts).collect()} if counts else {}


# ------------------------------------------------------- full rebuilds

def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _zones_digest(zones: DataFrame) -> str:
    row = zones.agg(F.count("*"), F.sum(F.xxhash64(*zones.columns).cast("decimal(38,0)"))).first()
    return _digest(*row)


def write_cleaned(results: Results, raw: DataFrame, holds: dict[str, str] | None = None, source: str = "") -> Stored:
    """Write the cleaned trips of ``raw``, grouped by monthly file.

    The raw rows lie together by file, so they are written as they are read,
    without a shuffle.
    """
    return results.write(CLEANED, clean_trips(raw), [_MONTH], _MONTH, holds, source)


def write_mart(results: Results, raw: DataFrame, zones: DataFrame, holds: dict[str, str] | None = None, source: str = "") -> dict[str, Stored]:
    """Write the mart of ``raw``, and its states."""
    states = results.write(MART_STATE, mart_states(stg_trips(raw), zones, [_MONTH]), (), _MONTH, holds, source)
    all_states = Snapshot(results.spark, 0, {MART_STATE: states}).table(MART_STATE)
    return {MART_STATE: states, MART: results.write(MART, _finished(all_states), key="year", source=source)}


def write_zones(results: Results, zones: DataFrame) -> Stored:
    """The stored zone lookup, written only if its rows have changed."""
    mark = _zones_digest(zones)
    stored = results.open().results.get(ZONES)
    return stored if stored and stored.source == mark else results.write(ZONES, zones.coalesce(1), source=mark)


def view_definitions() -> dict[str, Stored]:
    return {name: Stored(VIEW) for name in VIEWS}


def _finished(states: DataFrame) -> DataFrame:
    """Mart rows from the states of all files that have rows of a group."""
    return finish_mart(states.groupBy(*MART_KEYS).agg(*M.merge_aggs(MART_MEASURES)))


def write_dashboard(results: Results, raw: DataFrame, zones: DataFrame, holds: dict[str, str] | None = None) -> dict[str, Stored]:
    """Write all that a dashboard reads, for one publication."""
    return {
        CLEANED: write_cleaned(results, raw, holds), **write_mart(results, raw, zones, holds),
        ZONES: write_zones(results, zones), **view_definitions(),
    }


def replace_dashboard(spark: SparkSession, landing, zones: DataFrame, store: TripStore) -> DataFrame:
    """Load pending files, then replace the cleaned table, the mart and all views at one moment.

    Returns, for each of them, the rows that readers got before the
    replacement, once the new results were written, and after publication. A
    stop leaves the old results; the next run replaces them.
    """
    names = [n for n in DASHBOARD if n in store.results.open().results]
    before = count_results(store.results.open(), names)
    load_new_files(spark, landing, store.raw, store.log)
    new = write_dashboard(store.results, spark.table(store.raw), zones, files_by_month(spark, store.raw))
    during = count_results(store.results.open(), names)
    after = count_results(store.results.publish(new), DASHBOARD)
    rows = [(name, before.get(name), during.get(name), after[name]) for name in DASHBOARD]
    return spark.createDataFrame(rows, "object_name string, rows_before bigint, rows_during bigint, rows_after bigint")


# ------------------------------------------------- incremental refreshes

def _changed(spark: SparkSession, store: TripStore, stored: Stored) -> tuple[dict[str, str], DataFrame]:
    """Monthly files that ``stored`` doesn't hold as the raw table has them now, and their raw rows."""
    now, held = files_by_month(spark, store.raw), stored.holds()
    changed = {month: mark for month, mark in now.items() if held.get(month) != mark}
    named = [m for m in changed if m]
    rows = F.col(_MONTH).isin(named)
    return changed, spark.table(store.raw).where(rows | F.col(_MONTH).isNull() if "" in changed else rows)


def update_cleaned(spark: SparkSession, store: TripStore) -> dict[str, Stored]:
    """Write the cleaned rows of changed files as a layer over the stored table; other rows stay where they are."""
    stored = store.results.open().results[CLEANED]
    changed, raw = _changed(spark, store, stored)
    if not changed:
        return {}
    return {CLEANED: stored.with_layer(write_cleaned(store.results, raw, changed))}


def update_mart(spark: SparkSession, store: TripStore, zones: DataFrame) -> dict[str, Stored]:
    """Aggregate changed files only, and finish the years anew that their old or new rows touch."""
    snapshot = store.results.open()
    states, mart = snapshot.results[MART_STATE], snapshot.results[MART]
    changed, raw = _changed(spark, store, states)
    if not changed:
        return {}
    new = store.results.write(MART_STATE, mart_states(stg_trips(raw), zones, [_MONTH]), (), _MONTH, changed)
    old_rows = snapshot.table(MART_STATE).where(key_text(_MONTH).isin(list(changed)))
    new_rows = Snapshot(spark, 0, {MART_STATE: new}).table(MART_STATE)
    # at most one for each calendar year that a timestamp can hold
    years = [r[0] for r in old_rows.select("year").union(new_rows.select("year")).select(key_text("year")).distinct().collect()]
    states = states.with_layer(new)
    touched = Snapshot(spark, 0, {MART_STATE: states}).table(MART_STATE).where(key_text("year").isin(years))
    return {MART_STATE: states, MART: mart.with_layer(store.results.write(MART, _finished(touched), key="year", holds=dict.fromkeys(years, "")))}


def load_and_append_cleaned(spark: SparkSession, landing, store: TripStore) -> DataFrame:
    """Load pending files into the raw table, then add the cleaned rows of
    new and grown files to the cleaned table. Returns the cleaned table."""
    load_new_files(spark, landing, store.raw, store.log)
    return store.results.publish(update_cleaned(spark, store)).table(CLEANED)


def load_and_upsert_mart(spark: SparkSession, landing, zones: DataFrame, store: TripStore) -> DataFrame:
    """Load pending files into the raw table, then bring the mart groups up
    to date that new and grown files touch. Returns the mart."""
    load_new_files(spark, landing, store.raw, store.log)
    return store.results.publish(update_mart(spark, store, zones)).table(MART)


def replace_reuploaded_files(spark: SparkSession, exported: DataFrame, zones: DataFrame, store: TripStore) -> DataFrame:
    """Correct loaded months that were exported again with other content. Returns the mart.

    ``exported`` holds the landing area's rows, conformed to the raw table's
    columns. The months are logged before the raw table is touched, so a run
    that stopped is taken up again by the next one: their raw rows are
    replaced once more, and the cleaned table and the mart follow together.
    """
    ensure_log(spark, store.log)
    conflicts = reupload_conflicts(spark.table(store.raw), exported).where("not same_content")
    found = {r.source_file: r.landing_rows for r in conflicts.collect()} | unfinished_files(spark, store.log, "replacing")
    if found:
        write_log(spark, store.log, [(name, "replacing", n, None) for name, n in sorted(found.items())])
        overwrite_partitions(exported.where(F.col(_MONTH).isin(list(found))).hint("rebalance", _MONTH), store.raw)
    mart = store.results.publish({**update_cleaned(spark, store), **update_mart(spark, store, zones)}).table(MART)
    write_log(spark, store.log, [(name, "replaced", n, None) for name, n in sorted(found.items())])
    return mart


# ------------------------------------------------------------ weekly run

@dataclass(frozen=True)
class WeeklyRun:
    """What became of each step ('done', 'skipped' or 'blocked'), and a summary of one row."""

    steps: dict[str, str]
    summary: DataFrame


def weekly_refresh(spark: SparkSession, landing, zones: DataFrame, store: TripStore, as_of: dt.date | str) -> WeeklyRun:
    """Load pending files, rebuild the cleaned table, the mart and the views, run the
    quality gate, then, only if it passes, rebuild the model's dataset.

    Everything is published at the end. What a step has written is noted with
    what it was made from, so a run after a stop repeats unfinished steps
    only, and one without new data writes nothing.
    """
    results, steps = store.results, {}
    report = load_new_files(spark, landing, store.raw, store.log)
    loaded = report.where(F.col("status") == "loaded").count()
    steps["load"] = "done" if loaded else "skipped"
    months, raw = files_by_month(spark, store.raw), spark.table(store.raw)
    trips, zone_mark = _digest(sorted(months.items())), _zones_digest(zones)
    new: dict[str, Stored] = {}

    def step(name: str, source: str, write) -> None:
        known = results.open().results
        for kept in (name, _draft(name)):
            if kept in known and known[kept].source == source:
                steps[name] = "skipped"
                new.update({n: known[_draft(n) if kept != name else n] for n in _parts(name)})
                return
        steps[name] = "done"
        made = write(source)
        new.update(made)
        results.publish({_draft(n): stored for n, stored in made.items()})

    def table(name: str) -> DataFrame:
        return Snapshot(spark, 0, new).table(name)

    step(CLEANED, trips, lambda s: {CLEANED: write_cleaned(results, raw, months, s)})
    step(MART, _digest(trips, zone_mark), lambda s: write_mart(results, raw, zones, months, s))
    step(GATE, _digest(trips, zone_mark), lambda s: {GATE: results.write(GATE, quality_gate(table(CLEANED), zones).coalesce(1), source=s)})
    passed = gate_passed(table(GATE))
    if passed:
        step(ML, _digest(trips, str(as_of)), lambda s: {ML: results.write(ML, ml_dataset(table(CLEANED), as_of), source=s)})
    else:
        steps[ML] = "blocked"
    results.publish({**new, ZONES: write_zones(results, zones), **view_definitions()})
    return WeeklyRun(steps, _summary(spark, loaded, raw.count(), table(CLEANED).count(), passed, table(ML).count() if passed else None))


def compare_runs(spark: SparkSession, store: TripStore, *runs: WeeklyRun) -> DataFrame:
    """For each step, what two runs made of it, and the rows of what it maintains: failing rows for the gate, null if blocked."""
    second, third = runs
    snapshot = store.results.open()
    rows = []
    for name in second.steps:
        if name == "load":
            count = spark.table(store.raw).count()
        elif third.steps[name] == "blocked":
            count = None
        elif name == GATE:
            count = snapshot.table(GATE).agg(F.sum("failing_rows")).first()[0]
        else:
            count = snapshot.table(name).count()
        rows.append((name, second.steps[name], third.steps[name], count))
    return spark.createDataFrame(rows, "step string, second_run string, third_run string, row_count bigint")


def _draft(name: str) -> str:
    """The name that a written but unpublished result is noted under."""
    return f"draft {name}"


def _parts(step: str) -> list[str]:
    return [MART_STATE, MART] if step == MART else [step]


def _summary(spark: SparkSession, loaded: int, raw: int, cleaned: int, passed: bool, ml: int | None) -> DataFrame:
    row = spark.createDataFrame(
        [(loaded, raw, cleaned, raw - cleaned, passed, ml)],
        "files_loaded bigint, raw_count bigint, transformed_count bigint, filtered_out bigint, gate_passed boolean, ml_count bigint",
    )
    return row.select(
        "files_loaded", "raw_count", "transformed_count", "filtered_out", M.pct_half_even_expr("filtered_out", "raw_count").alias("filter_pct"),
        "gate_passed", "ml_count", F.when(F.col("gate_passed"), M.pct_half_even_expr("ml_count", "transformed_count")).alias("kept_pct"),
    )
