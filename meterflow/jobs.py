"""Runnable jobs over a folder of trip tables.

Each job takes a ``SparkSession`` and ``root``, a folder (or bucket prefix)
holding the tables as ``<root>/<name>.parquet``: ``raw_trips``,
``taxi_zones``, ``landing_objects`` (the landing-area listing) and
``landing_trips`` / ``legacy_trips`` (rows of the landing files, one table
per file layout). Jobs return a DataFrame; those that maintain tables, views
or models store them with the results of ``root`` under the session's
``spark.checkpoint.dir``, where later sessions open them (``stored_results``).

The as-of date of a run, which sets the expected months and the model's
window, defaults to the current date; pass ``as_of`` to pin another.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.rules import ml_window
from meterflow.operators import audits, clean, drift, enrich, explain, forecast, model, quotes, ranges, reports
from meterflow.plans import refresh
from meterflow.schema import LABEL, PREDICTION
from meterflow.sources import conform, landing
from meterflow.sources.landing_area import TableLanding
from meterflow.sources.results import MODEL, VIEW, Layer, Results, Snapshot, Stored
from meterflow.sources.tables import checkpoint_root


TRIP_TOTAL_MODEL = "trip_total_model"
QUOTE_FACTORS = "quote_factors"

log = logging.getLogger("meterflow")


class TripTables:
    """Readers for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def raw_trips(self) -> DataFrame:
        return self.read("raw_trips")

    @property
    def taxi_zones(self) -> DataFrame:
        return self.read("taxi_zones")

    @property
    def landing_objects(self) -> DataFrame:
        return self.read("landing_objects")

    @property
    def layouts(self) -> list[DataFrame]:
        return [self.read("landing_trips"), self.read("legacy_trips")]

    def landing(self) -> TableLanding:
        return TableLanding(self.landing_objects, self.layouts)


def _as_of(as_of: dt.date | str | None) -> dt.date | str:
    return as_of if as_of is not None else dt.date.today()


# ----------------------------------------------------------- cleaning

def _key(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def results_of(spark: SparkSession, root: str) -> Results:
    """The stored results of the data under ``root``; other data has results of its own."""
    return Results(spark, f"{checkpoint_root(spark)}/meterflow_results/{_key(root)}")


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored cleaned trips (grouped by source_file) from the raw
    rows and log the raw, kept and removed counts."""
    t, results = TripTables(spark, root), results_of(spark, root)
    stored = results.publish({refresh.CLEANED: refresh.write_cleaned(results, t.raw_trips)}).table(refresh.CLEANED)
    a = audits.clean_audit(t.raw_trips, stored.count()).first()
    log.info("cleaned %s: raw=%d kept=%d removed=%d (%.2f%%)", root, a.raw_count, a.transformed_count,
             a.filtered_out, a.filter_pct)
    return stored


def stg_trips(spark: SparkSession, root: str) -> DataFrame:
    """The staging model, published as a view."""
    return _view(spark, root, "stg_trips")


def _ml_rows(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    return clean.ml_dataset(clean.clean_trips(t.raw_trips), _as_of(as_of))


def ml_dataset(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Replace the stored ML table with recent card and cash trips of the
    cleaned rows and log the cleaned and kept counts."""
    t, results, when = TripTables(spark, root), results_of(spark, root), _as_of(as_of)
    stored = results.publish({refresh.ML: results.write(refresh.ML, _ml_rows(spark, root, when))}).table(refresh.ML)
    a = audits.ml_audit(clean.clean_trips(t.raw_trips), ml_window(when)).first()
    log.info("ML table of %s: cleaned=%d kept=%d (%.2f%%)", root, a.source_count, a.ml_count, a.kept_pct)
    return stored


def ml_features(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return clean.ml_features(_ml_rows(spark, root, as_of))


def with_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return enrich.with_pickup_borough(clean.clean_trips(t.raw_trips), t.taxi_zones)


def with_route_boroughs(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return enrich.with_route_boroughs(clean.stg_trips(t.raw_trips), t.taxi_zones)


# ------------------------------------------------------------ reports

def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish a view of ``root`` for later sessions and return it over the raw rows as they are now.

    Opened later, it follows the stored cleaned trips, or the raw rows if none are stored.
    """
    t, results = TripTables(spark, root), results_of(spark, root)
    if name not in results.open().results:
        results.publish({name: Stored(VIEW)})
    return refresh.VIEWS[name](clean.clean_trips(t.raw_trips), t.taxi_zones)


def demand_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Trips, average total and revenue per day, published as a view."""
    return _view(spark, root, "demand_over_time")


def trips_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average total per day and pickup borough, published as a view."""
    return _view(spark, root, "trips_by_borough")


def trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips, average total and distance per hour of day, published as a view."""
    return _view(spark, root, "trips_by_hour")


def revenue_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day by its components, published as a view."""
    return _view(spark, root, "revenue_over_time")


def payment_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Trips, tips, revenue and share of trips per payment type, published as a view."""
    return _view(spark, root, "payment_type_breakdown")


def avg_fare_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Average charges and revenue per pickup borough, published as a view."""
    return _view(spark, root, "avg_fare_by_borough")


def mart_trips_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored hourly summary mart."""
    t, results = TripTables(spark, root), results_of(spark, root)
    mart = reports.mart_trips_summary(clean.stg_trips(t.raw_trips), t.taxi_zones)
    return results.publish({refresh.MART: results.write(refresh.MART, mart)}).table(refresh.MART)


def route_demand(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return reports.route_demand(clean.stg_trips(t.raw_trips), t.taxi_zones)


def hourly_demand_by_borough(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return reports.hourly_demand_by_borough(clean.clean_trips(t.raw_trips), t.taxi_zones)


def forecast_hourly_demand(spark: SparkSession, root: str, start: dt.datetime, days: int = 28) -> DataFrame:
    """Forecast trips per pickup borough and hour for the ``days`` from ``start``, beside those recorded."""
    t = TripTables(spark, root)
    return forecast.forecast_hourly_demand(enrich.with_pickup_borough(clean.clean_trips(t.raw_trips), t.taxi_zones), start, days)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most trips under way at once and when that was first so, to size the fleet."""
    return reports.peak_trips_under_way(clean.clean_trips(TripTables(spark, root).raw_trips))


def tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return reports.tip_rate_by_borough(clean.clean_trips(t.raw_trips), t.taxi_zones)


def publish_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish all six dashboard views; returns one row per view with its row count."""
    t, results = TripTables(spark, root), results_of(spark, root)
    results.publish({name: Stored(VIEW) for name in reports.DASHBOARD_VIEWS})
    cleaned = clean.clean_trips(t.raw_trips)
    out = None
    for name, report in reports.DASHBOARD_VIEWS.items():
        one = report(cleaned, t.taxi_zones).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def store_results(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> Snapshot:
    """Store the cleaned trips, mart, ML table, views and a newly trained model of ``root``, all published at once."""
    t, results, when = TripTables(spark, root), results_of(spark, root), _as_of(as_of)
    new = refresh.write_dashboard(results, t.raw_trips, t.taxi_zones)
    new[refresh.ML] = results.write(refresh.ML, clean.ml_dataset(Snapshot(spark, 0, new).table(refresh.CLEANED), when))
    directory = model_dir_for(spark, root)
    model.train_model(spark, clean.ml_features(Snapshot(spark, 0, new).table(refresh.ML)), directory)
    return results.publish({**new, TRIP_TOTAL_MODEL: Stored(MODEL, [Layer(directory)])})


def stored_results(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open the stored tables and views of ``root`` by name, as one publication left them.

    Nothing is rebuilt. Each is also a temporary view of this session, for SQL.
    """
    t, snapshot = TripTables(spark, root), results_of(spark, root).open()
    found = {name: snapshot.table(name) for name in (refresh.CLEANED, refresh.MART, refresh.ML) if name in snapshot.results}
    cleaned = found.get(refresh.CLEANED, clean.clean_trips(t.raw_trips))
    zones = snapshot.table(refresh.ZONES) if refresh.ZONES in snapshot.results else t.taxi_zones
    found |= {name: view(cleaned, zones) for name, view in refresh.VIEWS.items() if name in snapshot.results}
    for name, frame in found.items():
        frame.createOrReplaceTempView(name)
    return found


def reopen_stored_results(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each stored result of ``root`` gives; for the model, the ML rows it gives a prediction for."""
    found = stored_results(spark, root)
    counts = [(name, frame.count()) for name, frame in found.items()]
    stored = results_of(spark, root).open().results.get(TRIP_TOTAL_MODEL)
    if stored and refresh.ML in found:
        fitted = model.load_model(spark, stored.layers[0].path)
        counts.append((TRIP_TOTAL_MODEL, model.predict(fitted, found[refresh.ML]).where(f"{PREDICTION} is not null").count()))
    return spark.createDataFrame(counts, "object_name string, row_count bigint")


# ------------------------------------------------------------- audits

def clean_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.clean_audit(TripTables(spark, root).raw_trips)


def ml_audit(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    return audits.ml_audit(clean.clean_trips(t.raw_trips), ml_window(_as_of(as_of)))


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    return audits.table_row_count(TripTables(spark, root).raw_trips)


def per_file_clean_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.per_file_clean_audit(TripTables(spark, root).raw_trips)


def filter_rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return audits.filter_rule_breakdown(TripTables(spark, root).raw_trips)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return audits.quality_gate(clean.clean_trips(t.raw_trips), t.taxi_zones)


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_rows_by_file(TripTables(spark, root).raw_trips)


def trip_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    return audits.trip_duration_outliers(clean.clean_trips(TripTables(spark, root).raw_trips))


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_trip_rows(TripTables(spark, root).raw_trips)


def unmatched_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return audits.unmatched_zone_trips(t.raw_trips, t.taxi_zones)


# ------------------------------------------------------------ landing

def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_files(TripTables(spark, root).landing_objects)


def load_taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored zone lookup by one with a row for each zone id; rows not kept go to ``rejected_zones``."""
    results = results_of(spark, root)
    kept, rejected = enrich.unique_zones(TripTables(spark, root).taxi_zones)
    new = {"unique_zones": results.write("unique_zones", kept), "rejected_zones": results.write("rejected_zones", rejected)}
    return results.publish(new).table("unique_zones")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.loaded_files(TripTables(spark, root).raw_trips)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return landing.pending_files(landing.landing_files(t.landing_objects), landing.loaded_files(t.raw_trips))


def missing_months(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    return landing.missing_months(t.raw_trips, _as_of(as_of))


def missing_landing_months(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    return landing.missing_landing_months(t.landing_objects, _as_of(as_of))


def load_status_by_month(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    return landing.load_status_by_month(t.raw_trips, t.landing_objects, _as_of(as_of))


def conform_trips(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_all(TripTables(spark, root).layouts)


def landing_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return conform.landing_schema_report(TripTables(spark, root).layouts)


def reupload_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return audits.reupload_conflicts(t.raw_trips, conform.conform_all(t.layouts))


# -------------------------------------------------------------- model

def model_dir_for(spark: SparkSession, root: str) -> str:
    """Default model folder for the data under ``root``."""
    return f"{checkpoint_root(spark)}/meterflow_models/trip_total_{_key(root)}"


def stored_model(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> tuple[PipelineModel, str]:
    """The stored model for ``root``, trained and saved first if there is none."""
    directory = model_dir_for(spark, root)
    path = model.latest_model_path(spark, directory)
    if path is None:
        model.train_model(spark, ml_features(spark, root, as_of), directory)
        path = model.latest_model_path(spark, directory)
    return PipelineModel.load(path), path


def train_trip_total_model(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Train on the training split, save as the stored model, and score every ML row."""
    features = ml_features(spark, root, as_of)
    fitted = model.train_model(spark, features, model_dir_for(spark, root))
    return model.predict(fitted, features)


def evaluate_trip_total_model(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    fitted, _ = stored_model(spark, root, as_of)
    return model.evaluate(fitted, ml_features(spark, root, as_of))


def explain_trip_total_model(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    fitted, path = stored_model(spark, root, as_of)
    return explain.global_explain(spark, fitted, path, ml_features(spark, root, as_of))


def predict_trip_totals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    fitted, _ = stored_model(spark, root, as_of)
    return model.predict(fitted, _ml_rows(spark, root, as_of))


def predict_trip_total_ranges(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Predicted totals with ranges that hold the actual total nine times in ten.

    How far the stored model misses is measured once and kept beside it.
    """
    fitted, path = stored_model(spark, root, as_of)
    trips = _ml_rows(spark, root, as_of)
    try:
        misses = ranges.load_misses(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ranges.save_misses(ranges.measure_misses(fitted, trips), path)
        misses = ranges.load_misses(spark, path)
    return ranges.predict_ranges(fitted, misses, trips)


def fit_quotes(spark: SparkSession, root: str, before: dt.datetime, as_of: dt.date | str | None = None) -> DataFrame:
    """Learn quotes from the ML rows picked up before ``before`` and store them with the results of ``root``.

    The trip-total model stays as it is.
    """
    results = results_of(spark, root)
    past = _ml_rows(spark, root, as_of).where(F.col("tpep_pickup_datetime") < F.lit(before).cast("timestamp_ntz"))
    fitted, stored = spark.createDataFrame([], quotes.FACTOR_SCHEMA), None
    for name in quotes.FACTORS:
        layer = results.write(QUOTE_FACTORS, quotes.fit_factor(past, fitted, name))
        stored = layer if stored is None else stored.with_layer(layer)
        fitted = Snapshot(spark, 0, {QUOTE_FACTORS: stored}).table(QUOTE_FACTORS)
    return results.publish({QUOTE_FACTORS: stored}).table(QUOTE_FACTORS)


def quote_trip_totals(spark: SparkSession, root: str, start: dt.datetime, as_of: dt.date | str | None = None) -> DataFrame:
    """Quote the ML rows picked up from ``start`` on as if they had yet to begin, beside the totals later charged.

    Quotes are learned from earlier trips and stored.
    """
    factors = fit_quotes(spark, root, start, as_of)
    later = _ml_rows(spark, root, as_of).where(F.col("tpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
    return quotes.quote(factors, later.select(*quotes.KNOWN, LABEL))


def prediction_errors(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    fitted, _ = stored_model(spark, root, as_of)
    return model.prediction_errors(fitted, _ml_rows(spark, root, as_of), 100)


def model_error_by_borough(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = TripTables(spark, root)
    scored = predict_trip_totals(spark, root, as_of)
    return model.model_error_by_borough(enrich.with_pickup_borough(scored, t.taxi_zones))


def model_error_by_hour(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Mean absolute error of the stored model per pickup hour over the ML rows."""
    return model.model_error_by_hour(predict_trip_totals(spark, root, as_of))


def simulate_fare_change(spark: SparkSession, root: str, as_of: dt.date | str | None = None, change_pct: float = 10.0) -> DataFrame:
    """Predicted revenue per pickup borough at today's metered fares and at changed ones."""
    fitted, _ = stored_model(spark, root, as_of)
    return model.simulate_fare_change(fitted, _ml_rows(spark, root, as_of), TripTables(spark, root).taxi_zones, change_pct)


def _raw_and_pending(t: TripTables) -> DataFrame:
    """The raw rows, and the conformed rows of landing files that are not loaded yet."""
    landed = conform.conform_all(t.layouts)
    return t.raw_trips.unionByName(landed.join(landing.loaded_files(t.raw_trips), "source_file", "left_anti").select(*t.raw_trips.columns))


def monthly_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose values have shifted since the month before, in loaded and pending files."""
    return drift.monthly_drift(_raw_and_pending(TripTables(spark, root)))


def unexplained_revenue_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded or pending monthly file, revenue that its listed components don't explain."""
    return audits.unexplained_revenue_by_file(clean.clean_trips(_raw_and_pending(TripTables(spark, root))))


def landing_bytes_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Landing size against loaded rows per loaded monthly file."""
    t = TripTables(spark, root)
    return landing.landing_bytes_per_row(t.raw_trips, t.landing_objects)


def score_landing_trips(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Score the clean rows of pending landing files before they are loaded."""
    t = TripTables(spark, root)
    fitted, _ = stored_model(spark, root, as_of)
    pending = landing.pending_files(landing.landing_files(t.landing_objects), landing.loaded_files(t.raw_trips))
    rows = conform.conform_all(t.layouts).join(pending, "source_file", "left_semi")
    return model.predict(fitted, clean.clean_trips(rows))
