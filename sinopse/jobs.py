"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame. Jobs that also write tables put them in a fresh folder under the
session's shared checkpoint folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.plans import (
    correlations,
    dashboard,
    database_loads,
    exports_out,
    forecasts,
    gdp,
    history,
    indicator_table,
    kpi,
    loading,
    loadlog_reports,
    merging,
    municipal,
    peers,
    places,
    population,
    quality,
    reconcile,
    series,
    states,
    timelines,
)
from sinopse.session import work_dir
from sinopse.sources import current_table, exports, loadlog, plain_csv, sheets
from sinopse.streaming import current as current_stream
from sinopse.streaming import loadlog as log_stream
from sinopse.streaming import wide as wide_stream
from sinopse.sources.tables_io import read_replaced, read_tidy_tables, replace_table
from sinopse.tables import Tables, table_path


def _load_date(as_of: dt.date | None) -> Column | None:
    return None if as_of is None else F.lit(as_of)


def kpi_national(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kpi.kpi_national(t.observations, t.series_catalog)


def kpi_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kpi.kpi_by_gender(t.observations, t.series_catalog)


def kpi_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kpi.kpi_by_race(t.observations, t.series_catalog)


def kpi_by_state_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kpi.kpi_by_state_gender(t.observations, t.series_catalog, t.territories)


def kpi_all_places(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kpi.kpi_all_places(t.observations, t.series_catalog)


def timeline_national(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_national(t.observations, t.series_catalog)


def timeline_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_by_gender(t.observations, t.series_catalog)


def timeline_single_segment(spark: SparkSession, data_dir: str, segmento: str = "homens") -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_single_segment(t.observations, t.series_catalog, segmento)


def timeline_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_by_race(t.observations, t.series_catalog)


def timeline_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_by_region(t.observations, t.series_catalog, t.territories)


def timeline_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.timeline_by_place(t.observations, t.series_catalog)


def state_heat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.state_heat_table(t.observations, t.series_catalog, t.territories)


def state_comparison(
    spark: SparkSession, data_dir: str, x: str = states.DEFAULT_X, tamanho: str = states.DEFAULT_SIZE
) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.state_comparison(t.observations, t.series_catalog, t.territories, x, tamanho)


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.state_scorecard(t.observations, t.series_catalog, t.territories)


def enrich_state_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.enrich_state_indicators(t.observations, t.series_catalog)


def asof_gdp_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.asof_gdp_by_state(t.observations, t.series_catalog)


def absolute_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.absolute_disparity(t.observations, t.series_catalog)


def spend_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return states.spend_share_by_label(t.observations, t.series_catalog)


def double_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.double_ingest_report(Tables(spark, data_dir).observations)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revision_audit(Tables(spark, data_dir).observations)


def observation_counts_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.observation_counts_by_series(t.observations, t.series_catalog)


def rank_series_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.rank_series_by_rows(t.observations, t.series_catalog)


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_place_names(Tables(spark, data_dir).observations)


def name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.name_consistency(t.observations, t.series_catalog)


def series_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_display_labels(Tables(spark, data_dir).series_catalog)


def filter_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.filter_latest_period(t.observations, t.series_catalog)


def latest_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.latest_year_values(t.observations, t.series_catalog)


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.stack_series(t.observations, t.series_catalog)


def pivot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.pivot_segments(t.observations, t.series_catalog)


def attach_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return places.attach_place_hierarchy(t.municipalities, t.territories)


def collate_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.collate_place_names(Tables(spark, data_dir).municipalities)


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.discover_sources(Tables(spark, data_dir).export_lines)


def read_titled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_titled_csv(Tables(spark, data_dir).export_lines)


def header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.header_profile(Tables(spark, data_dir).export_lines)


def validate_wide_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.validate_wide_exports(Tables(spark, data_dir).export_lines)


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unreadable cells to their own table and return it."""
    cells = exports.quarantine_bad_cells(Tables(spark, data_dir).export_lines)
    target = work_dir(spark, "quarantine_bad_cells")
    replace_table(cells, target)
    return read_replaced(spark, target)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.delivery_diff(Tables(spark, data_dir).export_lines)


def ingest_wide_exports(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Load the wide exports into a fresh tidy dataset and return its rows,
    stamped with ``as_of`` (by default the day of the run)."""
    out = work_dir(spark, "ingest_wide_exports")
    loading.ingest_wide_exports(Tables(spark, data_dir).export_lines, f"{out}/tidy", f"{out}/log", _load_date(as_of))
    tidy = read_tidy_tables(spark, f"{out}/tidy")
    return tidy.select("tabela", "sigla", "codigo", "local", "ano", "valor", "data_carga")


def restart_wide_ingest(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, out: str | None = None
) -> DataFrame:
    """Decide from deliveries and earlier logs which tables to reload, reload them
    and return the decision. Tables and log are kept under ``out``: a later run
    with the same folder knows what this one loaded. By default it is a fresh one."""
    t = Tables(spark, data_dir)
    out = out or work_dir(spark, "restart_wide_ingest")
    return loading.restart_wide_ingest(t.export_lines, t.load_history, f"{out}/tidy", f"{out}/log", _load_date(as_of))


def recover_rejected_exports(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Load the exports rejected for unreadable numbers, with marks between thousands."""
    out = work_dir(spark, "recover_rejected_exports")
    lines = Tables(spark, data_dir).export_lines
    return loading.recover_rejected_exports(lines, f"{out}/tidy", f"{out}/unreadable", f"{out}/log", _load_date(as_of))


def merge_exports_into_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into a fresh current table that holds the history."""
    t = Tables(spark, data_dir)
    out = work_dir(spark, "merge_exports_into_series")
    current_table.merge_into_current(t.observations, f"{out}/current")
    return merging.merge_exports_into_series(t.export_lines, t.series_catalog, f"{out}/current", f"{out}/unmatched")


def preview_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dashboard.preview_delivery_impact(t.export_lines, t.observations, t.series_catalog, t.territories)


def extend_gdp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = work_dir(spark, "extend_gdp_series")
    return gdp.extend_gdp_series(
        t.sheet_cells, t.observations, t.series_catalog, t.territories, t.municipalities, f"{out}/series", f"{out}/left_out"
    )


def read_plain_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return plain_csv.read_plain_csv_exports(Tables(spark, data_dir).export_lines)


def ingest_long_population(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_long_population")
    result, message = loading.ingest_long_population(
        Tables(spark, data_dir).population_counts, f"{out}/table", f"{out}/log"
    )
    if result != loadlog.SUCCESS:
        raise RuntimeError(message)
    return read_replaced(spark, f"{out}/table")


def ingest_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "ingest_spreadsheets")
    result, message = loading.ingest_spreadsheets(Tables(spark, data_dir).sheet_cells, f"{out}/table", f"{out}/log")
    if result != loadlog.SUCCESS:
        raise RuntimeError(message)
    return read_replaced(spark, f"{out}/table")


def validate_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.validate_spreadsheets(Tables(spark, data_dir).sheet_cells)


def gdp_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reconcile.gdp_sheet_reconciliation(t.sheet_cells, t.observations, t.series_catalog)


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = work_dir(spark, "run_full_load")
    return loading.run_full_load(t.export_lines, t.population_counts, t.sheet_cells, out, f"{out}/log")


def splice_population(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.splice_population(t.observations, t.series_catalog, t.population_counts)


def project_population(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.project_population(t.observations, t.series_catalog, t.population_counts)


def project_population_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.project_population_linear(t.observations, t.series_catalog, t.population_counts)


def per_capita_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.per_capita_spend(t.observations, t.series_catalog, t.population_counts)


def population_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.population_rollup_check(t.observations, t.series_catalog, t.population_counts, t.municipalities)


def fill_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population.fill_year_gaps(t.observations, t.series_catalog)


def municipal_heat_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return municipal.municipal_heat_by_state(t.observations, t.series_catalog, t.municipalities)


def municipal_comparison_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return municipal.municipal_comparison_by_state(t.observations, t.series_catalog, t.municipalities)


def municipal_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return municipal.municipal_spend_share(t.observations, t.series_catalog, t.municipalities)


def compare_with_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return peers.compare_with_peers(t.observations, t.series_catalog, work_dir(spark, "compare_with_peers"))


def spend_total_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return municipal.spend_total_by_region_year(t.observations, t.series_catalog, t.municipalities, t.territories)


def load_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadlog_reports.load_log_summary(Tables(spark, data_dir).load_history)


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadlog_reports.load_error_summary(Tables(spark, data_dir).load_history)


def load_duration_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadlog_reports.load_duration_by_table(Tables(spark, data_dir).load_history)


def recompute_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadlog_reports.recompute_elapsed(Tables(spark, data_dir).load_history)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole history into a fresh persistent current table and
    return the table as stored."""
    target = work_dir(spark, "upsert_observations")
    current_table.merge_into_current(Tables(spark, data_dir).observations, target)
    return current_table.read_current_table(spark, target)


def stream_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-table stream over the history until all available
    rows are merged, then return the table."""
    out = work_dir(spark, "stream_current_observations")
    stream = current_stream.parquet_stream(spark, table_path(data_dir, "observations"))
    query = current_stream.start_current_stream(stream, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return current_table.read_current_table(spark, f"{out}/table")


def stream_load_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_load_log_summary")
    stream = current_stream.parquet_stream(spark, table_path(data_dir, "load_history"))
    log_stream.start_summary_stream(stream, f"{out}/summary", f"{out}/checkpoint").awaitTermination()
    return read_replaced(spark, f"{out}/summary")


def stream_wide_ingest(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    out = work_dir(spark, "stream_wide_ingest")
    stream = current_stream.parquet_stream(spark, table_path(data_dir, "export_lines"))
    wide_stream.start_wide_stream(stream, f"{out}/data", f"{out}/checkpoint", _load_date(as_of)).awaitTermination()
    return wide_stream.published_rows(spark, f"{out}/data")


def locale_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "locale_csv_round_trip")
    return exports_out.locale_csv_round_trip(Tables(spark, data_dir).observations, f"{out}/export")


def _own_database(out: str) -> str:
    """An in-memory embedded database that lives inside this application's JVM."""
    return f"jdbc:derby:memory:{out.rsplit('/', 1)[-1]};create=true"


def publish_to_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Publish to ``url``; by default a database that only this application sees."""
    out = work_dir(spark, "publish_to_database")
    return exports_out.publish_to_database(
        Tables(spark, data_dir).observations, url or _own_database(out), "valores_atuais", f"{out}/log"
    )


def load_deliveries_to_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Load the exports to ``url``; by default a database that only this application sees."""
    url = url or _own_database(work_dir(spark, "load_deliveries_to_database"))
    return database_loads.load_deliveries_to_database(Tables(spark, data_dir).export_lines, url, "valores_entregues", "log_cargas")


def build_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return indicator_table.build_indicator_table(t.observations, t.series_catalog, t.territories, t.population_counts)


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.value_history(Tables(spark, data_dir).observations)


def illiteracy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return correlations.illiteracy_correlations(t.observations, t.series_catalog, t.population_counts)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's sheets to a fresh folder and return all their figures."""
    t = Tables(spark, data_dir)
    out = work_dir(spark, "refresh_dashboard")
    return dashboard.refresh_dashboard(t.observations, t.series_catalog, t.territories, out)


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_series(Tables(spark, data_dir).observations)


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.backtest_forecasts(Tables(spark, data_dir).observations)
