"""Named queries over a folder of landed tables.

Each function takes ``(spark, folder)``: ``folder`` holds ``trade_ticks``,
``prev_closes`` and ``drop_files`` as Parquet.  Every query reads whole tables
and returns a DataFrame without collecting it; parameters default to the
values a routine run uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators import audit, frames, frequency, heatmap, prefs, reports, stale, views
from tickgrid.operators.ticks import tick_files, with_counted_flag
from tickgrid.sources import tables


class TickTables:
    """The landed tables of one folder and the small per-file maps derived from them."""

    def __init__(self, spark: SparkSession, folder: str, config: HeatmapConfig = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.config = config.validate()
        self.ticks = tables.trade_ticks(spark, folder)
        self.raw_prev_closes = tables.prev_closes(spark, folder)

    @property
    def prefs(self) -> DataFrame:
        return prefs.clean_prev_closes(self.raw_prev_closes)

    @property
    def files(self) -> DataFrame:
        return with_counted_flag(tick_files(self.ticks))

    @property
    def fmap(self) -> DataFrame:
        return heatmap.file_map(self.ticks, self.prefs, self.config)

    def cells(self) -> DataFrame:
        return heatmap.heatmap_cells(self.ticks, self.prefs, self.config)

    def counters(self) -> DataFrame:
        return heatmap.file_counters(self.ticks)

    def metadata(self) -> DataFrame:
        return heatmap.heatmap_metadata(self.fmap, self.counters(), self.config)

    def built(self) -> DataFrame:
        """Keys, close, limit and board of every built stock-day, without counting ticks."""
        return heatmap.built_files(self.fmap)

    def status(self) -> DataFrame:
        return heatmap.file_status(self.fmap, self.counters())

    def quality(self) -> DataFrame:
        return heatmap.tick_quality_counts(self.ticks, self.files)

    def counted_lines(self) -> DataFrame:
        return reports.counted_lines(heatmap.counted_tick_bins(self.ticks, self.fmap, self.config))

    def frames(self, packed: bool = False) -> DataFrame:
        return frames.heatmap_frames(self.cells(), self.built(), self.config, packed)

    def per_minute(self) -> DataFrame:
        return frequency.trades_per_minute(self.ticks)

    def profile(self) -> DataFrame:
        return frequency.trade_frequency_profile(self.per_minute(), self.files)


# Heatmaps, counters and status ----------------------------------------------


def heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Counted buys and sells per stock-day, slot, volume bin and tanh price bin, with pixels."""
    return TickTables(spark, folder).cells()


def heatmap_cells_linear(spark: SparkSession, folder: str) -> DataFrame:
    """The same cell counts with prices binned evenly over the daily limit range."""
    return TickTables(spark, folder, DEFAULT.with_(binning_mode="linear")).cells()


def heatmap_cells_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Cell counts where stock-days without a close fall back to their first positive price."""
    return TickTables(spark, folder, DEFAULT.with_(allow_fallback_pref=True)).cells()


def tick_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day totals, out of session, bad values, unknown side and counted ticks."""
    return TickTables(spark, folder).quality()


def heatmap_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per built heatmap."""
    return TickTables(spark, folder).metadata()


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome row per tick file of a heatmap run."""
    return TickTables(spark, folder).status()


def find_stale_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-days whose heatmap, built right after the close, late ticks, files or closes have outdated."""
    t = TickTables(spark, folder)
    return stale.find_stale_heatmaps(t.ticks, t.raw_prev_closes, t.config)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row of a heatmap run."""
    return heatmap.run_summary(TickTables(spark, folder).status())


def resolved_prefs(spark: SparkSession, folder: str) -> DataFrame:
    """The pref every traded stock-day is built with, without and with the first-price fallback."""
    t = TickTables(spark, folder)
    files = t.files
    first = prefs.first_positive_prices(t.ticks)
    out = None
    for allow in (False, True):
        r = prefs.resolve_prefs(files.where("counted"), t.prefs, first, allow)
        r = r.selectExpr("stock_id", "trade_date", f"{str(allow).lower()} AS allow_fallback", "pref", "used_fallback")
        out = r if out is None else out.unionByName(r)
    return out


def load_prev_closes(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned previous-close table: one value per stock and day, last record wins."""
    return TickTables(spark, folder).prefs


def pref_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-close keys sent more than once, with the first and the winning value."""
    return prefs.pref_corrections(tables.prev_closes(spark, folder))


def path_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stock and trading day of every tick file from its path."""
    return reports.path_keys(TickTables(spark, folder).files)


def stock_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Board and daily price limit of every traded stock."""
    return reports.stock_boards(TickTables(spark, folder).files)


def session_time_map(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds, slot, minute and label of every distinct trade time text."""
    return reports.session_time_map(tables.trade_ticks(spark, folder))


def duplicate_stock_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-days delivered in more than one file and the file that counts."""
    t = TickTables(spark, folder)
    return reports.duplicate_stock_days(t.ticks, t.files)


def unknown_side_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw side values that make otherwise valid in-session ticks unknown."""
    t = TickTables(spark, folder)
    return reports.unknown_side_values(t.ticks, t.files)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality report of the landed ticks."""
    t = TickTables(spark, folder)
    return reports.data_quality_report(t.ticks, t.files)


def status_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day: files built, skipped for a missing close or failed."""
    return reports.status_by_date(TickTables(spark, folder).status())


def board_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per board and trading day: built stock-days, counted trades and data problems."""
    t = TickTables(spark, folder)
    return reports.board_daily_activity(t.built(), t.quality())


def volume_bin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counted trades per board and volume bin over all built stock-days, to judge the volume bin edges."""
    t = TickTables(spark, folder)
    return reports.volume_bin_profile(t.cells(), t.built())


def price_bin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counted trades per board and price bin under the tanh and the linear scale, to compare how each fills the grid."""
    t = TickTables(spark, folder)
    linear = TickTables(spark, folder, DEFAULT.with_(binning_mode="linear"))
    return reports.price_bin_profile({"tanh": t.cells(), "linear": linear.cells()}, t.built(), t.config)


def pixel_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pixel value occurs per channel, to choose the scale and spot saturated cells."""
    t = TickTables(spark, folder)
    return reports.pixel_value_histogram(t.cells(), t.config)


def pref_coverage_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day: the share of traded stocks with a previous close, and the boards that miss most."""
    t = TickTables(spark, folder)
    return reports.pref_coverage_by_date(t.files, t.prefs)


def limit_edge_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Counted trades beyond the daily price limit or at the volume cap, per stock-day."""
    t = TickTables(spark, folder)
    return reports.limit_edge_ticks(t.counted_lines(), t.config)


def daily_buy_sell_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day buy and sell counts and volumes with imbalance ratios."""
    t = TickTables(spark, folder)
    return reports.daily_buy_sell_imbalance(t.counted_lines(), t.built())


def slot_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counted buys and sells per session slot across all stocks and days."""
    t = TickTables(spark, folder)
    return reports.slot_activity_profile(spark, t.counted_lines(), t.config)


def busiest_cells_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest heatmap cells of every stock-day."""
    return reports.busiest_cells_top_k(TickTables(spark, folder).cells(), k)


def active_slots_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per built stock-day: active and empty slots, first and last active slot."""
    t = TickTables(spark, folder)
    return reports.active_slots_per_day(t.cells(), t.built(), t.config)


def stock_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One screening row per built stock-day."""
    t = TickTables(spark, folder)
    meta, cells = t.metadata(), t.cells()
    imbalance = reports.daily_buy_sell_imbalance(t.counted_lines(), meta)
    active = reports.active_slots_per_day(cells, meta, t.config)
    return reports.stock_day_summary(meta, t.quality(), imbalance, active, cells)


# Out-of-session audit ----------------------------------------------------------


def out_of_session_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade whose time parses but falls outside the session."""
    return audit.out_of_session_ticks(tables.trade_ticks(spark, folder))


def out_of_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus totals: ticks, out of session, unreadable time."""
    return audit.out_of_session_totals(tables.trade_ticks(spark, folder))


def out_of_session_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-session trades per minute of the day, all 1,440 minutes."""
    return audit.out_of_session_minutes(spark, tables.trade_ticks(spark, folder))


def out_of_session_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-session trades per named gap with shares."""
    return audit.out_of_session_buckets(spark, tables.trade_ticks(spark, folder))


def out_of_session_top_minutes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The busiest minutes for out-of-session trades."""
    return audit.out_of_session_top_minutes(out_of_session_minutes(spark, folder), k)


def out_of_session_first_files(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """Out-of-session totals over the first N files in byte order."""
    return audit.out_of_session_first_files(tables.trade_ticks(spark, folder), max_files)


def out_of_session_by_stock_day(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-session trades per stock-day and named gap."""
    t = TickTables(spark, folder)
    return audit.out_of_session_by_stock_day(t.ticks, t.files)


def invalid_time_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time texts that cannot be read as a clock time."""
    return audit.invalid_time_texts(tables.trade_ticks(spark, folder))


# Trade frequency ------------------------------------------------------------------


def trades_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Trades per file and minute of day."""
    return frequency.trades_per_minute(tables.trade_ticks(spark, folder))


def trade_frequency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file statistics of trades per active minute, exact percentiles."""
    return TickTables(spark, folder).profile()


def trade_frequency_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file trade-frequency profile with approximate percentiles."""
    t = TickTables(spark, folder)
    return frequency.trade_frequency_profile_approx(t.per_minute(), t.files)


def trade_frequency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus-wide summary of the per-file profiles."""
    t = TickTables(spark, folder)
    return frequency.trade_frequency_summary(t.profile(), t.files)


def trade_frequency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of per-file statistics across files, exact."""
    return frequency.trade_frequency_quantiles(TickTables(spark, folder).profile())


def trade_frequency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of per-file statistics across files, approximate."""
    return frequency.trade_frequency_quantiles_approx(TickTables(spark, folder).profile())


def trade_frequency_by_board(spark: SparkSession, folder: str) -> DataFrame:
    """Trading intensity per board from the per-file profiles."""
    return frequency.trade_frequency_by_board(TickTables(spark, folder).profile())


# Views of stored heatmaps ------------------------------------------------------------


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stored cells and metadata of the folder's heatmaps, which are built on first use and when the tables change."""
    from tickgrid.plans import jobs
    from tickgrid.plans.store import file_digest
    from tickgrid.session import job_dir

    t = TickTables(spark, folder)
    inputs = file_digest(spark, *(tables.table_path(folder, name) for name in (tables.TRADE_TICKS, tables.PREV_CLOSES)))
    store = jobs.stored_heatmaps(spark, t.ticks, t.raw_prev_closes, job_dir(spark, "heatmaps", inputs))
    cells, metadata = store.read("cells"), store.read("metadata")
    return t.cells() if cells is None else cells.select(*jobs.CELL_COLUMNS), t.metadata() if metadata is None else metadata


def heatmap_slot_slice(spark: SparkSession, folder: str, slot: int = 1, channels=None) -> DataFrame:
    """One session slot of every heatmap."""
    return views.heatmap_slot_slice(_stored(spark, folder)[0], slot, channels)


def heatmap_slot_range(spark: SparkSession, folder: str, max_slots: int = 31, channels=None) -> DataFrame:
    """The first slots of every heatmap."""
    return views.heatmap_slot_range(_stored(spark, folder)[0], max_slots, channels)


def buy_sell_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Buy minus sell image per stock-day and slot."""
    return views.buy_sell_difference(_stored(spark, folder)[0])


def buy_sell_difference_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Buy minus sell image averaged over the whole day."""
    return views.buy_sell_difference_mean(_stored(spark, folder)[0])


def total_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Buy plus sell image per stock-day and slot."""
    return views.total_activity(_stored(spark, folder)[0])


def total_activity_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Buy plus sell image averaged over the whole day."""
    return views.total_activity_mean(_stored(spark, folder)[0])


def difference_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Largest absolute buy-minus-sell value per slot image and of the day-mean image."""
    return views.difference_extent(*_stored(spark, folder))


def frame_timeline(spark: SparkSession, folder: str, channel: int = 0) -> DataFrame:
    """One channel's images in slot order, empty minutes included."""
    return views.frame_timeline(*_stored(spark, folder), channel)


def heatmap_read(spark: SparkSession, folder: str, first: str = "2024-03-01", last: str = "2024-03-31") -> DataFrame:
    """Heatmap cells of a date range with pref, limit and board of their stock-day."""
    return views.heatmap_read(*_stored(spark, folder), first, last)


# Dense frames ------------------------------------------------------------------------------


def heatmap_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Dense zero-filled frames of every built stock-day."""
    return TickTables(spark, folder).frames()


def frame_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One checked frame sequence per stock-day."""
    t = TickTables(spark, folder)
    return frames.frame_sequences(t.frames(packed=True), t.config)


def frame_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame standardised over both channels."""
    return frames.frame_standardize(TickTables(spark, folder).frames(packed=True))


def next_frame_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame paired with the next minute's frame of the same stock-day."""
    return frames.next_frame_pairs(TickTables(spark, folder).frames(packed=True))


def next_frame_loss_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Next-frame loss of predicting each frame unchanged."""
    t = TickTables(spark, folder)
    return frames.next_frame_loss_persistence(t.cells(), t.built(), t.config)


def next_frame_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Next-frame loss of the given forecasts per stock-day, beside that of an unchanged frame."""
    t = TickTables(spark, folder)
    return frames.next_frame_loss(t.cells(), t.built(), tables.frame_forecasts(spark, folder), t.config)


def slot_embedding_add(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame as an embedding, with the mean frame of its session slot added, normalised."""
    # Stored, since the slot means are needed before the first frame is normalised.
    packed = TickTables(spark, folder).frames(packed=True).checkpoint()
    return frames.slot_embedding_add(packed, frames.slot_means(packed))


def next_frame_loss_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Next-frame loss per session slot of the given forecasts, beside that of an unchanged frame."""
    t = TickTables(spark, folder)
    return frames.next_frame_loss_by_slot(t.cells(), t.built(), tables.frame_forecasts(spark, folder), t.config)


def forecast_next_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every next minute's frame on the later trading days, with weights learned from the earlier ones."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    return jobs.forecast_frames(spark, t.cells().checkpoint(), t.built().checkpoint(), _job_root(spark, "forecast_frames"), t.config)


# Raw file drops ----------------------------------------------------------------------------


# Stored-table jobs --------------------------------------------------------------------------


def _job_root(spark: SparkSession, name: str) -> str:
    from tickgrid.plans.store import new_version
    from tickgrid.session import job_dir

    return job_dir(spark, name, new_version())


def build_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole heatmap job into a fresh store; returns the per-file status rows."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    status = jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, _job_root(spark, "build_heatmaps"))
    return status.select(*heatmap.STATUS_COLUMNS)


def repair_prev_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Check the close feed against the trades, fill its gaps from the trading day before and store the result."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    return jobs.repair_closes(spark, t.ticks, t.raw_prev_closes, _job_root(spark, "repair_closes")).select(
        "stock_id", "trade_date", "recorded", "traded_close", "own_close", "pref", "source")


def build_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Price, volume and turnover of every session minute of every built stock-day, stored by date."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    return jobs.store_minute_bars(spark, t.ticks, t.prefs, _job_root(spark, "minute_bars")).select(
        "stock_id", "trade_date", "slot", "open", "high", "low", "close", "volume", "turnover", "trades")


def build_heatmaps_from_drop(spark: SparkSession, folder: str, close_file: str | None = "*/pref_archive.parquet") -> DataFrame:
    """Whole heatmap job straight from a raw file drop; returns the stored cells."""
    from tickgrid.plans import jobs
    from tickgrid.plans.store import TableStore

    root = _job_root(spark, "build_from_drop")
    jobs.build_from_drop(spark, tables.drop_files(spark, folder), root, close_file)
    return TableStore(spark, root).read("cells").select(*jobs.CELL_COLUMNS)


def rerun_heatmaps_for_dates(
    spark: SparkSession, folder: str, first: str = "2024-03-01", last: str = "2024-03-08"
) -> DataFrame:
    """Build everything, then rebuild the chosen dates from the current tables; returns their cells."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    root = _job_root(spark, "rerun_heatmaps")
    jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, root)
    return jobs.rerun_dates(spark, t.ticks, t.raw_prev_closes, root, first, last).select(*jobs.CELL_COLUMNS)


def resume_build_after_stop(spark: SparkSession, folder: str, batch_files: int = 500) -> DataFrame:
    """Build in committed file batches, stopping after the first and resuming; returns status with batch."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    root = _job_root(spark, "resume_build")
    jobs.resume_build(spark, t.ticks, t.raw_prev_closes, root, batch_files, max_batches=1)
    return jobs.resume_build(spark, t.ticks, t.raw_prev_closes, root, batch_files)


def daily_incremental_build(spark: SparkSession, folder: str) -> DataFrame:
    """One build pass per trade date in date order; per-date files, ok files, cells and counted ticks."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    return jobs.daily_incremental(spark, t.ticks, t.raw_prev_closes, _job_root(spark, "daily_build"))


def export_heatmap_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Build heatmaps, then write their checked dense frames; returns the stored frames."""
    from tickgrid.plans import jobs

    t = TickTables(spark, folder)
    root = _job_root(spark, "export_frames")
    jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, root)
    return jobs.export_frames(spark, root).select("stock_id", "trade_date", "slot", "pixels")


def out_of_session_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a whole corpus for out-of-session trades, writing the reports; returns the totals row."""
    from tickgrid.plans import jobs

    return jobs.write_audit_reports(spark, tables.trade_ticks(spark, folder), _job_root(spark, "audit"))


def trade_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile trades per minute of every file and across the corpus, writing the reports."""
    from tickgrid.plans import jobs

    return jobs.write_frequency_reports(spark, tables.trade_ticks(spark, folder), _job_root(spark, "frequency"))


# Landing streams ---------------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, name: str, results: tuple[str, ...], with_prefs: bool):
    from tickgrid.streaming.landing import TickStream, replayed

    root = _job_root(spark, name)
    p = prefs.clean_prev_closes(tables.prev_closes(spark, folder)) if with_prefs else None
    stream = TickStream(spark, root, p, results=results)
    stream.run(replayed(spark, tables.trade_ticks(spark, folder), f"{root}/landing"), f"{root}/_checkpoint")
    return stream


def stream_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Heatmap cells kept current over the landing stream of tick rows."""
    return _stream(spark, folder, "stream_cells", ("cells",), True).cells()


def stream_tick_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock-day tick counters kept current over the landing stream."""
    return _stream(spark, folder, "stream_quality", ("quality",), False).quality()


def stream_out_of_session_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-session trades per minute of day, kept current over the landing stream."""
    return _stream(spark, folder, "stream_oos", ("oos_minutes",), False).oos_minutes()


def stream_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and late counted ticks per stock-day, slot and channel over the landing stream."""
    return _stream(spark, folder, "stream_slots", ("slot_counts",), True).slot_counts()
