"""Monthly pipeline that processes landed files through Bronze, Silver and validation into both Gold tables.

A run is idempotent: it syncs its months with the landed files, regardless of their current state. This
covers monthly loads, backfills, restarts after a failure, and reissued months, which are
replaced in every layer. Other months are never modified.

A stage reruns when its inputs or output paths change: a revised zone lookup rebuilds only Gold by
zone, and a new quarantine path reruns cleaning for the month. Otherwise the stage writes nothing.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fareflow.plans.bronze import ingest_months
from fareflow.plans.gold import build_gold_by_zone, build_gold_daily
from fareflow.plans.silver import clean_months
from fareflow.quality.constraints import validate_silver
from fareflow.slices import normalize_months, get_dates_in_months
from fareflow.sources.landing import (
    MonthNotLandedError,
    summarize_deliveries,
    list_landing,
)
from fareflow.sources.layers import Lake, bronze_table, silver_table
from fareflow.sources.run_log import RunLog
from fareflow.sources.table import PartitionedTable
from fareflow.sources.zone_lookup import read_zones

log = logging.getLogger(__name__)

DEFAULT_MONTH = "2024-01"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Stage(StrEnum):
    BRONZE = "bronze"
    SILVER = "silver"
    VALIDATE = "validate"
    GOLD_DAILY = "gold_daily"
    GOLD_BY_ZONE = "gold_by_zone"


# The months processed by each stage. Stages with nothing to process are omitted.
MonthsByStage = dict[Stage, list[str]]


class _StageJob(NamedTuple):
    run: Callable[[list[str]], None]
    # Returns everything the stage's output depends on, apart from the month's trips.
    settings: Callable[[], object]


def run_month(
    spark: SparkSession,
    lake: Lake,
    ingest_month: str = DEFAULT_MONTH,
    *,
    stop_after: Stage | None = None,
    rebuild: bool = False,
) -> MonthsByStage:
    """Bring one month up to date in every layer."""
    return run_months(
        spark, lake, [ingest_month], stop_after=stop_after, rebuild=rebuild
    )


def run_months(
    spark: SparkSession,
    lake: Lake,
    months: Iterable[str] | None = None,
    *,
    stop_after: Stage | None = None,
    rebuild: bool = False,
) -> MonthsByStage:
    """Bring the given months (default: all landed months) up to date in every layer.

    Each stage processes all its pending months in one Spark job, regardless of file format.
    A failed stage raises, so downstream stages do not run; the next run resumes from that stage.
    Set `rebuild` to ignore recorded progress, which is required after a rule change.
    """
    run_log = RunLog(spark, lake.run_log)
    load_ids, ingested = _update_bronze(spark, lake, run_log, months, rebuild)
    months_by_stage = {Stage.BRONZE: ingested}
    for stage, job in _build_downstream_jobs(spark, lake).items():
        if stop_after in months_by_stage:
            break
        months_by_stage[stage] = _update_stage(stage, job, load_ids, run_log)
    return {
        stage: processed for stage, processed in months_by_stage.items() if processed
    }


def _update_stage(
    stage: Stage, job: _StageJob, loads: dict[str, int], run_log: RunLog
) -> list[str]:
    """Run a stage for the months it has not completed with the current inputs, and return them."""
    settings = job.settings()
    inputs = {
        month: (
            settings,
            stage != Stage.SILVER and run_log.entries(month, load_id, Stage.SILVER)[-1],
        )
        for month, load_id in loads.items()
    }
    if pending := [
        month
        for month, load_id in loads.items()
        if not run_log.is_current(month, load_id, stage, inputs[month])
    ]:
        log.info("%s: %s", stage, ", ".join(pending))
        for month in pending:
            run_log.note_stage(month, loads[month], stage, "started")
        job.run(pending)
        for month in pending:
            run_log.note_stage(month, loads[month], stage, inputs[month])
    return pending


def _update_bronze(
    spark: SparkSession,
    lake: Lake,
    run_log: RunLog,
    months: Iterable[str] | None,
    rebuild: bool,
) -> tuple[dict[str, int], list[str]]:
    """Ingest deliveries that are not yet in Bronze. Return each month's load id and the newly ingested months."""
    requested = None if months is None else normalize_months(months)
    landed = {
        row.ingest_month: row
        for row in summarize_deliveries(
            list_landing(spark, lake.landing, requested)
        ).collect()
    }
    if missing := [month for month in requested or [] if month not in landed]:
        raise MonthNotLandedError(
            f"no data files for {', '.join(missing)} in {lake.landing}"
        )

    bronze = bronze_table(spark, lake.bronze)
    delivery_keys = {
        month: (row.fingerprint, lake.source_system) for month, row in landed.items()
    }
    loads = {} if rebuild else _get_latest_loads(bronze, run_log, landed.keys())
    up_to_date = {
        month
        for month, load_id in loads.items()
        if run_log.has_delivery(month, load_id, delivery_keys[month])
    }
    if pending := sorted(landed.keys() - up_to_date):
        log.info("%s: %s", Stage.BRONZE, ", ".join(pending))
        now = datetime.now(UTC)
        # Write-ahead entry: it takes effect only when the Bronze write commits, so a crash cannot leave them out of sync.
        for month in pending:
            loads[month] = (now - _EPOCH) // timedelta(microseconds=1)
            run_log.note_delivery(month, loads[month], delivery_keys[month])
        formats = {month: landed[month].file_format for month in pending}
        ingest_months(
            spark,
            formats,
            lake.landing,
            lake.bronze,
            source_system=lake.source_system,
            replace=True,
            loaded_at=now,
        )
        for month in pending:
            run_log.note_files(month, loads[month], bronze.files(month))
    return dict(sorted(loads.items())), pending


def _get_latest_loads(
    bronze: PartitionedTable, run_log: RunLog, months: Iterable[str]
) -> dict[str, int]:
    """Return each month's latest load id, scanning only months whose files are not recorded in the run log."""
    files = {
        month: list(bronze.files(month)) for month in bronze.partitions(set(months))
    }
    loads = {
        month: load_id
        for month, names in files.items()
        if (load_id := run_log.load_in(month, names))
    }
    if unlogged_months := files.keys() - loads:
        latest = (
            bronze.read(unlogged_months)
            .groupBy("ingest_month")
            .agg(F.unix_micros(F.max("_ingested_at")))
        )
        for month, load_id in latest.dropna().collect():
            loads[month] = load_id
            run_log.note_files(month, load_id, files[month])
    return loads


def _build_downstream_jobs(spark: SparkSession, lake: Lake) -> dict[Stage, _StageJob]:
    def run_silver(months: list[str]) -> None:
        clean_months(
            spark,
            months,
            lake.bronze,
            lake.silver,
            quarantine_path=lake.quarantine,
            restate=True,
        )

    def run_validation(months: list[str]) -> None:
        validate_silver(
            silver_table(spark, lake.silver).read(get_dates_in_months(months))
        )

    def run_gold_daily(months: list[str]) -> None:
        build_gold_daily(
            spark,
            lake.silver,
            lake.gold_daily,
            get_dates_in_months(months),
            restate=True,
        )

    def run_gold_by_zone(months: list[str]) -> None:
        build_gold_by_zone(
            spark,
            lake.silver,
            lake.zones,
            lake.gold_by_zone,
            get_dates_in_months(months),
            restate=True,
        )

    def hash_zone_lookup() -> int | None:
        return (
            read_zones(spark, lake.zones)
            .selectExpr("bit_xor(xxhash64(to_json(struct(*))))")
            .first()[0]
        )

    stages = {
        Stage.SILVER: _StageJob(run_silver, lambda: (lake.silver, lake.quarantine)),
        Stage.VALIDATE: _StageJob(run_validation, lambda: None),
        Stage.GOLD_DAILY: _StageJob(run_gold_daily, lambda: lake.gold_daily),
    }
    if lake.zones:
        stages[Stage.GOLD_BY_ZONE] = _StageJob(
            run_gold_by_zone, lambda: (lake.gold_by_zone, hash_zone_lookup())
        )
    return stages
