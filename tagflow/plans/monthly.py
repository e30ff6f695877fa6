"""The monthly run: collect, deliver and publish, in that order. Safe to restart at any point."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tagflow import defaults
from tagflow.functions.arguments import validate_cap, parse_keywords
from tagflow.functions.dates import list_month_starts
from tagflow.plans.backfill import overlapping_runs
from tagflow.sources.catalog import publish
from tagflow.sources.folder import ParquetFolder, repartition_evenly
from tagflow.sources.paths import StoragePath
from tagflow.streaming.delivery import incremental_delivery

STAGES = ("collect", "deliver", "publish")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyRuns:
    """Orchestrates the monthly runs that populate one published table from one archive.

    `state` is a checkpoint folder that tracks each run's completed stages and the landing files already
    delivered. Each stage also commits its output exactly once, so a failure between completing a stage and
    checkpointing it is safe.
    """

    posts: DataFrame
    landing: str
    delivery: str
    state: str
    table: str
    keywords: Sequence[str] = defaults.WATCH_LIST
    lang: str = defaults.LANGUAGE
    cap: int = defaults.RESULT_CAP
    files: int | None = defaults.LANDING_FILES
    retries: int = defaults.STAGE_RETRIES
    retry_delay: float = defaults.RETRY_DELAY_SECONDS

    def __post_init__(self) -> None:
        # Fail fast on invalid arguments, rather than inside a stage that would be retried.
        parse_keywords(self.keywords)
        validate_cap(self.cap)

    def run(self, run_date: date, through: str = "publish") -> None:
        """Execute the pending stages of one run, up to and including the stage `through`."""
        self._advance([run_date], STAGES[: STAGES.index(through) + 1])

    def catch_up(self, first_run: date, last_run: date) -> None:
        """Complete the run for every month start in a date range. Pending runs are collected in one batch."""
        self._advance(list_month_starts(first_run, last_run), STAGES)

    def finished_stages(self, run_date: date) -> list[str]:
        markers = self._record(run_date).names()
        return [stage for stage in STAGES if stage in markers]

    def _advance(self, run_dates: list[date], stages: Sequence[str]) -> None:
        actions = {
            "collect": self._collect,
            "deliver": self._deliver,
            "publish": self._publish,
        }
        for stage in stages:
            pending_dates = [
                run_date
                for run_date in run_dates
                if stage not in self.finished_stages(run_date)
            ]
            if not pending_dates:
                continue
            _log.info("starting %s for %s", stage, ", ".join(map(str, pending_dates)))
            self._with_retries(stage, actions[stage], pending_dates)
            for run_date in pending_dates:
                (self._record(run_date) / stage).write_text("")

    def _with_retries(
        self,
        stage: str,
        action: Callable[[list[date]], None],
        pending_dates: list[date],
    ) -> None:
        for attempt in range(1, self.retries + 1):
            try:
                return action(pending_dates)
            except Exception:
                _log.exception(
                    "%s failed; retry %d of %d follows", stage, attempt, self.retries
                )
                time.sleep(self.retry_delay)
        return action(pending_dates)

    def _collect(self, pending_dates: list[date]) -> None:
        folder = ParquetFolder(self.posts.sparkSession, self.landing)
        folder.recover()
        committed_dates = {
            run_date
            for metadata in folder.notes()
            for run_date in metadata.get("run_dates", [])
        }
        missing_dates = [
            run_date
            for run_date in pending_dates
            if str(run_date) not in committed_dates
        ]
        if missing_dates:
            landing_df = overlapping_runs(
                self.posts, missing_dates, self.keywords, self.lang, self.cap
            )
            metadata = {"run_dates": [str(run_date) for run_date in missing_dates]}
            folder.append_once(
                repartition_evenly(landing_df, self.files),
                f"run-{missing_dates[0]}",
                metadata,
            )

    def _deliver(self, _pending_dates: list[date]) -> None:
        incremental_delivery(
            self.posts.sparkSession,
            self.landing,
            self.delivery,
            f"{self.state}/delivered",
        )

    def _publish(self, _pending_dates: list[date]) -> None:
        publish(self.posts.sparkSession, self.table, self.delivery)

    def _record(self, run_date: date) -> StoragePath:
        return StoragePath(self.posts.sparkSession, f"{self.state}/runs/{run_date}")


def run_pipeline(
    posts: DataFrame,
    landing: str,
    delivery: str,
    state: str,
    table: str,
    run_date: date,
    catch_up_from: date | None = None,
    keywords: Sequence[str] = defaults.WATCH_LIST,
    lang: str = defaults.LANGUAGE,
    cap: int = defaults.RESULT_CAP,
) -> None:
    """Collect, deliver and publish one run, or resume it if it was interrupted.

    With `catch_up_from`, do so for every pending month start from that date to `run_date`.
    """
    runs = MonthlyRuns(posts, landing, delivery, state, table, keywords, lang, cap)
    if catch_up_from is None:
        runs.run(run_date)
    else:
        runs.catch_up(catch_up_from, run_date)
