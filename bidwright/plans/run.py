"""Run all four pipeline stages, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from bidwright.model.boosting import DEFAULT_SETTINGS, BoostingSettings
from bidwright.operators.whatif import OPTIMISTIC, Scenario, resolve_scenario
from bidwright.plans.clean import clean_stage, write_bounds
from bidwright.plans.compare import REPORTS, compare_stage, get_report_path
from bidwright.plans.recommend import estimates_stage, train_on_cleaned
from bidwright.plans.split import split_stage, splits_are_complete
from bidwright.plans.working import CleanedTable, opened
from bidwright.sources import files
from bidwright.sources.tables import is_committed

log = logging.getLogger(__name__)


class RunPaths(NamedTuple):
    """Output paths for a pipeline run."""

    cleaned: str
    quarantine: str
    clip_bounds: str
    splits: str
    model: str
    recommendations: str
    reports: str
    progress: str

    @classmethod
    def under(cls, folder: str) -> "RunPaths":
        """Build the standard output paths under `folder`."""
        extensions = {"clip_bounds": ".json", "progress": ".json"}
        return cls(
            *[f"{folder}/{name}{extensions.get(name, '')}" for name in cls._fields]
        )


@dataclass(frozen=True)
class _Stage:
    name: str
    # Fingerprint of the inputs and settings that determine the output, excluding upstream stages.
    signature: str
    run: Callable[[CleanedTable], None]
    is_stored: Callable[[], bool]


def run_stages(
    spark: SparkSession,
    raw_path: str,
    output_folder: str,
    scenario: Scenario | str = OPTIMISTIC,
    *,
    estimates_path: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    exclude_features: Sequence[str] = (),
    cleaned_format: str = "csv",
    resume: bool = False,
    on_split_stored: Callable[[str], None] | None = None,
) -> list[str]:
    """Run the clean, split, recommend and compare stages and return the names of those executed.

    Predictions come from a newly trained model, or from `estimates_path` if given. With `resume`,
    a stage is skipped if it previously completed with the same inputs and settings and its output
    is still complete. Once a stage runs, all downstream stages are rerun.
    """
    scenario = resolve_scenario(scenario)
    paths = RunPaths.under(output_folder)
    files.require_input(spark, raw_path, "the raw snapshots")
    if estimates_path:
        files.require_input(spark, estimates_path, "the predictions")

    def run_clean(_: CleanedTable) -> None:
        report = clean_stage(
            spark, raw_path, paths.cleaned, paths.quarantine, cleaned_format
        )
        write_bounds(spark, paths.clip_bounds, report.bounds)

    def run_split(cleaned: CleanedTable) -> None:
        split_stage(spark, cleaned, paths.splits, on_stored=on_split_stored)

    def run_recommend(cleaned: CleanedTable) -> None:
        if estimates_path:
            estimates_stage(spark, cleaned, estimates_path, paths.recommendations)
        else:
            output_paths = (paths.model, paths.recommendations)
            train_on_cleaned(cleaned, *output_paths, settings, exclude_features)

    def run_compare(cleaned: CleanedTable) -> None:
        compare_stage(spark, cleaned, paths.recommendations, paths.reports, scenario)

    predictions_signature = (
        files.compute_fingerprint(spark, estimates_path)
        if estimates_path
        else repr((settings, sorted(exclude_features)))
    )
    report_paths = [get_report_path(paths.reports, scenario, name) for name in REPORTS]
    stages = [
        _Stage(
            "clean",
            f"{files.compute_fingerprint(spark, raw_path)} as {cleaned_format}",
            run_clean,
            lambda: is_committed(spark, paths.cleaned),
        ),
        _Stage(
            "split", "", run_split, lambda: splits_are_complete(spark, paths.splits)
        ),
        _Stage(
            "recommend",
            predictions_signature,
            run_recommend,
            lambda: is_committed(spark, paths.recommendations),
        ),
        _Stage(
            "compare",
            repr(scenario),
            run_compare,
            lambda: all(is_committed(spark, path) for path in report_paths),
        ),
    ]
    with opened(spark, paths.cleaned) as cleaned:
        return _run_stages(cleaned, stages, paths.progress, resume)


def _run_stages(
    cleaned: CleanedTable, stages: Sequence[_Stage], progress_path: str, resume: bool
) -> list[str]:
    spark = cleaned.spark
    previous_progress = (
        files.read_json(spark, progress_path) if resume else None
    ) or {}
    progress: dict[str, str] = {}
    executed_stages: list[str] = []
    for stage in stages:
        if (
            not executed_stages
            and previous_progress.get(stage.name) == stage.signature
            and stage.is_stored()
        ):
            log.info("Stage %s is already finished", stage.name)
        else:
            log.info("Running stage %s", stage.name)
            # Mark this stage and all downstream stages as incomplete before running it.
            files.write_json(spark, progress_path, progress)
            stage.run(cleaned)
            executed_stages.append(stage.name)
        progress[stage.name] = stage.signature
    files.write_json(spark, progress_path, progress)
    return executed_stages
