"""Entry point for the end-to-end pipeline, from raw CSV files to stored predictions."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from journeykit.definitions import SEED, SESSION_GAP_MINUTES, TEST_SHARE
from journeykit.errors import MissingInputError
from journeykit.models.classifiers import ModelSettings
from journeykit.plans.analysis import AnalysisReport, publish_metrics
from journeykit.plans.layout import SAMPLE
from journeykit.plans.sample import SampleReport, draw_sample
from journeykit.plans.training import GROUP_SPLIT, TrainingReport, train_models
from journeykit.plans.user_tables import TablesReport, build_tables
from journeykit.sources.files import exists
from journeykit.sources.raw_csv import read_event_csv
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Input paths and parameters for a pipeline run.

    Attributes:
        raw_path: Path to the headerless CSV files read by the ``sample`` step.
        log_path: Path to a Parquet log that the ``tables`` step reads in full instead of the sample.
        seed: Random seed for sampling, the train/test split and model training.
    """

    raw_path: str | None = None
    log_path: str | None = None
    sample_size: int | None = None
    seed: int = SEED
    gap_minutes: float = SESSION_GAP_MINUTES
    split_name: str = GROUP_SPLIT
    test_share: float = TEST_SHARE
    boosted: bool = True
    model_settings: ModelSettings = ModelSettings()


def _run_sample_step(workspace: Workspace, options: RunOptions) -> SampleReport:
    if options.raw_path is None:
        raise MissingInputError("the sample step needs the path of the raw files")
    event_log = read_event_csv(workspace.spark, options.raw_path)
    return draw_sample(workspace, event_log, options.sample_size, options.seed)


def _run_tables_step(workspace: Workspace, options: RunOptions) -> TablesReport:
    if options.log_path is None:
        event_log = workspace.read(SAMPLE)
    elif exists(workspace.spark, options.log_path):
        event_log = workspace.spark.read.parquet(options.log_path)
    else:
        raise MissingInputError(f"there is no log at {options.log_path}")
    return build_tables(workspace, event_log, options.gap_minutes)


def _run_analysis_step(workspace: Workspace, options: RunOptions) -> AnalysisReport:
    return publish_metrics(workspace)


def _run_models_step(workspace: Workspace, options: RunOptions) -> TrainingReport:
    settings = replace(options.model_settings, seed=options.seed)
    return train_models(
        workspace, options.split_name, options.test_share, options.boosted, settings
    )


STEPS: dict[str, Callable[[Workspace, RunOptions], object]] = {
    "sample": _run_sample_step,
    "tables": _run_tables_step,
    "analysis": _run_analysis_step,
    "models": _run_models_step,
}


def run_steps(
    workspace: Workspace,
    options: RunOptions = RunOptions(),
    steps: Collection[str] = tuple(STEPS),
) -> dict[str, object]:
    """Run the selected steps in pipeline order and return their reports, keyed by step name.

    Steps share state only through the workspace. Each reads upstream outputs and overwrites its
    own, so an interrupted run can resume from any step. The first failure aborts the run.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {list(STEPS)}")
    reports = {}
    for name, step in STEPS.items():
        if name in steps:
            logger.info("starting the %s step", name)
            reports[name] = step(workspace, options)
    return reports
