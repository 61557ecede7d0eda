"""A resumable pipeline that runs assessment, cleaning and the warehouse build."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import marketplace as m
from starwright.plans.assessment import assess_raw_tables
from starwright.plans.cleaning import clean_raw_tables
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.plans.warehouse import build_star_schema, describe_star, read_star
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

ASSESSMENT = "assessment"
CLEANING = "cleaning"
WAREHOUSE = "warehouse"
STAGES = {
    ASSESSMENT: assess_raw_tables,
    CLEANING: clean_raw_tables,
    WAREHOUSE: build_star_schema,
}

_STARTED, _FINISHED = "started", "finished"


def _status_path(output: str, stage: str) -> str:
    return f"{output}/{stage}/_STATUS"


def _input_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a fingerprint that changes whenever an input table in ``input_dir`` is rewritten."""
    table_names = {
        *m.INPUT_SCHEMAS,
        *(f"cleaned_{name}" for name in m.STORAGE_NAMES.values()),
    }
    input_files = [
        name
        for name in files.list_names(spark, input_dir)
        if name.partition(".")[0] in table_names
    ]
    return files.compute_fingerprint(
        spark, *(f"{input_dir}/{name}" for name in input_files)
    )


def run_stage(
    spark: SparkSession,
    source: str,
    output: str,
    stage: str,
    force: bool = False,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> bool:
    """Run one stage, writing to ``<output>/<stage>``, and return whether it ran.

    Unless ``force`` is set, the stage is skipped if it has already finished with the same input and tuning.
    It is marked as started before it writes anything and as finished only afterwards, so partial output is
    never treated as complete.
    """
    options = {"tuning": tuning}
    if stage == WAREHOUSE:
        source, options = f"{output}/{CLEANING}", {}
        if not (
            files.read_text(spark, _status_path(output, CLEANING)) or ""
        ).startswith(_FINISHED):
            raise RuntimeError(
                f"The {WAREHOUSE} stage needs a finished {CLEANING} stage in {output}"
            )
    status_path = _status_path(output, stage)
    finished_status = f"{_FINISHED} {_input_fingerprint(spark, source)} {options}"
    if not force and files.read_text(spark, status_path) == finished_status:
        logger.info("Skipping the finished stage %s", stage)
        return False
    files.write_text(spark, status_path, _STARTED)
    STAGES[stage](spark, source, f"{output}/{stage}", **options)
    files.write_text(spark, status_path, finished_status)
    return True


def run_stages(
    spark: SparkSession,
    source: str,
    output: str,
    stages: Sequence[str] = tuple(STAGES),
    force: bool = False,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> dict[str, bool]:
    """Run the selected stages (all by default), and return a mapping from each stage to whether it ran."""
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    ran_by_stage = {}
    run = partial(run_stage, spark, source, output, force=force, tuning=tuning)
    for independent_stages in ((ASSESSMENT, CLEANING), (WAREHOUSE,)):
        selected_stages = [stage for stage in independent_stages if stage in stages]
        ran_by_stage.update(
            zip(selected_stages, map_concurrently(spark, run, selected_stages))
        )
    return ran_by_stage


def raw_to_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Build the star schema from the raw exports, and return the row count and ID range of its nine tables.

    Writes ``assessment``, ``cleaning`` and ``warehouse``. A restart skips the stages that have finished.
    """
    output = output or new_scratch_path(spark, "end-to-end")
    run_stages(spark, source, output, tuning=tuning)
    return describe_star(read_star(spark, f"{output}/{WAREHOUSE}")).drop(
        "price_total", "freight_total"
    )
