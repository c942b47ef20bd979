"""The whole two-stage analysis, from clean visit rows to decisions and summary.

``analyse_stages`` runs every per-stage step on a clean visit table (from
the feed or from wide extracts); stage 1 and stage 2 share every rule and
run in the same jobs, with ``stage`` as a grouping column.
``run_two_stage`` is the production job: it reads both inputs with their
schemas, quarantines stray visits, and writes the clean visit table, the
per-stage fit table, the decision table and the zone summary, each read
back before the next step so that lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.catalog import STUDIES, VISITS
from stagewise.design import DEFAULT_DESIGN, Design, designs_for, resolve_designs
from stagewise.plans import decisions, models, panel, visits
from stagewise.session import prepare, shared_dir
from stagewise.sources.tables import save_parquet

ANALYSIS_COLUMNS = [
    "study_id", "zone", "cond_power", *decisions.FLAG_COLUMNS,
    "z1", "z2", "z_chw", "total_n_final", "success",
]


@dataclass
class StageAnalysis:
    """Intermediate tables of the per-stage analysis (all lazy DataFrames)."""

    panel: DataFrame
    subjects: DataFrame
    cells: DataFrame
    fits: DataFrame
    designs: DataFrame
    targets: DataFrame
    estimates: DataFrame
    dfs: DataFrame
    inference: DataFrame


def fit_stages(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell moments and fits of every study stage, from one pass over the visit rows.

    The moments (a few rows per study stage) and the fits are checkpointed to the shared folder, so that
    later steps never go back to the visits, and the optimiser does not push later filters into the
    closed-form fit expressions.
    """
    shared_dir(clean.sparkSession)
    moments = models.arm_moments(panel.change_from_baseline(clean)).checkpoint()
    return models.cell_stats(moments), models.fit_ar1(moments).checkpoint()


def analyse_stages(clean: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> StageAnalysis:
    """Change from baseline, completeness, fit, contrast and inference for every study stage.

    The inference table (one row per study stage) is checkpointed, so decisions that read both stages do not
    repeat the t and F tail computations.
    """
    cells, fits = fit_stages(clean)
    chg = panel.change_from_baseline(clean)
    subjects = panel.complete_subjects(chg)
    targets = designs_for(fits.select("study_id").distinct(), designs, design)
    estimates = models.contrast_estimate(fits, cells, targets)
    dfs = models.contrast_df(fits)
    inference = models.contrast_inference(estimates, dfs, targets).checkpoint()
    return StageAnalysis(chg, subjects, cells, fits, designs, targets, estimates, dfs, inference)


def two_stage_decisions(stages: StageAnalysis, efficacy_rule: str = "reference",
                        design: Design = DEFAULT_DESIGN) -> tuple[DataFrame, DataFrame]:
    """Per-study decision table (analysis columns) and its zone summary."""
    interim = decisions.interim_decision(stages.inference, stages.designs, efficacy_rule, design=design)
    final = decisions.final_decision(interim, stages.inference, stages.designs, design)
    return final.select(*ANALYSIS_COLUMNS), decisions.operating_characteristics(final)


def stage_fit_table(stages: StageAnalysis) -> DataFrame:
    """One row per study stage: fit, contrast and inference; failed fits keep status 1."""
    est = stages.estimates.select("study_id", "stage", "target_visit", "estimate", "se", "t_value",
                                  F.col("status").alias("contrast_status"))
    inf = stages.inference.select("study_id", "stage", "df_kr", "p_kr", "df_residual", "p_residual",
                                  "alpha", "lower", "upper")
    return stages.fits.join(est, ["study_id", "stage"], "left").join(inf, ["study_id", "stage"], "left")


def run_two_stage(spark: SparkSession, visits_path: str, studies_path: str, out_dir: str,
                  efficacy_rule: str = "reference", design: Design = DEFAULT_DESIGN) -> tuple[DataFrame, DataFrame]:
    """The production job.  Writes, under ``out_dir``: ``quarantine``, ``clean_visits``,
    ``stage_fits``, ``decisions`` and ``zone_summary``; returns the last two read back."""
    prepare(spark)
    raw = spark.read.schema(VISITS).parquet(visits_path)
    studies = spark.read.schema(STUDIES).parquet(studies_path)
    save_parquet(visits.quarantine_rows(raw), f"{out_dir}/quarantine")
    clean = save_parquet(visits.clean_visits(raw), f"{out_dir}/clean_visits")
    designs = resolve_designs(studies, design)
    stages = analyse_stages(clean, designs, design)
    fit_table = save_parquet(stage_fit_table(stages), f"{out_dir}/stage_fits")
    inference = fit_table.filter(F.col("p_kr").isNotNull()).select(
        "study_id", "stage", F.col("t_value"), "p_kr", "p_residual"
    )
    interim = decisions.interim_decision(inference, designs, efficacy_rule, design=design)
    final = decisions.final_decision(interim, inference, designs, design)
    decided = save_parquet(final.select(*ANALYSIS_COLUMNS), f"{out_dir}/decisions")
    summary = save_parquet(decisions.operating_characteristics(decided), f"{out_dir}/zone_summary")
    return decided, summary
