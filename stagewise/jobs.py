"""Ready-made jobs over a table folder.

Each job takes a session and the folder holding the input tables
(``<root>/<table>.parquet``), reads what it needs with the declared schemas
and returns its result as a DataFrame.  Jobs that publish tables write them
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.catalog import read_table, table_path
from stagewise.design import designs_for
from stagewise.design import resolve_designs as _resolve_designs
from stagewise.plans import all_subjects, analysis, decisions, models, panel, planned, sites, visits
from stagewise.session import output_dir, prepare, shared_dir
from stagewise.sources.tables import export_results as write_exports
from stagewise.sources.tables import save_parquet

# Cut-off of the nightly-load and as-of examples: the start of 2025.
CUTOFF = dt.datetime(2025, 1, 1)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return visits.clean_visits(read_table(spark, root, "visits"))


def _designs(spark: SparkSession, root: str) -> DataFrame:
    return _resolve_designs(read_table(spark, root, "studies"))


def _stages(spark: SparkSession, root: str) -> analysis.StageAnalysis:
    prepare(spark)
    return analysis.analyse_stages(_clean(spark, root), _designs(spark, root))


# -- visit feed ---------------------------------------------------------------

def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """The clean visit table, written beside a table of the rows with stray visit numbers."""
    out = output_dir(spark, "clean_visits", root)
    save_parquet(visits.quarantine_rows(read_table(spark, root, "visits")), f"{out}/quarantine")
    return save_parquet(_clean(spark, root), f"{out}/clean_visits")


def quarantine_visits(spark: SparkSession, root: str) -> DataFrame:
    """Stray visit numbers by subject, written for data management."""
    counts = visits.quarantine_visits(read_table(spark, root, "visits"))
    return save_parquet(counts, f"{output_dir(spark, 'quarantine_visits', root)}/quarantine")


def visits_as_of(spark: SparkSession, root: str) -> DataFrame:
    return visits.visits_as_of(read_table(spark, root, "visits"), CUTOFF)


def subject_arm_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return visits.subject_arm_conflicts(read_table(spark, root, "visits"))


def visit_corrections_audit(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_corrections_audit(read_table(spark, root, "visits"))


def late_visit_report(spark: SparkSession, root: str) -> DataFrame:
    return visits.late_visit_report(read_table(spark, root, "visits"))


def visit_load_history(spark: SparkSession, root: str) -> DataFrame:
    """What each daily load of the feed changed in the clean visit table."""
    from stagewise.plans import load_history

    return load_history.visit_load_history(read_table(spark, root, "visits"))


def visit_label_parse(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_label_parse(read_table(spark, root, "visits"))


def visit_completeness(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_completeness(_clean(spark, root))


def approx_distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    return visits.approx_distinct_subjects(read_table(spark, root, "visits"))


# -- designs ------------------------------------------------------------------

def resolve_designs(spark: SparkSession, root: str) -> DataFrame:
    return _designs(spark, root)


def zone_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return decisions.zone_boundaries(_designs(spark, root))


# -- panel and model ------------------------------------------------------------

def change_from_baseline(spark: SparkSession, root: str) -> DataFrame:
    return panel.change_from_baseline(_clean(spark, root))


def complete_subjects(spark: SparkSession, root: str) -> DataFrame:
    return panel.complete_subjects(panel.change_from_baseline(_clean(spark, root)))


def study_enrollment(spark: SparkSession, root: str) -> DataFrame:
    return panel.study_enrollment(complete_subjects(spark, root), _designs(spark, root))


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return models.cell_stats(models.arm_moments(_panel(spark, root)))


def _fits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return analysis.fit_stages(_clean(spark, root))


def cell_means(spark: SparkSession, root: str) -> DataFrame:
    return models.cell_means(_cells(spark, root))


def class_levels(spark: SparkSession, root: str) -> DataFrame:
    return models.class_levels(_cells(spark, root))


def fit_ar1(spark: SparkSession, root: str) -> DataFrame:
    return _fits(spark, root)[1]


def fixed_effects(spark: SparkSession, root: str) -> DataFrame:
    return models.fixed_effects(*_fits(spark, root))


def contrast_estimate(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).estimates


def contrast_df(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).dfs


def contrast_inference(spark: SparkSession, root: str) -> DataFrame:
    return _stages(spark, root).inference


def effect_tests(spark: SparkSession, root: str) -> DataFrame:
    return models.effect_tests(*_fits(spark, root))


# -- decisions ------------------------------------------------------------------

def interim_decision(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return decisions.interim_decision(s.inference, s.designs)


def interim_decision_conventional(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    rows = decisions.interim_decision(s.inference, s.designs, efficacy_rule="conventional")
    return rows.select("study_id", "cond_power", "zone", *decisions.FLAG_COLUMNS, "total_n_final")


def _final(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    interim = decisions.interim_decision(s.inference, s.designs)
    return decisions.final_decision(interim, s.inference, s.designs)


def final_decision(spark: SparkSession, root: str) -> DataFrame:
    return _final(spark, root).drop(*decisions.FLAG_COLUMNS)


def operating_characteristics(spark: SparkSession, root: str) -> DataFrame:
    return decisions.operating_characteristics(_final(spark, root))


def analyze_two_stage(spark: SparkSession, root: str) -> DataFrame:
    decided, _ = analysis.run_two_stage(
        spark, table_path(root, "visits"), table_path(root, "studies"), output_dir(spark, "analyze_two_stage", root)
    )
    return decided


def export_results(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "export_results", root)
    decided, summary = analysis.run_two_stage(
        spark, table_path(root, "visits"), table_path(root, "studies"), f"{out}/run"
    )
    write_exports(summary, decided, f"{out}/export")
    return summary


def sponsor_success(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    decided, _ = analysis.two_stage_decisions(s)
    return decisions.sponsor_success(decided, s.designs)


def decision_df_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    return decisions.decision_df_sensitivity(s.inference, s.designs)


def stage2_size_lookup(spark: SparkSession, root: str) -> DataFrame:
    s = _stages(spark, root)
    interim = decisions.interim_decision(s.inference, s.designs)
    enrollment = panel.study_enrollment(s.subjects, s.designs)
    return decisions.stage2_size_lookup(read_table(spark, root, "studies"), interim, enrollment)


def chg_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans.summaries import chg_quantiles as quantiles

    chg = panel.change_from_baseline(_clean(spark, root))
    targets = designs_for(chg.select("study_id").distinct(), _designs(spark, root))
    return quantiles(chg, targets)


# -- wide extracts ----------------------------------------------------------------

def wide_to_long_scores(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import wide

    return wide.wide_to_long_scores(read_table(spark, root, "wide_scores"))


def assign_cohorts(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import wide

    subjects = wide.distinct_extracts(read_table(spark, root, "wide_scores")).select(
        "study_id", "stage", "arm", "subject_id"
    )
    return wide.assign_cohorts(subjects, ["study_id", "stage", "arm"], "subject_id", size=10)


def profile_moments(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import moments, wide

    return moments.profile_moments(
        read_table(spark, root, "wide_scores").drop("extracted_at"), ["study_id", "stage", "arm"], wide.SCORE_COLUMNS
    )


def analyze_wide_studies(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import wide

    prepare(spark)
    clean = wide.as_clean_visits(wide.wide_to_long_scores(read_table(spark, root, "wide_scores")))
    stages = analysis.analyse_stages(clean, _designs(spark, root))
    decided, _ = analysis.two_stage_decisions(stages)
    return decided


# -- moment files -----------------------------------------------------------------

def read_moment_files(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import moments

    lines = read_table(spark, root, "moment_lines")
    save_parquet(moments.moment_file_rejects(lines), f"{output_dir(spark, 'read_moment_files', root)}/rejects")
    return moments.read_moment_files(lines)


def moment_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import moments

    return moments.moment_file_rejects(read_table(spark, root, "moment_lines"))


def moment_cov(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import moments

    return moments.moment_cov(moments.read_moment_files(read_table(spark, root, "moment_lines")))


def moment_cholesky(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import moments

    return moments.moment_cholesky(read_table(spark, root, "moment_lines"))


def apply_moments(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the wide extracts, moved to the means and covariance that the study's profile plans for each arm."""
    from stagewise.plans import moments, wide

    lines = read_table(spark, root, "moment_lines")
    factors = moments.moment_factors(moments.moment_cholesky(lines), moments.moment_cov(moments.read_moment_files(lines)))
    profiles = read_table(spark, root, "studies").select("study_id", "profile_id")
    extracts = wide.distinct_extracts(read_table(spark, root, "wide_scores")).drop("extracted_at")
    scores = moments.uncorrelated(extracts, ["study_id", "stage", "arm"], wide.SCORE_COLUMNS)
    return moments.apply_moments(scores.join(profiles, "study_id", "left"), factors, wide.SCORE_COLUMNS)


# -- benchmark timings --------------------------------------------------------------

def _latest(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.latest_bench_results(read_table(spark, root, "bench_timings"))


def latest_bench_results(spark: SparkSession, root: str) -> DataFrame:
    return save_parquet(_latest(spark, root), f"{output_dir(spark, 'latest_bench_results', root)}/timings")


def fastest_slowest(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.fastest_slowest(_latest(spark, root))


def percent_slower(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.percent_slower(_latest(spark, root))


def relative_ranking(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.relative_ranking(_latest(spark, root))


def average_leader(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.average_leader(_latest(spark, root))


def scaling_factors(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.scaling_factors(_latest(spark, root))


def timings_wide_csv(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    wide = timings.timings_wide(_latest(spark, root))
    timings.write_timings_csv(wide, f"{output_dir(spark, 'timings_wide_csv', root)}/csv")
    return wide


def timings_json(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.save_timings_json(timings.timings_json(_latest(spark, root)), f"{output_dir(spark, 'timings_json', root)}/json")


def timings_report_text(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.timings_report_text(_latest(spark, root))


# -- run log --------------------------------------------------------------------------

def clean_run_log(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import runs
    clean = runs.clean_run_log(read_table(spark, root, "run_log"))
    return save_parquet(clean, f"{output_dir(spark, 'clean_run_log', root)}/runs")


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import runs

    return runs.run_durations(runs.clean_run_log(read_table(spark, root, "run_log")))


def run_state_summary(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import runs

    return runs.run_state_summary(runs.clean_run_log(read_table(spark, root, "run_log")))


def run_elapsed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import runs

    return runs.run_elapsed_quantiles(runs.clean_run_log(read_table(spark, root, "run_log")))


# -- streams and batch loads -----------------------------------------------------------

def stream_visit_feed(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.streaming import feeds

    return feeds.stream_visit_feed(spark, table_path(root, "visits"), output_dir(spark, "stream_visit_feed", root))


def stream_interim_readiness(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.streaming import feeds

    return feeds.stream_interim_readiness(
        spark, table_path(root, "visits"), _designs(spark, root), output_dir(spark, "stream_interim_readiness", root)
    )


def stream_run_log(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.streaming import feeds

    return feeds.stream_run_log(spark, table_path(root, "run_log"), output_dir(spark, "stream_run_log", root))


def stream_bench_results(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.streaming import feeds

    return feeds.stream_bench_results(spark, table_path(root, "bench_timings"), output_dir(spark, "stream_bench_results", root))


def merge_visit_batches(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import loads

    raw = read_table(spark, root, "visits")
    first = raw.filter(F.col("recorded_at") < F.lit(CUTOFF).cast("timestamp_ntz"))
    second = raw.filter(F.col("recorded_at") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    table = f"{output_dir(spark, 'merge_visit_batches', root)}/clean_visits"
    loads.build_table(spark, first, table)
    loads.merge_batch(spark, second, table)
    loads.merge_batch(spark, second, table)
    return loads.read_clean(spark, table)


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return panel.change_from_baseline(_clean(spark, root))


def fit_mmrm(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import mmrm

    return mmrm.fit_mmrm(_panel(spark, root), _designs(spark, root))


def mmrm_inference(spark: SparkSession, root: str) -> DataFrame:
    """Target-visit contrast on all subjects with small-sample inference."""
    from stagewise.plans import mmrm

    return mmrm.inference(mmrm.fit_contrasts(_panel(spark, root), _designs(spark, root))).drop("contrast")


def observed_information_inference(spark: SparkSession, root: str) -> DataFrame:
    """Target-visit contrast on all subjects with inference from the observed information."""
    from stagewise.plans import mmrm

    shared_dir(spark)
    return mmrm.observed_inference(mmrm.fit_contrasts(_panel(spark, root), _designs(spark, root)).checkpoint())


def needed_stage2_size(spark: SparkSession, root: str) -> DataFrame:
    """Stage-2 size at which each study reaches its planned power if the interim trend goes on."""
    return decisions.needed_stage2_size(interim_decision(spark, root), _designs(spark, root))


def pooled_effects(spark: SparkSession, root: str) -> DataFrame:
    """Treatment effects of all studies planned on the same moment profile, pooled."""
    from stagewise.plans import pooling

    return pooling.pooled_effects(mmrm_inference(spark, root), read_table(spark, root, "studies"), _designs(spark, root))


def cell_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Contrasts that span several visits; their coefficients are written beside the estimates."""
    from stagewise.plans import mmrm

    cells = [(c.name, arm, t, float(value), float(c.divisor)) for c in mmrm.STANDARD_CONTRASTS for (arm, t), value in c.coefficients.items()]
    out = output_dir(spark, "cell_contrasts", root)
    save_parquet(spark.createDataFrame(cells, "contrast string, arm int, t int, coefficient double, divisor double"), f"{out}/coefficients")
    fitted = mmrm.fit_contrasts(_panel(spark, root), _designs(spark, root), mmrm.STANDARD_CONTRASTS)
    return save_parquet(mmrm.inference(fitted), f"{out}/estimates")


def zone_power_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of studies in each interim zone by planned stage-2 size."""
    return decisions.zone_power_curve(interim_decision(spark, root))


def analyze_all_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The two-stage analysis on every subject, also those who missed visits."""
    decided, _ = all_subjects.run(
        spark, table_path(root, "visits"), table_path(root, "studies"), output_dir(spark, "analyze_all_subjects", root))
    return decided


def interim_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each interim decision on the data known when stage 2 began, beside the one that all data give."""
    prepare(spark)
    shared_dir(spark)
    return all_subjects.interim_replay(read_table(spark, root, "visits"), _designs(spark, root))


def planned_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Observed changes from baseline beside those of the moment profile that each study was planned on."""
    return planned.planned_vs_observed(_panel(spark, root), read_table(spark, root, "studies"), read_table(spark, root, "moment_lines"))


def site_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Subjects enrolled, seen and complete per study, stage and site."""
    return sites.site_enrollment(read_table(spark, root, "enrollments"), read_table(spark, root, "sites"), complete_subjects(spark, root))


def site_influence(spark: SparkSession, root: str) -> DataFrame:
    """Each study's decision beside the one without each of its sites, to find decisions that hang on a single site."""
    from stagewise.plans import site_influence as influence

    prepare(spark)
    shared_dir(spark)
    return influence.site_influence(_panel(spark, root), read_table(spark, root, "enrollments"), _designs(spark, root))


def final_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Treatment effect over both stages, with limits that agree with the final test."""
    from stagewise.plans import final_effect

    return final_effect.final_estimate(final_effect.both_stages(mmrm_inference(spark, root), _designs(spark, root)))


def dropout_tipping_point(spark: SparkSession, root: str) -> DataFrame:
    """How much worse than modelled the missing treated subjects must be for a study's final test to fail."""
    from stagewise.plans import final_effect, mmrm

    shared_dir(spark)
    designs, moments = _designs(spark, root), mmrm.pattern_moments(_panel(spark, root)).checkpoint()
    stages = final_effect.both_stages(mmrm.inference(mmrm.fit_moments(moments, designs)), designs)
    return final_effect.dropout_tipping_point(stages, final_effect.missing_shares(moments, designs))


def planned_operating_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """What every registered design can expect before it starts."""
    from stagewise.plans import prospects

    shared_dir(spark)
    return prospects.planned_operating_characteristics(
        read_table(spark, root, "studies"), _designs(spark, root), read_table(spark, root, "moment_lines"))


def environment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How much longer one benchmark environment takes than another, over all sweeps."""
    from stagewise.plans import timings

    return timings.environment_comparison(_latest(spark, root))


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark runs in the order they started, with the machine time used so far."""
    from stagewise.plans import runs

    shared_dir(spark)
    return runs.run_ledger(runs.clean_run_log(read_table(spark, root, "run_log")))


# -- checks and rates of our own ------------------------------------------------

def stage_consistency(spark: SparkSession, root: str) -> DataFrame:
    return decisions.stage_consistency(_stages(spark, root).estimates)


def sweep_completeness(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import timings

    return timings.sweep_completeness(_latest(spark, root))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    from stagewise.plans import runs

    return runs.run_throughput(runs.clean_run_log(read_table(spark, root, "run_log")))
