"""Two-stage decisions that rest on every subject, also those who missed visits.

The decisions follow the same rules as those on complete subjects, but take the target-visit
contrast of the repeated-measures model on all observed visits, with its small-sample inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.catalog import STUDIES, VISITS
from stagewise.design import DEFAULT_DESIGN, Design, designs_for, resolve_designs
from stagewise.plans import decisions, mmrm, panel, visits
from stagewise.session import prepare
from stagewise.sources.tables import save_parquet

DECISION_COLUMNS = ["study_id", "zone", "cond_power", "cond_power_t", *decisions.FLAG_COLUMNS, "z1", "z2", "z_chw", "total_n_final", "success"]


def usable_inference(fitted: DataFrame) -> DataFrame:
    """t statistic and p-value of the study stages whose contrast could be estimated and adjusted."""
    return mmrm.inference(fitted).where("status = 0").select("study_id", "stage", "t_value", "p_kr")


def power_from_t(interim: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """``cond_power_t`` per study: conditional power with the t statistic itself in place of the z of its p-value.

    It ignores that a t statistic has heavier tails, so it is too certain in small studies.
    """
    weighted = decisions.stage_weights(designs_for(interim.select("study_id", "t1"), designs, design))
    return decisions.with_conditional_power(weighted, "t1", "cond_power_t").select("study_id", "cond_power_t")


def decide(inference: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """One decision row per study with a row in ``inference``; nothing of the interim is known without stage 1."""
    interim = decisions.interim_decision(inference, designs, design=design)
    final = decisions.final_decision(interim, inference, designs, design)
    return final.join(power_from_t(interim, designs, design), "study_id", "left").select(*DECISION_COLUMNS)


def run(spark: SparkSession, visits_path: str, studies_path: str, out_dir: str,
        design: Design = DEFAULT_DESIGN) -> tuple[DataFrame, DataFrame]:
    """From the visit feed and the study register to decisions and zone summary, returned in this order.

    Writes ``stage_fits`` (failed fits with status 1), ``decisions`` and ``zone_summary`` under ``out_dir``.
    The feed is read once.
    """
    prepare(spark)
    designs = resolve_designs(spark.read.schema(STUDIES).parquet(studies_path), design)
    feed = spark.read.schema(VISITS).parquet(visits_path)
    changes = panel.change_from_baseline(visits.clean_visits(feed))
    fitted = save_parquet(mmrm.fit_contrasts(changes, designs, design=design), f"{out_dir}/stage_fits")
    inference = save_parquet(usable_inference(fitted), f"{out_dir}/stage_inference")
    decided = save_parquet(decide(inference, designs, design), f"{out_dir}/decisions")
    return decided, save_parquet(decisions.operating_characteristics(decided), f"{out_dir}/zone_summary")


THEN, NOW = 1, 2


def as_known(feed: DataFrame) -> DataFrame:
    """Stage-1 rows of ``feed`` in two states: as known when the study's stage 2 began, and now.

    A study's ``cutoff`` is when the first scheduled visit of its stage 2 was recorded; studies without
    one are left out.  Every row belongs to the state ``NOW``, and those recorded before the cutoff
    also to ``THEN``.  The state takes the place of the stage, so both are cleaned and fitted side by side and
    never mix.
    """
    scheduled = feed.where(visits.scheduled())
    cutoffs = scheduled.where("stage = 2").groupBy("study_id").agg(F.min("recorded_at").alias("cutoff"))
    states = F.when(F.col("recorded_at") < F.col("cutoff"), F.array(F.lit(THEN), F.lit(NOW))).otherwise(F.array(F.lit(NOW)))
    return (scheduled.where("stage = 1").join(cutoffs, "study_id")
            .withColumn("state", F.explode(states)).drop("stage", "cutoff").withColumnRenamed("state", "stage"))


def interim_replay(feed: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Interim decision of each study on the data known at its cutoff, and on all data, with ``changed`` where the zones differ."""
    cutoffs = feed.where(visits.scheduled() & (F.col("stage") == 2)).groupBy("study_id").agg(F.min("recorded_at").alias("cutoff"))
    changes = panel.change_from_baseline(visits.clean_visits(as_known(feed)))
    fitted = mmrm.fit_contrasts(changes, designs, design=design).checkpoint()
    inference = usable_inference(fitted).checkpoint()

    def state(number: int, name: str) -> DataFrame:
        interim = decisions.interim_decision(inference.where(F.col("stage") == number).withColumn("stage", F.lit(1)), designs, design=design)
        return fitted.where(F.col("stage") == number).select("study_id", "n_obs").join(interim, "study_id", "left").select(
            "study_id", F.col("n_obs").alias(f"n_obs_{name}"), F.col("cond_power").alias(f"cond_power_{name}"), F.col("zone").alias(f"zone_{name}"))

    rows = cutoffs.join(state(THEN, "then"), "study_id", "left").join(state(NOW, "now"), "study_id", "left")
    return rows.withColumns({name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_obs_then", "n_obs_now")}).select(
        "study_id", "cutoff", "n_obs_then", "cond_power_then", "zone_then", "n_obs_now", "cond_power_now", "zone_now",
        (~F.col("zone_then").eqNullSafe(F.col("zone_now"))).alias("changed"))
