"""Design parameters of a two-stage study and their defaults.

A study's register row may leave any design value empty; an empty value
means the default design below.  ``resolve_designs`` fills them in as
columns, so studies with different designs are analysed in one job.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.text import tidy_name


@dataclass(frozen=True)
class Design:
    """Planned sizes per arm, conditional-power cut points and critical values."""

    nst1: int = 50
    nst2: int = 50
    nmax: int = 75
    cp1fut: float = 0.10
    cp1lowpz: float = 0.30
    cp2highpz: float = 0.90
    cst1: float = 3.586925
    cst2: float = 1.960395
    beta: float = 0.01
    alpha: float = 0.05
    target_visit: int = 5


DEFAULT_DESIGN = Design()

INT_FIELDS = ("nst1", "nst2", "nmax", "target_visit")
DESIGN_FIELDS = tuple(asdict(DEFAULT_DESIGN))


def design_column(name: str, design: Design = DEFAULT_DESIGN) -> Column:
    """The design value ``name`` of each row, the default where it is null."""
    value = getattr(design, name)
    cast = "int" if name in INT_FIELDS else "double"
    return F.coalesce(F.col(name).cast(cast), F.lit(value).cast(cast)).alias(name)


def with_planned_sizes(df: DataFrame) -> DataFrame:
    """Total planned sizes over both arms: stage 1, stage 2, both, and enlarged stage 2."""
    return df.withColumns(
        {
            "total_n1": (F.col("nst1") * 2).cast("bigint"),
            "total_n2": (F.col("nst2") * 2).cast("bigint"),
        }
    ).withColumns(
        {
            "total_n": F.col("total_n1") + F.col("total_n2"),
            "total_n2_max": (F.col("nmax") * 2).cast("bigint"),
        }
    )


def resolve_designs(studies: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Every registered study's full design, defaults filled in, sponsor tidied."""
    resolved = studies.select(
        "study_id",
        tidy_name(F.col("sponsor")).alias("sponsor"),
        *[design_column(name, design) for name in DESIGN_FIELDS],
    )
    ordered = ["study_id", "sponsor", "nst1", "nst2", "nmax", "cp1fut", "cp1lowpz", "cp2highpz",
               "cst1", "cst2", "beta", "alpha", "target_visit"]
    return with_planned_sizes(resolved.select(*ordered))


def designs_for(keys: DataFrame, designs: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Attach the resolved design to each row of ``keys``; unknown studies get the default."""
    joined = keys.join(designs.drop("sponsor"), "study_id", "left")
    filled = joined.withColumns({name: design_column(name, design) for name in DESIGN_FIELDS})
    return with_planned_sizes(filled.drop("total_n1", "total_n2", "total_n", "total_n2_max"))
