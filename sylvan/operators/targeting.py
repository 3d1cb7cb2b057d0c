"""Whether earlier crime or demographics tell when a tract is first planted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators.balance import FEATURES
from sylvan.operators.logistic import logistic_by_period

PREDICTORS = ["prior_crime", *FEATURES]


def tract_years_at_risk(features: DataFrame, summary: DataFrame, panel: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracts with all features, in every programme year up to the one they are
    first planted in: ``planted`` is 1 in that year, and ``prior_crime`` the
    log of one plus the complaints of the year before, all categories."""
    crime = panel.groupBy("GEOID", (F.col("year") + 1).alias("year")).agg(F.log1p(F.sum("crime_count")).alias("prior_crime"))
    first = F.col("first_planting_year")
    last = F.least(F.coalesce(first, F.lit(config.year_end)), F.lit(config.year_end))
    return (
        features.select("GEOID", *FEATURES).na.drop(subset=FEATURES)
        .join(summary.select("GEOID", "first_planting_year"), "GEOID")
        .withColumn("year", F.explode(F.sequence(F.lit(config.programme_start), last)))
        .withColumn("planted", F.coalesce((first == F.col("year")).cast("int"), F.lit(0)))
        .join(crime, ["GEOID", "year"])
        .select("GEOID", "year", "planted", *PREDICTORS)
    )


def planting_targeting(features: DataFrame, summary: DataFrame, panel: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Coefficient and standard error of each predictor of a first planting."""
    return logistic_by_period(tract_years_at_risk(features, summary, panel, config), "planted", PREDICTORS)
