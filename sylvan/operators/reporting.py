"""Where complaints happened and how soon they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions import columns as C
from sylvan.operators.spatial import ZoneIndex, points_in_zones

WHITE_SPACE = " \t\n\v\f\r"
DETAILS = ["complaints", "placed", "street", "dated", "same_day", "days"]


def street_and_reporting_shares(complaints: DataFrame, index: ZoneIndex, summary: DataFrame) -> DataFrame:
    """Share of complaints on the street, share reported on the same day and
    mean days until the report, per category, year and planting phase of the
    tract ('never', 'before' or 'after').

    ``complaints`` are study complaints with PREM_TYP_DESC, CMPLNT_FR_DT and
    RPT_DT.  They are added up by place before they meet the tracts, and by
    tract before they meet the planting years, so a busy place is one row.
    Blank premises, and reports without a date or dated before the offence, are
    left out of their share; a share of nothing is null.
    """
    premises = F.upper(F.btrim("PREM_TYP_DESC", F.lit(WHITE_SPACE)))
    delay = F.datediff(C.parse_mdy_date("RPT_DT"), C.parse_mdy_date("CMPLNT_FR_DT"))
    places = (
        complaints.select("Longitude", "Latitude", "year", "OFNS_DESC", premises.alias("premises"), F.when(delay >= 0, delay).alias("delay"))
        .groupBy("Longitude", "Latitude", "year", "OFNS_DESC").agg(
            F.count("*").alias("complaints"), F.count_if(F.col("premises") != "").alias("placed"),
            F.count_if(F.col("premises") == "STREET").alias("street"), F.count("delay").alias("dated"),
            F.count_if(F.col("delay") == 0).alias("same_day"), F.sum("delay").alias("days"),
        )
    )
    sums = [F.sum(c).alias(c) for c in DETAILS]
    tracts = points_in_zones(places, index, "Longitude", "Latitude", "inner").groupBy(index.id_col, "year", "OFNS_DESC").agg(*sums)
    first = F.col("first_planting_year")
    phase = F.when(first.isNull(), "never").when(F.col("year") < first, "before").otherwise("after")
    return (
        tracts.join(summary.select(F.col("GEOID").alias(index.id_col), "first_planting_year"), index.id_col)
        .groupBy("OFNS_DESC", "year", phase.alias("phase")).agg(*sums)
        .select(
            "OFNS_DESC", "year", "phase", "complaints", F.try_divide("street", "placed").alias("street_share"),
            F.try_divide("same_day", "dated").alias("same_day_share"), F.try_divide("days", "dated").alias("mean_delay_days"),
        )
    )
