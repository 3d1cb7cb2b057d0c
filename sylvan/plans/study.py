"""The study's shared intermediate tables, built once per plan from a folder
of raw tables.

``Study`` reads ``tracts``, ``plantings``, ``complaints``, ``acs_batch1`` and
``acs_batch2`` from one folder with fixed schemas, or takes them as DataFrames
by name (see ``sylvan.sources.raw`` for downloaded files), and exposes each stage as a
lazily built DataFrame.  Stages whose size is bounded by the tracts (land
tract ids, the tract indexes, the panel) and the site assignment are
checkpointed in the session's shared folder once built: later plans start
from the written rows instead of re-planning the geometry, and a lost
executor does not force the spatial joins to rerun.  The complaint stages
stay lazy so Catalyst prunes and pushes filters into the complaint scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators import ingest, panel
from sylvan.operators.spatial import ZoneIndex, build_zone_index
from sylvan.session import cut_lineage, shared_dir
from sylvan.sources.tables import read_table


class Study:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        config: StudyConfig = DEFAULT_CONFIG,
        tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.tables = tables or {}
        shared_dir(spark)

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    # -- tracts -------------------------------------------------------------
    @cached_property
    def land(self) -> DataFrame:
        return ingest.land_tracts(self.table("tracts"), self.config)

    @cached_property
    def tract_ids(self) -> DataFrame:
        return cut_lineage(ingest.land_tract_ids(self.land))

    @cached_property
    def tract_index(self) -> ZoneIndex:
        """Land tracts indexed in longitude/latitude, for complaints."""
        return build_zone_index(self.land, "GEOID", "geometry")

    @cached_property
    def projected_index(self) -> ZoneIndex:
        """Land tracts indexed in UTM metres, for site centroids."""
        return build_zone_index(ingest.projected_tracts(self.land, self.config), "GEOID", "geometry")

    # -- complaints ---------------------------------------------------------
    @cached_property
    def complaints(self) -> DataFrame:
        return ingest.study_complaints(self.table("complaints"), self.config)

    @cached_property
    def pairs(self) -> DataFrame:
        return panel.complaint_tract_pairs(self.complaints, self.tract_index)

    @cached_property
    def counts(self) -> DataFrame:
        return panel.complaint_counts(self.pairs)

    # -- sites --------------------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return ingest.prepare_sites(self.table("plantings"), self.config)

    @cached_property
    def assignment(self) -> DataFrame:
        return cut_lineage(panel.site_tract_assignment(self.sites, self.projected_index))

    @cached_property
    def first(self) -> DataFrame:
        return panel.first_planting(self.assignment)

    # -- panel --------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return cut_lineage(panel.build_panel(self.tract_ids, self.counts, self.first, self.config))

    @cached_property
    def summary(self) -> DataFrame:
        return panel.unit_summary(self.tract_ids, self.first, self.assignment)
