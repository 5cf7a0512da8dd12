"""Audits of the panels: repeats, revisions, unplaced countries, name conflicts, running totals.

All of them group with partial (map-side) aggregation first, so an entity that
is restated in every release, or a row copied many times, collapses before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.functions import cut
from climaframe.operators.similarity import most_similar_names, normal_name
from climaframe.plans import tables as TB
from climaframe.session import scratch_path
from climaframe.sources.files import stage_tables
from climaframe.sources.panels import read_input


def countries_without_region(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame) -> DataFrame:
    """Distinct panel codes that no region-map row with a region code places (they fall to WLD)."""
    codes = (raw_co2.select("iso_code").unionByName(raw_energy.select("iso_code"))
             .where(F.col("iso_code").isNotNull()).distinct())
    placed = (region_map.where(F.col("region_code").isNotNull())
              .select(F.col("country_code").alias("iso_code")).distinct())
    return codes.join(placed, "iso_code", "left_anti")


def region_suggestions(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame,
                       least_similarity: float = 0.3) -> DataFrame:
    """A region for each country that the region map does not place: that of the listed country with
    the most similar name. Ties go to the smallest listed name, then to the smallest region code.
    """
    open_codes = countries_without_region(raw_co2, raw_energy, region_map)
    countries = (TB.build_countries(raw_co2, raw_energy, region_map).join(open_codes, "iso_code", "left_semi")
                 .select("iso_code", F.col("nome").alias("pais"), normal_name("nome").alias("name")))
    listed = (region_map.where(F.col("region_code").isNotNull())
              .groupBy(normal_name("country_name").alias("name"))
              .agg(F.min(F.struct(F.col("country_name").alias("similar_name"), F.col("region_code").alias("regiao_code"))).alias("first"))
              .select("name", "first.*"))
    # Numbers in the order in which listed names win ties. They are stored, since another run may number differently.
    places = stage_tables({"places": listed.orderBy("similar_name", "regiao_code").withColumn("place", F.monotonically_increasing_id())},
                          scratch_path(region_map.sparkSession, "listed-names"))["places"]
    similar = most_similar_names(countries, places, least_similarity)
    return (countries.join(similar, "name").join(places.drop("name"), "place")
            .select("iso_code", "pais", "similar_name", "regiao_code", "similarity"))


def panel_repeated_rows(raw: DataFrame) -> DataFrame:
    """Whole rows occurring more than once (null equals null, NaN equals NaN)."""
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (counted.where(F.col("copies") > 1)
            .select("country", "iso_code", "year", "released_at", "copies"))


def revision_history(raw: DataFrame) -> DataFrame:
    """Country-years published in more than one version (distinct whole rows)."""
    keyed = raw.where(F.col("iso_code").isNotNull() & F.col("year").isNotNull())
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("iso_code", "year")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"),
                 F.min("released_at").alias("first_released"), F.max("released_at").alias("last_released"))
            .where(F.col("versions") > 1))


def country_name_conflicts(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame) -> DataFrame:
    """Codes published under several exact names, with the name the country table keeps."""
    pairs = (raw_co2.select("iso_code", "country").unionByName(raw_energy.select("iso_code", "country"))
             .where(F.col("iso_code").isNotNull() & F.col("country").isNotNull()).distinct())
    names = (pairs.groupBy("iso_code").agg(F.array_sort(F.collect_list("country")).alias("names"))
             .where(F.size("names") > 1))
    kept = TB.build_countries(raw_co2, raw_energy, region_map).select(
        F.col("iso_code").alias("_cut"), F.col("nome").alias("kept"))
    return (names.join(kept, cut("iso_code", 4) == F.col("_cut"), "left")
            .select("iso_code", "names", "kept"))


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def running_total_breaks(facts: DataFrame, tolerance: float = 0.0105) -> DataFrame:
    """Pollutant facts whose running total does not rise by the year's emissions.

    Each fact is compared with every fact of its code and source in the year before; without
    one it is not judged. ``desvio`` is what the total rose by beyond the emissions. The
    default ``tolerance`` allows for values published with three decimals. ``facts`` is
    read twice, so hand in a stored table.
    """
    before = facts.select("iso_code", "fonte_poluente_id", (F.col("ano") + 1).alias("ano"),
                          F.col("emissao_cumulativa").alias("_before"))
    return (facts.join(before, ["iso_code", "fonte_poluente_id", "ano"])
            .withColumn("desvio", F.col("emissao_cumulativa") - F.col("_before") - F.col("emissao"))
            .where(F.abs("desvio") > tolerance)
            .select("iso_code", "fonte_poluente_id", "ano", "emissao", "emissao_cumulativa", "desvio"))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_input(spark, data_dir, "co2_panel"), read_input(spark, data_dir, "energy_panel"),
            read_input(spark, data_dir, "region_map"))


def countries_without_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries_without_region(*_inputs(spark, data_dir))


def region_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_suggestions(*_inputs(spark, data_dir))


def panel_repeated_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_repeated_rows(read_input(spark, data_dir, "co2_panel"))


def revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_history(read_input(spark, data_dir, "co2_panel"))


def country_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_name_conflicts(*_inputs(spark, data_dir))


def running_total_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = {"emissao_poluentes": TB.build_pollutant_emissions_job(spark, data_dir)}
    return running_total_breaks(stage_tables(facts, scratch_path(spark, "running-totals"))["emissao_poluentes"])


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

REGION_SUGGESTIONS_SQL = f"""WITH {TB.WAREHOUSE_CTES},
asked AS (
  SELECT iso_code, nome AS pais, trim(lower(nome), ' ') AS a FROM countries
  WHERE iso_code IN (SELECT iso_code FROM co2_panel UNION SELECT iso_code FROM energy_panel)
    AND iso_code NOT IN (SELECT country_code FROM region_map WHERE region_code IS NOT NULL)),
listed AS (SELECT DISTINCT country_name, region_code, trim(lower(country_name), ' ') AS b
           FROM region_map WHERE region_code IS NOT NULL),
pairs AS (
  SELECT *, list_distinct([a[i:i+2] FOR i IN range(1, length(a) - 1)]) AS x,
         list_distinct([b[i:i+2] FOR i IN range(1, length(b) - 1)]) AS y
  FROM asked, listed),
scored AS (SELECT *, len(list_intersect(x, y)) / len(list_distinct(list_concat(x, y))) AS similarity FROM pairs)
SELECT iso_code, pais, country_name AS similar_name, region_code AS regiao_code, similarity
FROM scored WHERE similarity >= 0.3
QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY similarity DESC, country_name, region_code) = 1"""

COUNTRIES_WITHOUT_REGION_SQL = """
SELECT DISTINCT iso_code FROM (
  SELECT iso_code FROM co2_panel UNION ALL SELECT iso_code FROM energy_panel) p
WHERE iso_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_map r
                  WHERE r.country_code = p.iso_code AND r.region_code IS NOT NULL)"""

PANEL_REPEATED_ROWS_SQL = """
SELECT country, iso_code, year, released_at, copies FROM (
  SELECT *, count(*) AS copies FROM co2_panel GROUP BY ALL)
WHERE copies > 1"""

REVISION_HISTORY_SQL = """
SELECT iso_code, year, count(*) AS versions, sum(copies) AS rows,
       min(released_at) AS first_released, max(released_at) AS last_released
FROM (SELECT *, count(*) AS copies FROM co2_panel
      WHERE iso_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
GROUP BY iso_code, year HAVING count(*) > 1"""

RUNNING_TOTAL_BREAKS_SQL = f"""WITH facts AS ({TB.BUILD_POLLUTANT_EMISSIONS_SQL})
SELECT f.iso_code, f.fonte_poluente_id, f.ano, f.emissao, f.emissao_cumulativa,
       (f.emissao_cumulativa - b.emissao_cumulativa) - f.emissao AS desvio
FROM facts f JOIN facts b ON b.iso_code = f.iso_code AND b.fonte_poluente_id = f.fonte_poluente_id
  AND b.ano = f.ano - 1
WHERE abs((f.emissao_cumulativa - b.emissao_cumulativa) - f.emissao) > 0.0105"""

COUNTRY_NAME_CONFLICTS_SQL = f"""WITH {TB.COUNTRIES_CTE},
pairs AS (
  SELECT DISTINCT iso_code, country FROM (
    SELECT iso_code, country FROM co2_panel UNION ALL SELECT iso_code, country FROM energy_panel)
  WHERE iso_code IS NOT NULL AND country IS NOT NULL),
names AS (SELECT iso_code, list(country ORDER BY country) AS names FROM pairs
          GROUP BY iso_code HAVING count(*) > 1)
SELECT n.iso_code, n.names, c.nome AS kept
FROM names n LEFT JOIN countries c ON c.iso_code = substring(n.iso_code, 1, 4)"""
