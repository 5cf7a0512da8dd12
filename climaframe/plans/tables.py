"""Table builders: raw panels and the region map to the normalized warehouse.

Every builder is a pure DataFrame function.  Builders of fact tables take the
*current* panel (see ``sources.panels.current_co2`` / ``current_energy``) so a
refresh computes the latest versions once and shares them.

The ``*_SQL`` constants state the same tables in DuckDB SQL over the raw input
tables (views named ``co2_panel``, ``energy_panel``, ``region_map``); the
test suite compares each builder with them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe import schema as S
from climaframe.functions import cut, literal_table, sparse_json, typed_null
from climaframe.operators.dedupe import first_per_key
from climaframe.operators.reshape import unpivot_columns, unpivot_families
from climaframe.sources.panels import (
    current_co2,
    current_energy,
    current_rows,
    ingest_co2_panel,
    ingest_energy_panel,
    read_input,
)

# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def build_regions(region_map: DataFrame) -> DataFrame:
    """One row per region code cut to 4 characters, named by the smallest of its
    names cut to 50; (WLD, World) is added when no WLD code is present."""
    spark = region_map.sparkSession
    pairs = (region_map
             .where(F.col("region_code").isNotNull() & F.col("region_name").isNotNull())
             .select(cut("region_code", 4).alias("regiao_code"), cut("region_name", 50).alias("nome")))
    regions = pairs.groupBy("regiao_code").agg(F.min("nome").alias("nome"))
    default = literal_table(spark, S.TABLES["regiao"].spark_schema, [S.DEFAULT_REGION])
    return regions.unionByName(default.join(regions, "regiao_code", "left_anti"))


def country_candidates(raw_co2: DataFrame, raw_energy: DataFrame) -> DataFrame:
    """Distinct (iso_code, country, priority) pairs of both panels; the
    emissions panel has priority 1, the energy panel 2."""
    def pairs(df: DataFrame, priority: int) -> DataFrame:
        return (df.where(F.col("iso_code").isNotNull() & F.col("country").isNotNull())
                .select("iso_code", "country", F.lit(priority).alias("priority")))
    return pairs(raw_co2, 1).unionByName(pairs(raw_energy, 2)).distinct()


def build_countries(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame) -> DataFrame:
    """The country dimension, from all rows of both panels; see ``choose_countries``."""
    return choose_countries(country_candidates(raw_co2, raw_energy), region_map)


def choose_countries(candidates: DataFrame, region_map: DataFrame) -> DataFrame:
    """One country for each code among the candidates (iso_code, country, priority).

    Each candidate takes every region code
    the region map lists for its exact code, or WLD when none (or a null) is
    listed.  Codes are cut to 4 characters and names to 50; per cut code the
    candidate ordered by (priority, name, region code) wins.  The region map
    adds neither countries nor names.
    """
    # Region codes only break ties after priority and name, so each code needs
    # just its smallest cut region code (a listed null counts as WLD): one row
    # per code, and no candidate-by-region pairs.
    default = F.lit(S.DEFAULT_REGION[0])
    smallest_region = (region_map.where(F.col("country_code").isNotNull())
                       .groupBy(F.col("country_code").alias("iso_code"))
                       .agg(F.min(cut(F.coalesce(F.col("region_code"), default), 4)).alias("regiao_code")))
    placed = candidates.join(smallest_region, "iso_code", "left")
    rows = placed.select(
        cut("iso_code", 4).alias("iso_code"),
        F.coalesce(F.col("regiao_code"), default).alias("regiao_code"),
        cut("country", 50).alias("nome"),
        "priority",
    )
    best = first_per_key(rows, ["iso_code"], ["priority", "nome", "regiao_code"])
    return best.select("iso_code", "regiao_code", "nome")


def build_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """The four fixed dimensions: gas types, gases, pollutant and energy sources."""
    return {
        "tipo_gases": literal_table(spark, S.TABLES["tipo_gases"].spark_schema, S.GAS_TYPES),
        "gases": literal_table(spark, S.TABLES["gases"].spark_schema, S.GASES),
        "fontes_poluente": literal_table(spark, S.TABLES["fontes_poluente"].spark_schema,
                                         [(i, n) for i, n, _, _ in S.POLLUTANT_SOURCES]),
        "fontes_energia": literal_table(spark, S.TABLES["fontes_energia"].spark_schema,
                                        [(i, n) for i, n, _, _ in S.ENERGY_SOURCES]),
    }


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return literal_table(spark, S.TABLES[name].spark_schema, [])


# ---------------------------------------------------------------------------
# Facts (from current panels)
# ---------------------------------------------------------------------------


def build_gdp(co2_cur: DataFrame, energy_cur: DataFrame) -> DataFrame:
    """Distinct (iso_code, ano, pib) of both current panels; disagreeing values
    both stay, so the key breaks visibly instead of being averaged away."""
    def gdp(df: DataFrame) -> DataFrame:
        return df.where(F.col("gdp").isNotNull()).select(
            "iso_code", F.col("year").alias("ano"), F.col("gdp").alias("pib"))
    return gdp(co2_cur).unionByName(gdp(energy_cur)).distinct()


def build_population(co2_cur: DataFrame, energy_cur: DataFrame) -> DataFrame:
    """Mean of every non-null population of both current panels per country-year,
    rounded half to even, as a 64-bit integer."""
    def pop(df: DataFrame) -> DataFrame:
        return df.where(F.col("population").isNotNull()).select(
            "iso_code", F.col("year").alias("ano"), "population")
    both = pop(co2_cur).unionByName(pop(energy_cur))
    return (both.groupBy("iso_code", "ano")
            .agg(F.bround(F.avg("population"), 0).cast("long").alias("populacao")))


def build_ghg_totals(co2_cur: DataFrame) -> DataFrame:
    """Current rows carrying at least one of the two greenhouse-gas totals."""
    return (co2_cur
            .where(F.col("total_ghg").isNotNull() | F.col("total_ghg_excluding_lucf").isNotNull())
            .select("iso_code", F.col("year").alias("ano"), "total_ghg", "total_ghg_excluding_lucf"))


def build_trade_emissions(co2_cur: DataFrame) -> DataFrame:
    """Current rows carrying trade or consumption CO2; the gas is always CO2."""
    return (co2_cur
            .where(F.col("trade_co2").isNotNull() | F.col("consumption_co2").isNotNull())
            .select("iso_code", F.lit(S.CO2_GAS_ID).cast("int").alias("gas_id"),
                    F.col("year").alias("ano"),
                    F.col("trade_co2").alias("comercio_co2"),
                    F.col("consumption_co2").alias("consumo_co2")))


# Source id -> annual column and, where there is one, running-total column.
PollutantColumns = Mapping[int, tuple[str, str | None]]

DECLARED_POLLUTANT_COLUMNS: PollutantColumns = {i: (annual, total) for i, _, annual, total in S.POLLUTANT_SOURCES}

# The declared Land Use Change column is the total including land use, which counts fossil
# emissions again in a sum over sources; this mapping reads land-use emissions alone.
SEPARATE_POLLUTANT_COLUMNS: PollutantColumns = {**DECLARED_POLLUTANT_COLUMNS, 7: ("land_use_change_co2", None)}


def build_pollutant_emissions(co2_cur: DataFrame,
                              columns: PollutantColumns = DECLARED_POLLUTANT_COLUMNS) -> DataFrame:
    """Source columns to one row per country, source and year; zeros and negatives stay.

    ``columns`` maps each source to its columns. A row needs the annual value and, if one
    is mapped, the running total; without one ``emissao_cumulativa`` is null. A mapped
    column that the panel lacks fails. One generator per panel row; no join, no shuffle.
    """
    families = [
        {"fonte_poluente_id": F.lit(i).cast("int"), "emissao": annual,
         "emissao_cumulativa": F.col(total) if total else typed_null("double"), "_mapped": F.lit(total is not None)}
        for i, (annual, total) in columns.items()
    ]
    long = unpivot_families(
        co2_cur, ["iso_code", F.lit(S.CO2_GAS_ID).cast("int").alias("gas_id"), F.col("year").alias("ano")],
        families)
    return (long.where(F.col("emissao").isNotNull() & (~F.col("_mapped") | F.col("emissao_cumulativa").isNotNull()))
            .select("iso_code", "gas_id", "fonte_poluente_id", "ano", "emissao", "emissao_cumulativa"))


def build_temperature_change(co2_cur: DataFrame) -> DataFrame:
    """Warming that each country's CO2 has caused, one row per current row that states it."""
    return (co2_cur.where(F.col("temperature_change_from_co2").isNotNull())
            .select("iso_code", F.lit(S.CO2_GAS_ID).cast("int").alias("gas_id"), F.col("year").alias("ano"),
                    F.col("temperature_change_from_co2").alias("mudanca_temp")))


def build_energy_activity(energy_cur: DataFrame) -> DataFrame:
    """Nine sources' production, generation and consumption to one row per
    country, source and year with a non-null consumption."""
    families = []
    for i, _, prefix, has_production in S.ENERGY_SOURCES:
        production = (F.col(S.energy_production_column(prefix)) if has_production
                      else typed_null("double"))
        families.append({
            "fonte_energia_id": F.lit(i).cast("int"),
            "producao": production,
            "geracao": F.col(S.energy_electricity_column(prefix)),
            "consumo": F.col(S.energy_consumption_column(prefix)),
        })
    long = unpivot_families(energy_cur, ["iso_code", F.col("year").alias("ano")], families)
    return (long.where(F.col("consumo").isNotNull())
            .select("iso_code", "fonte_energia_id", "ano", "producao", "geracao", "consumo"))


POLLUTANT_MEASURE_COLUMNS: tuple[str, ...] = tuple(
    c for _, _, annual, cumulative in S.POLLUTANT_SOURCES for c in (annual, cumulative))


def unpivot_pollutant_columns(co2_cur: DataFrame) -> DataFrame:
    """The 14 pollutant columns as (iso_code, year, measure, value) rows, nulls kept."""
    return unpivot_columns(co2_cur, ["iso_code", "year"], POLLUTANT_MEASURE_COLUMNS, "measure", "value")


def sparse_records(activity: DataFrame) -> DataFrame:
    """Each energy fact with a JSON record of only its non-null measures."""
    return activity.select("iso_code", "fonte_energia_id", "ano",
                           sparse_json("producao", "geracao", "consumo").alias("record"))


def table_head(table: DataFrame, key: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table by its primary key (a top-k, not a full sort)."""
    return table.orderBy(*key).limit(n)


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def co2_panel_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_co2_panel(read_input(spark, data_dir, "co2_panel"))


def energy_panel_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_energy_panel(read_input(spark, data_dir, "energy_panel"))


def sparse_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse_records(build_energy_activity_job(spark, data_dir))


def table_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_head(build_countries_job(spark, data_dir), ["iso_code"])


def build_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_regions(read_input(spark, data_dir, "region_map"))


def build_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_countries(read_input(spark, data_dir, "co2_panel"),
                           read_input(spark, data_dir, "energy_panel"),
                           read_input(spark, data_dir, "region_map"))


def current_co2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_co2(read_input(spark, data_dir, "co2_panel"))


def current_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_energy(read_input(spark, data_dir, "energy_panel"))


def build_gdp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gdp(current_co2_job(spark, data_dir), current_energy_job(spark, data_dir))


def build_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_population(current_co2_job(spark, data_dir), current_energy_job(spark, data_dir))


def build_ghg_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ghg_totals(current_co2_job(spark, data_dir))


def build_trade_emissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trade_emissions(current_co2_job(spark, data_dir))


def build_pollutant_emissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_pollutant_emissions(current_co2_job(spark, data_dir))


def pollutant_emissions_mapped_job(spark: SparkSession, data_dir: str,
                                   columns: PollutantColumns = SEPARATE_POLLUTANT_COLUMNS) -> DataFrame:
    """Pollutant facts whose sources can be summed without counting fossil emissions twice."""
    return build_pollutant_emissions(current_rows(read_input(spark, data_dir, "co2_panel")), columns)


def build_temperature_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_temperature_change(current_rows(read_input(spark, data_dir, "co2_panel")))


def build_energy_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_energy_activity(current_energy_job(spark, data_dir))


def unpivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_pollutant_columns(current_co2_job(spark, data_dir))


def current_panel_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole current rows of the emissions panel (every column, NaN as null)."""
    return current_rows(read_input(spark, data_dir, "co2_panel"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables
# ---------------------------------------------------------------------------

PANEL_TEXT_COLUMNS = "(country, iso_code, year, released_at)"

# Current rows of both panels: NaN as null in every measure, rows with a key,
# distinct whole rows at the latest release of their (iso_code, year).
CURRENT_PANELS_CTE = f"""
co2_clean AS (
  SELECT country, iso_code, year, released_at,
         CASE WHEN isnan(COLUMNS(* EXCLUDE {PANEL_TEXT_COLUMNS})) THEN NULL
              ELSE COLUMNS(* EXCLUDE {PANEL_TEXT_COLUMNS}) END
  FROM co2_panel WHERE iso_code IS NOT NULL AND year IS NOT NULL),
co2_cur AS (
  SELECT DISTINCT * FROM co2_clean
  QUALIFY released_at = max(released_at) OVER (PARTITION BY iso_code, year)),
energy_clean AS (
  SELECT country, iso_code, year, released_at,
         CASE WHEN isnan(COLUMNS(* EXCLUDE {PANEL_TEXT_COLUMNS})) THEN NULL
              ELSE COLUMNS(* EXCLUDE {PANEL_TEXT_COLUMNS}) END
  FROM energy_panel WHERE iso_code IS NOT NULL AND year IS NOT NULL),
energy_cur AS (
  SELECT DISTINCT * FROM energy_clean
  QUALIFY released_at = max(released_at) OVER (PARTITION BY iso_code, year))
"""

REGIONS_CTE = """
regions AS (
  SELECT regiao_code, min(nome) AS nome FROM (
    SELECT substring(region_code, 1, 4) AS regiao_code, substring(region_name, 1, 50) AS nome
    FROM region_map WHERE region_code IS NOT NULL AND region_name IS NOT NULL)
  GROUP BY regiao_code
  UNION ALL
  SELECT 'WLD', 'World'
  WHERE NOT EXISTS (SELECT 1 FROM region_map
                    WHERE region_code IS NOT NULL AND region_name IS NOT NULL
                      AND substring(region_code, 1, 4) = 'WLD'))
"""

COUNTRIES_CTE = """
country_candidates AS (
  SELECT DISTINCT iso_code, country, 1 AS priority FROM co2_panel
  WHERE iso_code IS NOT NULL AND country IS NOT NULL
  UNION
  SELECT DISTINCT iso_code, country, 2 AS priority FROM energy_panel
  WHERE iso_code IS NOT NULL AND country IS NOT NULL),
country_regions AS (
  SELECT substring(c.iso_code, 1, 4) AS iso_code,
         substring(coalesce(r.region_code, 'WLD'), 1, 4) AS regiao_code,
         substring(c.country, 1, 50) AS nome, c.priority
  FROM country_candidates c
  LEFT JOIN (SELECT DISTINCT country_code, region_code FROM region_map) r
    ON r.country_code = c.iso_code),
countries AS (
  SELECT iso_code, regiao_code, nome FROM country_regions
  QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY priority, nome, regiao_code) = 1)
"""

POLLUTANT_CTE = "pollutant AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT iso_code, 1 AS gas_id, {i} AS fonte_poluente_id, year AS ano, "
    f"{annual} AS emissao, {cumulative} AS emissao_cumulativa FROM co2_cur "
    f"WHERE {annual} IS NOT NULL AND {cumulative} IS NOT NULL"
    for i, _, annual, cumulative in S.POLLUTANT_SOURCES) + ")"

ENERGY_CTE = "activity AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT iso_code, {i} AS fonte_energia_id, year AS ano, "
    f"{(prefix + '_production') if has_prod else 'NULL::DOUBLE'} AS producao, "
    f"{prefix}_electricity AS geracao, {prefix}_consumption AS consumo FROM energy_cur "
    f"WHERE {prefix}_consumption IS NOT NULL"
    for i, _, prefix, has_prod in S.ENERGY_SOURCES) + ")"

POLLUTANT_NAMES_CTE = "pollutant_names(fonte_poluente_id, fonte_poluente) AS (VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n, _, _ in S.POLLUTANT_SOURCES) + ")"

ENERGY_NAMES_CTE = "energy_names(fonte_energia_id, fonte_energia) AS (VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n, _, _ in S.ENERGY_SOURCES) + ")"

# Every building block, usable as one WITH list.
WAREHOUSE_CTES = ",\n".join([CURRENT_PANELS_CTE, REGIONS_CTE, COUNTRIES_CTE, POLLUTANT_CTE,
                             ENERGY_CTE, POLLUTANT_NAMES_CTE, ENERGY_NAMES_CTE])

BUILD_REGIONS_SQL = f"WITH {REGIONS_CTE} SELECT regiao_code, nome FROM regions"

BUILD_COUNTRIES_SQL = f"WITH {COUNTRIES_CTE} SELECT iso_code, regiao_code, nome FROM countries"

BUILD_GDP_SQL = f"""WITH {CURRENT_PANELS_CTE}
SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
UNION
SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL"""

BUILD_POPULATION_SQL = f"""WITH {CURRENT_PANELS_CTE}
SELECT iso_code, ano, CAST(round_even(avg(population), 0) AS BIGINT) AS populacao FROM (
  SELECT iso_code, year AS ano, population FROM co2_cur WHERE population IS NOT NULL
  UNION ALL
  SELECT iso_code, year AS ano, population FROM energy_cur WHERE population IS NOT NULL)
GROUP BY iso_code, ano"""

BUILD_GHG_TOTALS_SQL = f"""WITH {CURRENT_PANELS_CTE}
SELECT iso_code, year AS ano, total_ghg, total_ghg_excluding_lucf FROM co2_cur
WHERE total_ghg IS NOT NULL OR total_ghg_excluding_lucf IS NOT NULL"""

BUILD_TRADE_EMISSIONS_SQL = f"""WITH {CURRENT_PANELS_CTE}
SELECT iso_code, 1 AS gas_id, year AS ano, trade_co2 AS comercio_co2, consumption_co2 AS consumo_co2
FROM co2_cur WHERE trade_co2 IS NOT NULL OR consumption_co2 IS NOT NULL"""

BUILD_POLLUTANT_EMISSIONS_SQL = f"""WITH {CURRENT_PANELS_CTE}, {POLLUTANT_CTE}
SELECT iso_code, gas_id, fonte_poluente_id, ano, emissao, emissao_cumulativa FROM pollutant"""

BUILD_ENERGY_ACTIVITY_SQL = f"""WITH {CURRENT_PANELS_CTE}, {ENERGY_CTE}
SELECT iso_code, fonte_energia_id, ano, producao, geracao, consumo FROM activity"""

UNPIVOT_SQL = f"""WITH {CURRENT_PANELS_CTE}
SELECT iso_code, year, measure, value FROM (
  SELECT iso_code, year, {", ".join(POLLUTANT_MEASURE_COLUMNS)} FROM co2_cur)
UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(POLLUTANT_MEASURE_COLUMNS)}))"""

_INGEST_MEASURES = ",\n  ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in S.CO2_MEASURES)

CO2_PANEL_INGEST_SQL = f"""
SELECT country, iso_code, year,
  {_INGEST_MEASURES},
  released_at
FROM co2_panel"""

TABLE_HEAD_SQL = f"WITH {COUNTRIES_CTE} SELECT iso_code, regiao_code, nome FROM countries ORDER BY iso_code LIMIT 10"

_ENERGY_INGEST_COLUMNS = ",\n  ".join(
    f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
    for f in S.ENERGY_INGEST_SCHEMA.fields if f.name not in ("country", "iso_code", "year", "released_at"))

ENERGY_PANEL_INGEST_SQL = f"""
SELECT country, iso_code, year,
  {_ENERGY_INGEST_COLUMNS},
  released_at
FROM energy_panel"""
