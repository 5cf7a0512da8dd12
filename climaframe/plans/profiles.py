"""Analyses over all fact tables at once: country-year profiles, drivers of emissions, gaps and vintages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climaframe import schema as S
from climaframe.functions import nan_as_null
from climaframe.operators.clustering import group_by_nearness
from climaframe.operators.versions import latest_versions
from climaframe.plans import tables as TB
from climaframe.plans.validation import warehouse_table_ctes
from climaframe.plans.warehouse import inputs, materialize_warehouse
from climaframe.session import scratch_path
from climaframe.sources.panels import read_input

FACT_TABLES = ("paises", "regiao", "demografia", "indicadores_economicos", "emissao_total_ghg", "emissao_poluentes",
               "atividades_energia")
FOSSIL_AND_INDUSTRY = tuple(i for i, name, *_ in S.POLLUTANT_SOURCES if name != "Land Use Change")


def country_years(population: DataFrame, gdp: DataFrame, ghg: DataFrame, pollutant: DataFrame,
                  activity: DataFrame) -> DataFrame:
    """All measures of each iso_code and year that any of the five fact tables has.

    The tables are stacked under one key and folded in one aggregation, which combines before its
    shuffle, so no table is joined. Measures without a value are null.
    """
    keys = ["iso_code", "ano"]
    parts = [population.select(*keys, "populacao"), gdp.select(*keys, "pib"), ghg.select(*keys, "total_ghg"),
             pollutant.select(*keys, "emissao"), activity.select(*keys, "consumo")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*keys).agg(
        F.max("populacao").alias("populacao"), F.min("pib").alias("pib_min"), F.max("pib").alias("pib_max"),
        F.max("total_ghg").alias("total_ghg"), F.sum("emissao").alias("total_emissao"), F.sum("consumo").alias("total_consumo"))


def country_year_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row for each country and year with facts: names, population, GDP, emissions and energy."""
    regions = tables["regiao"].select("regiao_code", F.col("nome").alias("regiao"))
    countries = (tables["paises"].withColumnRenamed("nome", "pais").join(regions, "regiao_code", "left")
                 .select("iso_code", "pais", F.coalesce("regiao", F.lit(S.DEFAULT_REGION[1])).alias("regiao")))
    facts = country_years(*(tables[name] for name in FACT_TABLES[2:]))
    return facts.join(countries, "iso_code").select(
        "iso_code", "ano", "pais", "regiao", "populacao", "pib_min", "pib_max", "total_ghg", "total_emissao", "total_consumo")


def energy_mixes(activity: DataFrame, countries: DataFrame, year: int) -> DataFrame:
    """Each country's shares of energy consumption by source in one year, in the order of ``ENERGY_SOURCES``.

    A source without facts has share 0. Countries whose total is not above 0 have no row.
    """
    sources = [F.coalesce(F.sum(F.when(F.col("fonte_energia_id") == i, F.col("consumo"))), F.lit(0.0))
               for i, *_ in S.ENERGY_SOURCES]
    sums = (activity.where(F.col("ano") == year).groupBy("iso_code")
            .agg(F.sum("consumo").alias("total"), F.array(*sources).alias("sums")).where("total > 0"))
    return sums.join(countries.select("iso_code", F.col("nome").alias("pais")), "iso_code").select(
        "iso_code", "pais", F.transform("sums", lambda value: value / F.col("total")).alias("features"))


def energy_profile_groups(activity: DataFrame, countries: DataFrame, year: int = 2020, k: int = 5) -> DataFrame:
    """Countries grouped with the peers whose energy mixes are most like theirs; see ``group_by_nearness``."""
    spark = activity.sparkSession
    path = scratch_path(spark, "energy-mixes")
    energy_mixes(activity, countries, year).write.parquet(path)
    return group_by_nearness(spark.read.parquet(path), k).select(
        "iso_code", "pais", F.col("group").alias("grupo"), F.col("distance").alias("distancia"))


def emission_drivers(tables: dict[str, DataFrame], base_year: int = 2010, target_year: int = 2020) -> DataFrame:
    """Split each country's change in emissions into four effects that add up to it.

    Emissions are the product of population, GDP per person, energy per GDP and emissions per unit of energy.
    Each factor's effect is the logarithm of its growth, weighted by the logarithmic mean of both
    years' emissions. Only countries with all four measures above 0 in both years have a row.
    """
    facts = {name: tables[name].where(F.col("ano").isin(base_year, target_year)) for name in FACT_TABLES[2:]}
    facts["emissao_poluentes"] = facts["emissao_poluentes"].where(F.col("fonte_poluente_id").isin(*FOSSIL_AND_INDUSTRY))
    measures = {"c": "total_emissao", "p": "populacao", "g": "pib_max", "e": "total_consumo"}
    years = country_years(*facts.values()).groupBy("iso_code").agg(*[
        F.max(F.when(F.col("ano") == year, F.col(column))).cast("double").alias(f"{name}{n}")
        for n, year in enumerate((base_year, target_year)) for name, column in measures.items()])
    whole = years.where(reduce(lambda a, b: a & b, [F.col(f"{name}{n}") > 0 for n in (0, 1) for name in measures]))

    def growth(over: str, under: str | None = None):
        ratio = F.col(f"{over}1") / F.col(f"{over}0")
        return F.log(ratio * F.col(f"{under}0") / F.col(f"{under}1")) if under else F.log(ratio)

    change = F.col("c1") - F.col("c0")
    weight = F.when(F.col("c1") == F.col("c0"), F.col("c0")).otherwise(change / growth("c"))
    names = tables["paises"].select("iso_code", F.col("nome").alias("pais"))
    return whole.join(names, "iso_code").select(
        "iso_code", "pais", change.alias("variacao"), (weight * growth("p")).alias("efeito_populacao"),
        (weight * growth("g", "p")).alias("efeito_riqueza"), (weight * growth("e", "g")).alias("efeito_energia"),
        (weight * growth("c", "e")).alias("efeito_carbono"))


def series_gaps(pollutant: DataFrame, activity: DataFrame) -> DataFrame:
    """Every unbroken run of missing years between two facts of one code and source."""
    spark = pollutant.sparkSession
    lookups = TB.build_lookups(spark)
    parts = []
    for table, facts, source, names in (("emissao_poluentes", pollutant, "fonte_poluente_id", "fontes_poluente"),
                                        ("atividades_energia", activity, "fonte_energia_id", "fontes_energia")):
        named = facts.select("iso_code", source, "ano").distinct().join(F.broadcast(lookups[names]), source)
        parts.append(named.select(F.lit(table).alias("table_name"), "iso_code", F.col("nome").alias("fonte"), "ano"))
    series = Window.partitionBy("table_name", "iso_code", "fonte").orderBy("ano")
    return (parts[0].unionByName(parts[1]).withColumn("_next", F.lead("ano").over(series))
            .where(F.col("_next") > F.col("ano") + 1)
            .select("table_name", "iso_code", "fonte", (F.col("ano") + 1).alias("first_year"),
                    (F.col("_next") - 1).alias("last_year"), (F.col("_next") - F.col("ano") - 1).alias("years")))


def release_vintages(panel: DataFrame) -> DataFrame:
    """Each year's emission total as it was known at the end of every release year.

    A version of a country-year counts from its release until a newer one comes. Versions that count over
    the same vintages are summed first, so only these sums are repeated for each vintage.
    """
    rows = (panel.where(F.col("iso_code").isNotNull() & F.col("year").isNotNull())
            .withColumn("vintage", F.year("released_at")))
    last = rows.agg(F.max("vintage")).first()[0]
    values = (latest_versions(rows, ("iso_code", "year", "vintage")).groupBy("iso_code", "year", "vintage")
              .agg(F.sum(nan_as_null("co2_including_luc")).alias("total")))
    newer = F.lead("vintage").over(Window.partitionBy("iso_code", "year").orderBy("vintage"))
    spans = (values.withColumn("until", F.coalesce(newer - 1, F.lit(last))).groupBy("year", "vintage", "until")
             .agg(F.count("*").alias("entities"), F.sum("total").alias("total")))
    return (spans.withColumn("vintage", F.explode(F.sequence("vintage", "until"))).groupBy("vintage", "year")
            .agg(F.sum("entities").alias("entities"), F.sum("total").alias("total_co2_including_luc")))


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def _tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    return materialize_warehouse(*inputs(spark, data_dir), scratch_path(spark, "profile-tables"), names)


def country_year_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_profile(_tables(spark, data_dir))


def energy_profile_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_profile_groups(TB.build_energy_activity_job(spark, data_dir), TB.build_countries_job(spark, data_dir))


def emission_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_drivers(_tables(spark, data_dir))


def series_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return series_gaps(tables["emissao_poluentes"], tables["atividades_energia"])


def release_vintages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_vintages(read_input(spark, data_dir, "co2_panel"))


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

COUNTRY_YEAR_PROFILE_SQL = f"""WITH {warehouse_table_ctes()},
facts AS (
  SELECT iso_code, ano, populacao, NULL::DOUBLE AS pib, NULL::DOUBLE AS ghg, NULL::DOUBLE AS emissao, NULL::DOUBLE AS consumo
  FROM t_demografia
  UNION ALL SELECT iso_code, ano, NULL, pib, NULL, NULL, NULL FROM t_indicadores_economicos
  UNION ALL SELECT iso_code, ano, NULL, NULL, total_ghg, NULL, NULL FROM t_emissao_total_ghg
  UNION ALL SELECT iso_code, ano, NULL, NULL, NULL, emissao, NULL FROM t_emissao_poluentes
  UNION ALL SELECT iso_code, ano, NULL, NULL, NULL, NULL, consumo FROM t_atividades_energia)
SELECT f.iso_code, ano, p.nome AS pais, coalesce(r.nome, 'World') AS regiao, max(populacao) AS populacao,
       min(pib) AS pib_min, max(pib) AS pib_max, max(ghg) AS total_ghg, sum(emissao) AS total_emissao, sum(consumo) AS total_consumo
FROM facts f JOIN t_paises p USING (iso_code) LEFT JOIN t_regiao r USING (regiao_code)
GROUP BY f.iso_code, ano, p.nome, r.nome"""

EMISSION_DRIVERS_SQL = f"""WITH {warehouse_table_ctes()},
measures AS (
  SELECT iso_code, nome AS pais, y.ano,
         (SELECT sum(emissao) FROM t_emissao_poluentes f WHERE f.iso_code = p.iso_code AND f.ano = y.ano AND fonte_poluente_id < 7) AS c,
         (SELECT max(populacao)::DOUBLE FROM t_demografia f WHERE f.iso_code = p.iso_code AND f.ano = y.ano) AS p,
         (SELECT max(pib) FROM t_indicadores_economicos f WHERE f.iso_code = p.iso_code AND f.ano = y.ano) AS g,
         (SELECT sum(consumo) FROM t_atividades_energia f WHERE f.iso_code = p.iso_code AND f.ano = y.ano) AS e
  FROM t_paises p, (VALUES (2010), (2020)) y(ano)),
pairs AS (
  SELECT b.iso_code, b.pais, t.c - b.c AS variacao, b.c AS c0, t.c AS c1,
         CASE WHEN t.c = b.c THEN b.c ELSE (t.c - b.c) / ln(t.c / b.c) END AS l,
         t.p / b.p AS p, t.g / b.g AS g, t.e / b.e AS e, t.c / b.c AS c
  FROM measures b JOIN measures t ON b.iso_code = t.iso_code AND b.ano = 2010 AND t.ano = 2020
  WHERE least(b.c, b.p, b.g, b.e, t.c, t.p, t.g, t.e) > 0
    AND b.c + b.p + b.g + b.e + t.c + t.p + t.g + t.e IS NOT NULL)
SELECT iso_code, pais, variacao, l * ln(p) AS efeito_populacao, l * ln(g / p) AS efeito_riqueza,
       l * ln(e / g) AS efeito_energia, l * ln(c / e) AS efeito_carbono
FROM pairs"""

SERIES_GAPS_SQL = f"""WITH {warehouse_table_ctes()},
facts AS (
  SELECT DISTINCT 'emissao_poluentes' AS table_name, iso_code, nome AS fonte, ano
  FROM t_emissao_poluentes JOIN t_fontes_poluente USING (fonte_poluente_id)
  UNION SELECT DISTINCT 'atividades_energia', iso_code, nome, ano
  FROM t_atividades_energia JOIN t_fontes_energia USING (fonte_energia_id)),
missing AS (
  SELECT s.table_name, s.iso_code, s.fonte, y.ano
  FROM (SELECT table_name, iso_code, fonte, min(ano) AS a, max(ano) AS b FROM facts GROUP BY ALL) s
  JOIN (SELECT unnest(range(1800, 2100))::INTEGER AS ano) y ON y.ano BETWEEN s.a AND s.b
  ANTI JOIN facts f ON f.table_name = s.table_name AND f.iso_code = s.iso_code AND f.fonte = s.fonte AND f.ano = y.ano),
runs AS (SELECT *, ano - row_number() OVER (PARTITION BY table_name, iso_code, fonte ORDER BY ano) AS run FROM missing)
SELECT table_name, iso_code, fonte, min(ano) AS first_year, max(ano) AS last_year, count(*)::INTEGER AS years
FROM runs GROUP BY table_name, iso_code, fonte, run"""

RELEASE_VINTAGES_SQL = """WITH rows AS (SELECT DISTINCT * FROM co2_panel WHERE iso_code IS NOT NULL AND year IS NOT NULL),
vintages AS (SELECT unnest(range(min(year(released_at)), max(year(released_at)) + 1))::INTEGER AS vintage FROM rows),
known AS (SELECT vintage, r.* FROM rows r JOIN vintages ON year(released_at) <= vintage
          QUALIFY released_at = max(released_at) OVER (PARTITION BY vintage, iso_code, year))
SELECT vintage, year, count(DISTINCT iso_code) AS entities,
       sum(CASE WHEN isnan(co2_including_luc) THEN NULL ELSE co2_including_luc END) AS total_co2_including_luc
FROM known GROUP BY vintage, year"""
