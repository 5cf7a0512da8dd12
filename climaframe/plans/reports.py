"""Reports over the warehouse tables.

Every report aggregates the fact table down to one row per country (or per
country-year) *before* joining a dimension, so the join and the final grouping
see one pre-aggregated row per key no matter how hot a country is.  Source
names come from the fixed lookups, broadcast because their size is a constant.
Dimension joins are left to AQE, which broadcasts a side only after measuring
it below the threshold.

Parameters that were literals in the original reports (country, years) are
arguments with the same defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe import schema as S
from climaframe.plans import tables as TB
from climaframe.sources.panels import current_co2, current_energy, read_input

RENEWABLE_IDS = [i for i, n, _, _ in S.ENERGY_SOURCES if n in S.RENEWABLE_SOURCES]
FOSSIL_IDS = [i for i, n, _, _ in S.ENERGY_SOURCES if n in S.FOSSIL_SOURCES]


class Warehouse:
    """The tables the reports read, built on first use.

    Each entry is a DataFrame or a function that builds one; a report only
    builds (and Spark only analyzes) the tables it touches.  Build it from raw
    inputs with ``from_inputs`` / ``from_folder`` or from stored tables with
    ``from_tables``.
    """

    NAMES = ("countries", "regions", "pollutant", "activity", "population", "gdp", "lookups")

    def __init__(self, **tables):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown warehouse tables: {sorted(unknown)}")
        self._tables = tables

    def _get(self, name: str):
        value = self._tables.get(name)
        if value is None:
            raise KeyError(f"warehouse has no {name} table")
        if callable(value):
            value = value()
            self._tables[name] = value
        return value

    countries = property(lambda self: self._get("countries"))
    regions = property(lambda self: self._get("regions"))
    pollutant = property(lambda self: self._get("pollutant"))
    activity = property(lambda self: self._get("activity"))
    population = property(lambda self: self._get("population"))
    gdp = property(lambda self: self._get("gdp"))
    lookups = property(lambda self: self._get("lookups"))

    @classmethod
    def from_inputs(cls, raw_co2: DataFrame | None = None, raw_energy: DataFrame | None = None,
                    region_map: DataFrame | None = None) -> "Warehouse":
        """Tables derived from raw inputs; any input may be omitted when its tables are not used."""
        spark = next(df for df in (raw_co2, raw_energy, region_map) if df is not None).sparkSession
        cache: dict[str, DataFrame] = {}

        def once(key, build):
            def get():
                if key not in cache:
                    cache[key] = build()
                return cache[key]
            return get

        co2_cur = once("co2", lambda: current_co2(raw_co2))
        energy_cur = once("energy", lambda: current_energy(raw_energy))
        return cls(
            countries=lambda: TB.build_countries(raw_co2, raw_energy, region_map),
            regions=lambda: TB.build_regions(region_map),
            pollutant=lambda: TB.build_pollutant_emissions(co2_cur()),
            activity=lambda: TB.build_energy_activity(energy_cur()),
            population=lambda: TB.build_population(co2_cur(), energy_cur()),
            gdp=lambda: TB.build_gdp(co2_cur(), energy_cur()),
            lookups=lambda: TB.build_lookups(spark),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        return cls.from_inputs(read_input(spark, data_dir, "co2_panel"),
                               read_input(spark, data_dir, "energy_panel"),
                               read_input(spark, data_dir, "region_map"))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        return cls(
            countries=tables["paises"], regions=tables["regiao"],
            pollutant=tables["emissao_poluentes"], activity=tables["atividades_energia"],
            population=tables["demografia"], gdp=tables["indicadores_economicos"],
            lookups={k: tables[k] for k in ("tipo_gases", "gases", "fontes_poluente", "fontes_energia")},
        )


def _pollutant_names(w: Warehouse) -> DataFrame:
    return F.broadcast(w.lookups["fontes_poluente"].select(
        "fonte_poluente_id", F.col("nome").alias("fonte_poluente")))


def _energy_names(w: Warehouse) -> DataFrame:
    return F.broadcast(w.lookups["fontes_energia"].select(
        "fonte_energia_id", F.col("nome").alias("fonte_energia")))


def _country_totals(w: Warehouse, year: int) -> DataFrame:
    """Per fact code, the year's emission total (partially aggregated map-side)."""
    return (w.pollutant.where(F.col("ano") == year)
            .groupBy("iso_code").agg(F.sum("emissao").alias("total")))


def _mix_by_country(w: Warehouse, year: int) -> DataFrame:
    return _mix(w.activity.where(F.col("ano") == year), w, "iso_code")


def _mix(activity: DataFrame, w: Warehouse, *keys: str) -> DataFrame:
    """Renewable and fossil consumption per ``keys``, each 0 when there is none."""
    cons = F.col("consumo")
    zero = F.lit(0.0)
    return (activity.join(_energy_names(w).select("fonte_energia_id"), "fonte_energia_id")
            .groupBy(*keys)
            .agg(F.sum(F.when(F.col("fonte_energia_id").isin(RENEWABLE_IDS), cons).otherwise(zero))
                 .alias("renovavel"),
                 F.sum(F.when(F.col("fonte_energia_id").isin(FOSSIL_IDS), cons).otherwise(zero))
                 .alias("nao_renovavel")))


def _countries(w: Warehouse) -> DataFrame:
    return w.countries.select("iso_code", F.col("nome").alias("pais"), "regiao_code")


def _regions(w: Warehouse) -> DataFrame:
    return w.regions.select("regiao_code", F.col("nome").alias("regiao"))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def emission_trend(w: Warehouse, country: str = "KVR", first_year: int = 2000,
                   last_year: int = 2020) -> DataFrame:
    """Emissions of one country by year and pollutant source over an inclusive range."""
    facts = w.pollutant.where((F.col("iso_code") == country) & F.col("ano").between(first_year, last_year))
    by_source = facts.groupBy("ano", "fonte_poluente_id").agg(F.sum("emissao").alias("total_emissao"))
    named = by_source.join(_pollutant_names(w), "fonte_poluente_id")
    return (named.groupBy("ano", "fonte_poluente").agg(F.sum("total_emissao").alias("total_emissao"))
            .orderBy(F.asc("ano"), F.asc("fonte_poluente")))


def energy_trend(w: Warehouse, country: str = "KVR", first_year: int = 2000,
                 last_year: int = 2020) -> DataFrame:
    """Energy consumption of one country by year and source over an inclusive range."""
    facts = w.activity.where((F.col("iso_code") == country) & F.col("ano").between(first_year, last_year))
    by_source = facts.groupBy("ano", "fonte_energia_id").agg(F.sum("consumo").alias("total_consumo"))
    named = by_source.join(_energy_names(w), "fonte_energia_id")
    return (named.groupBy("ano", "fonte_energia").agg(F.sum("total_consumo").alias("total_consumo"))
            .orderBy(F.asc("ano"), F.asc("fonte_energia")))


def emissions_by_country(w: Warehouse, year: int = 2020) -> DataFrame:
    """Total emissions per country name in one year; codes sharing a name merge."""
    per_code = _country_totals(w, year).join(_countries(w), "iso_code")
    return (per_code.groupBy("pais").agg(F.sum("total").alias("total_emissao"))
            .orderBy(F.desc_nulls_last("total_emissao"), F.asc("pais")))


def energy_mix(w: Warehouse, year: int = 2020) -> DataFrame:
    """Renewable (Hydro, Solar, Wind, Biofuel) against fossil (Coal, Oil, Gas)
    consumption per country name in one year; an empty bucket is 0."""
    per_code = _mix_by_country(w, year).join(_countries(w), "iso_code")
    return (per_code.groupBy("pais")
            .agg(F.sum("renovavel").alias("consumo_renovavel"),
                 F.sum("nao_renovavel").alias("consumo_nao_renovavel"))
            .orderBy(F.desc_nulls_last("consumo_renovavel"), F.asc("pais")))


def energy_mix_by_region(w: Warehouse, year: int = 2020) -> DataFrame:
    """The energy mix per region name in one year."""
    per_code = _mix_by_country(w, year).join(_countries(w), "iso_code").join(_regions(w), "regiao_code")
    return (per_code.groupBy("regiao")
            .agg(F.sum("renovavel").alias("consumo_renovavel"),
                 F.sum("nao_renovavel").alias("consumo_nao_renovavel"))
            .orderBy(F.desc_nulls_last("consumo_renovavel"), F.asc("regiao")))


def emissions_by_region(w: Warehouse, year: int = 2020) -> DataFrame:
    """Total emissions per region name in one year; region-less countries sit
    in the World bucket, which is not a global total."""
    per_code = _country_totals(w, year).join(_countries(w), "iso_code").join(_regions(w), "regiao_code")
    return (per_code.groupBy("regiao").agg(F.sum("total").alias("total_emissao"))
            .orderBy(F.desc_nulls_last("total_emissao"), F.asc("regiao")))


def region_emission_series(w: Warehouse) -> DataFrame:
    """Total emissions per region name and year, over all years."""
    per_code = (w.pollutant.groupBy("iso_code", "ano").agg(F.sum("emissao").alias("total"))
                .join(_countries(w), "iso_code").join(_regions(w), "regiao_code"))
    return (per_code.groupBy("regiao", "ano").agg(F.sum("total").alias("total_emissao"))
            .orderBy("regiao", "ano"))


def region_energy_series(w: Warehouse) -> DataFrame:
    """Renewable and fossil consumption per region name and year, over all years.

    Nuclear and other renewables count in neither sum; a region and year that has nothing
    else still appears, with two zeros. Facts are summed per country before the joins.
    """
    per_code = (_mix(w.activity, w, "iso_code", "ano")
                .join(_countries(w), "iso_code").join(_regions(w), "regiao_code"))
    return (per_code.groupBy("regiao", "ano")
            .agg(F.sum("renovavel").alias("consumo_renovavel"), F.sum("nao_renovavel").alias("consumo_nao_renovavel"))
            .orderBy("regiao", "ano"))


def energy_intensity_series(w: Warehouse) -> DataFrame:
    """Per country code, year and GDP value: consumption over all energy sources per unit of GDP.

    Where the panels disagree on GDP, each value gives a row. The ratio is null if GDP is 0.
    """
    totals = w.activity.groupBy("iso_code", "ano").agg(F.sum("consumo").alias("total_consumo"))
    return (totals.join(w.gdp, ["iso_code", "ano"]).join(_countries(w), "iso_code")
            .select("iso_code", "pais", "ano", "total_consumo", "pib",
                    F.try_divide("total_consumo", "pib").alias("intensidade_energia"))
            .orderBy("iso_code", "ano", "pib"))


def source_emission_series(w: Warehouse) -> DataFrame:
    """Total emissions per pollutant source and year over every fact, with or
    without a country row."""
    by_source = w.pollutant.groupBy("ano", "fonte_poluente_id").agg(F.sum("emissao").alias("total"))
    named = by_source.join(_pollutant_names(w), "fonte_poluente_id")
    return (named.groupBy("ano", "fonte_poluente").agg(F.sum("total").alias("total_emissao"))
            .orderBy("ano", "fonte_poluente"))


def _two_year_sums(w: Warehouse, base_year: int, target_year: int) -> DataFrame:
    """Per fact code, the emission sums of the two years from one scan; a code
    with no fact in a year has a null sum there."""
    e, ano = F.col("emissao"), F.col("ano")
    return (w.pollutant.where(ano.isin(base_year, target_year))
            .groupBy("iso_code")
            .agg(F.sum(F.when(ano == base_year, e)).alias("base"),
                 F.sum(F.when(ano == target_year, e)).alias("target"))
            .where(F.col("base").isNotNull() & F.col("target").isNotNull()))


def emission_reduction(w: Warehouse, base_year: int = 2010, target_year: int = 2020) -> DataFrame:
    """Countries whose total strictly fell from the base to the target year,
    largest fall first.  Grouped by code: codes sharing a name stay apart."""
    sums = _two_year_sums(w, base_year, target_year).where(F.col("target") < F.col("base"))
    named = sums.join(_countries(w), "iso_code")
    return (named.select("pais",
                         F.col("base").alias(f"emissao_{base_year}"),
                         F.col("target").alias(f"emissao_{target_year}"),
                         (F.col("target") - F.col("base")).alias("reducao_emissao"))
            .orderBy(F.asc("reducao_emissao"), F.asc("pais")))


def emission_change(w: Warehouse, base_year: int = 2010, target_year: int = 2020) -> DataFrame:
    """Change of each country's total between two years, rises and falls alike."""
    named = _two_year_sums(w, base_year, target_year).join(_countries(w), "iso_code")
    return (named.select("iso_code", "pais",
                         F.col("base").alias("emissao_base"),
                         F.col("target").alias("emissao_target"),
                         (F.col("target") - F.col("base")).alias("variacao"))
            .orderBy(F.asc("variacao"), F.asc("iso_code")))


def emissions_per_capita(w: Warehouse, year: int = 2020) -> DataFrame:
    """Tonnes of emissions per person for every country in one year."""
    pop = (w.population.where((F.col("ano") == year) & (F.col("populacao") > 0))
           .select("iso_code", "populacao"))
    joined = _country_totals(w, year).join(pop, "iso_code").join(_countries(w), "iso_code")
    return (joined.select("iso_code", "pais", F.col("total").alias("total_emissao"), "populacao",
                          (F.col("total") * F.lit(1_000_000.0) / F.col("populacao"))
                          .alias("emissao_per_capita"))
            .orderBy(F.desc_nulls_last("emissao_per_capita"), F.asc("iso_code")))


def emission_percentiles(w: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of per-country totals per year.

    ``percentile_approx`` keeps a bounded sketch per year (rank error at most
    1/accuracy of the count), so a year with any number of countries costs
    constant memory.
    """
    per_code = (w.pollutant.groupBy("iso_code", "ano").agg(F.sum("emissao").alias("total"))
                .join(w.countries.select("iso_code"), "iso_code", "left_semi"))
    pct = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy)
    return (per_code.groupBy("ano")
            .agg(F.count(F.lit(1)).alias("n_countries"), pct.alias("_p"))
            .select("ano", "n_countries", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                    F.col("_p")[2].alias("p90"))
            .orderBy("ano"))


def source_share(w: Warehouse, country: str = "KVR", year: int = 2020) -> DataFrame:
    """Each pollutant source's share (percent) of one country's total in one year.

    The country total comes from a grouped sum joined back on the country code;
    negative sources (land use) can make a share negative or above 100.
    """
    facts = w.pollutant.where((F.col("iso_code") == country) & (F.col("ano") == year))
    by_source = facts.groupBy("iso_code", "fonte_poluente_id").agg(F.sum("emissao").alias("total_emissao"))
    totals = facts.groupBy("iso_code").agg(F.sum("emissao").alias("_total"))
    named = by_source.join(totals, "iso_code").join(_pollutant_names(w), "fonte_poluente_id")
    return (named.select("fonte_poluente", "total_emissao",
                         F.try_divide(F.col("total_emissao") * 100.0, F.col("_total")).alias("participacao_pct"))
            .orderBy(F.desc_nulls_last("participacao_pct"), F.asc("fonte_poluente")))


def emission_growth(w: Warehouse, base_year: int = 2015, target_year: int = 2020) -> DataFrame:
    """Countries ranked by the relative change of their total between two years.

    Only codes with a positive base total have a defined relative change.
    """
    sums = _two_year_sums(w, base_year, target_year).where(F.col("base") > 0)
    named = sums.join(_countries(w), "iso_code")
    return (named.select("iso_code", "pais", F.col("base").alias("emissao_base"),
                         F.col("target").alias("emissao_target"),
                         ((F.col("target") - F.col("base")) * 100.0 / F.col("base")).alias("crescimento_pct"))
            .orderBy(F.desc_nulls_last("crescimento_pct"), F.asc("iso_code")))


def renewable_share(w: Warehouse, year: int = 2020) -> DataFrame:
    """Share (percent) of renewable sources in each country name's consumption in one year.

    The total counts every source, nuclear and other renewables included; a
    zero total gives a null share.
    """
    cons = F.col("consumo")
    per_code = (w.activity.where(F.col("ano") == year)
                .groupBy("iso_code")
                .agg(F.sum(F.when(F.col("fonte_energia_id").isin(RENEWABLE_IDS), cons).otherwise(0.0))
                     .alias("renovavel"),
                     F.sum(cons).alias("total"))
                .join(_countries(w), "iso_code"))
    by_name = per_code.groupBy("pais").agg(F.sum("renovavel").alias("consumo_renovavel"),
                                           F.sum("total").alias("consumo_total"))
    return (by_name.select("pais", "consumo_renovavel", "consumo_total",
                           F.try_divide(F.col("consumo_renovavel") * 100.0, F.col("consumo_total"))
                           .alias("participacao_renovavel_pct"))
            .orderBy(F.desc_nulls_last("participacao_renovavel_pct"), F.asc("pais")))


def region_volatility(w: Warehouse, first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Per region name, how much its yearly emission totals vary over a year range:
    the number of years, their mean and sample standard deviation."""
    facts = w.pollutant.where(F.col("ano").between(first_year, last_year))
    per_code = (facts.groupBy("iso_code", "ano").agg(F.sum("emissao").alias("total"))
                .join(_countries(w), "iso_code").join(_regions(w), "regiao_code"))
    yearly = per_code.groupBy("regiao", "ano").agg(F.sum("total").alias("total"))
    return (yearly.groupBy("regiao")
            .agg(F.count(F.lit(1)).alias("n_anos"), F.avg("total").alias("media_emissao"),
                 F.stddev_samp("total").alias("desvio_emissao"))
            .orderBy(F.desc_nulls_last("desvio_emissao"), F.asc("regiao")))


def top_emitters_gdp(w: Warehouse, year: int = 2020, k: int = 10) -> DataFrame:
    """The k largest emitting countries of one year with their GDP and emissions per
    unit of GDP (tonnes per unit).  Where the panels disagree on GDP the mean of
    the distinct values is used."""
    gdp = (w.gdp.where(F.col("ano") == year).groupBy("iso_code").agg(F.avg("pib").alias("pib")))
    joined = _country_totals(w, year).join(_countries(w), "iso_code").join(gdp, "iso_code", "left")
    return (joined.select("iso_code", "pais", F.col("total").alias("total_emissao"), "pib",
                          F.try_divide(F.col("total") * 1_000_000.0, F.col("pib")).alias("emissao_por_pib"))
            .orderBy(F.desc_nulls_last("total_emissao"), F.asc("iso_code")).limit(k))


def emission_intensity_series(w: Warehouse) -> DataFrame:
    """Per country and year, total emissions, GDP and emissions per unit of GDP
    (tonnes per unit) over every year that has both.  Where the panels disagree
    on GDP the mean of the distinct values is used.

    Both sides are reduced to one row per (code, year) before the join, so the
    join sees at most one row per key on each side.
    """
    totals = w.pollutant.groupBy("iso_code", "ano").agg(F.sum("emissao").alias("total"))
    gdp = w.gdp.groupBy("iso_code", "ano").agg(F.avg("pib").alias("pib"))
    joined = totals.join(gdp, ["iso_code", "ano"]).join(_countries(w), "iso_code")
    return (joined.select("iso_code", "pais", "ano", F.col("total").alias("total_emissao"), "pib",
                          F.try_divide(F.col("total") * 1_000_000.0, F.col("pib")).alias("emissao_por_pib"))
            .orderBy("iso_code", "ano"))


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def emission_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the pollutant facts and the source names are needed: no country table."""
    return emission_trend(Warehouse.from_inputs(raw_co2=read_input(spark, data_dir, "co2_panel")))


def energy_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_trend(Warehouse.from_inputs(raw_energy=read_input(spark, data_dir, "energy_panel")))


def source_emission_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_emission_series(Warehouse.from_inputs(raw_co2=read_input(spark, data_dir, "co2_panel")))


def emissions_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_by_country(Warehouse.from_folder(spark, data_dir))


def energy_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_mix(Warehouse.from_folder(spark, data_dir))


def energy_mix_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_mix_by_region(Warehouse.from_folder(spark, data_dir))


def emissions_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_by_region(Warehouse.from_folder(spark, data_dir))


def region_emission_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_emission_series(Warehouse.from_folder(spark, data_dir))


def region_energy_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_energy_series(Warehouse.from_folder(spark, data_dir))


def energy_intensity_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_intensity_series(Warehouse.from_folder(spark, data_dir))


def emission_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_reduction(Warehouse.from_folder(spark, data_dir))


def emission_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_change(Warehouse.from_folder(spark, data_dir))


def emissions_per_capita_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_per_capita(Warehouse.from_folder(spark, data_dir))


def emission_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_percentiles(Warehouse.from_folder(spark, data_dir))


def source_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_share(Warehouse.from_inputs(raw_co2=read_input(spark, data_dir, "co2_panel")))


def emission_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_growth(Warehouse.from_folder(spark, data_dir))


def renewable_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewable_share(Warehouse.from_folder(spark, data_dir))


def region_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_volatility(Warehouse.from_folder(spark, data_dir))


def top_emitters_gdp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_emitters_gdp(Warehouse.from_folder(spark, data_dir))


def emission_intensity_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_intensity_series(Warehouse.from_folder(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports over the raw input tables
# ---------------------------------------------------------------------------

_W = TB.WAREHOUSE_CTES
_RENEWABLE = ", ".join(f"'{n}'" for n in S.RENEWABLE_SOURCES)
_FOSSIL = ", ".join(f"'{n}'" for n in S.FOSSIL_SOURCES)

EMISSION_TREND_SQL = f"""WITH {_W}
SELECT p.ano, n.fonte_poluente, sum(p.emissao) AS total_emissao
FROM pollutant p JOIN pollutant_names n USING (fonte_poluente_id)
WHERE p.iso_code = 'KVR' AND p.ano BETWEEN 2000 AND 2020
GROUP BY p.ano, n.fonte_poluente ORDER BY p.ano, n.fonte_poluente"""

ENERGY_TREND_SQL = f"""WITH {_W}
SELECT a.ano, n.fonte_energia, sum(a.consumo) AS total_consumo
FROM activity a JOIN energy_names n USING (fonte_energia_id)
WHERE a.iso_code = 'KVR' AND a.ano BETWEEN 2000 AND 2020
GROUP BY a.ano, n.fonte_energia ORDER BY a.ano, n.fonte_energia"""

EMISSIONS_BY_COUNTRY_SQL = f"""WITH {_W}
SELECT c.nome AS pais, sum(p.emissao) AS total_emissao
FROM pollutant p JOIN countries c ON c.iso_code = p.iso_code
WHERE p.ano = 2020 GROUP BY c.nome ORDER BY total_emissao DESC NULLS LAST, pais"""

ENERGY_MIX_SQL = f"""WITH {_W}
SELECT c.nome AS pais,
       coalesce(sum(CASE WHEN n.fonte_energia IN ({_RENEWABLE}) THEN a.consumo ELSE 0 END), 0)
         AS consumo_renovavel,
       coalesce(sum(CASE WHEN n.fonte_energia IN ({_FOSSIL}) THEN a.consumo ELSE 0 END), 0)
         AS consumo_nao_renovavel
FROM activity a JOIN countries c ON c.iso_code = a.iso_code
JOIN energy_names n USING (fonte_energia_id)
WHERE a.ano = 2020 GROUP BY c.nome ORDER BY consumo_renovavel DESC, pais"""

ENERGY_MIX_BY_REGION_SQL = f"""WITH {_W}
SELECT r.nome AS regiao,
       coalesce(sum(CASE WHEN n.fonte_energia IN ({_RENEWABLE}) THEN a.consumo ELSE 0 END), 0)
         AS consumo_renovavel,
       coalesce(sum(CASE WHEN n.fonte_energia IN ({_FOSSIL}) THEN a.consumo ELSE 0 END), 0)
         AS consumo_nao_renovavel
FROM activity a JOIN countries c ON c.iso_code = a.iso_code
JOIN regions r ON r.regiao_code = c.regiao_code
JOIN energy_names n USING (fonte_energia_id)
WHERE a.ano = 2020 GROUP BY r.nome ORDER BY consumo_renovavel DESC, regiao"""

EMISSIONS_BY_REGION_SQL = f"""WITH {_W}
SELECT r.nome AS regiao, sum(p.emissao) AS total_emissao
FROM pollutant p JOIN countries c ON c.iso_code = p.iso_code
JOIN regions r ON r.regiao_code = c.regiao_code
WHERE p.ano = 2020 GROUP BY r.nome ORDER BY total_emissao DESC NULLS LAST, regiao"""

REGION_EMISSION_SERIES_SQL = f"""WITH {_W}
SELECT r.nome AS regiao, p.ano, sum(p.emissao) AS total_emissao
FROM pollutant p JOIN countries c ON c.iso_code = p.iso_code
JOIN regions r ON r.regiao_code = c.regiao_code
GROUP BY r.nome, p.ano ORDER BY regiao, p.ano"""

SOURCE_EMISSION_SERIES_SQL = f"""WITH {_W}
SELECT p.ano, n.fonte_poluente, sum(p.emissao) AS total_emissao
FROM pollutant p JOIN pollutant_names n USING (fonte_poluente_id)
GROUP BY p.ano, n.fonte_poluente ORDER BY p.ano, n.fonte_poluente"""

_TWO_YEARS = """
two_years AS (
  SELECT iso_code,
         sum(emissao) FILTER (WHERE ano = 2010) AS base,
         sum(emissao) FILTER (WHERE ano = 2020) AS target
  FROM pollutant WHERE ano IN (2010, 2020) GROUP BY iso_code
  HAVING base IS NOT NULL AND target IS NOT NULL)"""

EMISSION_REDUCTION_SQL = f"""WITH {_W}, {_TWO_YEARS}
SELECT c.nome AS pais, t.base AS emissao_2010, t.target AS emissao_2020,
       t.target - t.base AS reducao_emissao
FROM two_years t JOIN countries c ON c.iso_code = t.iso_code
WHERE t.target < t.base ORDER BY reducao_emissao, pais"""

EMISSION_CHANGE_SQL = f"""WITH {_W}, {_TWO_YEARS}
SELECT t.iso_code, c.nome AS pais, t.base AS emissao_base, t.target AS emissao_target,
       t.target - t.base AS variacao
FROM two_years t JOIN countries c ON c.iso_code = t.iso_code
ORDER BY variacao, t.iso_code"""

EMISSIONS_PER_CAPITA_SQL = f"""WITH {_W},
population AS (
  SELECT iso_code, ano, CAST(round_even(avg(population), 0) AS BIGINT) AS populacao FROM (
    SELECT iso_code, year AS ano, population FROM co2_cur WHERE population IS NOT NULL
    UNION ALL
    SELECT iso_code, year AS ano, population FROM energy_cur WHERE population IS NOT NULL)
  GROUP BY iso_code, ano),
totals AS (SELECT iso_code, sum(emissao) AS total FROM pollutant WHERE ano = 2020 GROUP BY iso_code)
SELECT t.iso_code, c.nome AS pais, t.total AS total_emissao, p.populacao,
       t.total * 1000000.0 / p.populacao AS emissao_per_capita
FROM totals t JOIN population p ON p.iso_code = t.iso_code AND p.ano = 2020
JOIN countries c ON c.iso_code = t.iso_code
WHERE p.populacao > 0 ORDER BY emissao_per_capita DESC, t.iso_code"""

SOURCE_SHARE_SQL = f"""WITH {_W},
facts AS (SELECT * FROM pollutant WHERE iso_code = 'KVR' AND ano = 2020)
SELECT n.fonte_poluente, sum(f.emissao) AS total_emissao,
       sum(f.emissao) * 100.0 / nullif((SELECT sum(emissao) FROM facts), 0) AS participacao_pct
FROM facts f JOIN pollutant_names n USING (fonte_poluente_id)
GROUP BY n.fonte_poluente ORDER BY participacao_pct DESC NULLS LAST, n.fonte_poluente"""

EMISSION_GROWTH_SQL = f"""WITH {_W},
two AS (
  SELECT iso_code,
         sum(emissao) FILTER (WHERE ano = 2015) AS base,
         sum(emissao) FILTER (WHERE ano = 2020) AS target
  FROM pollutant WHERE ano IN (2015, 2020) GROUP BY iso_code)
SELECT t.iso_code, c.nome AS pais, t.base AS emissao_base, t.target AS emissao_target,
       (t.target - t.base) * 100.0 / t.base AS crescimento_pct
FROM two t JOIN countries c ON c.iso_code = t.iso_code
WHERE t.base IS NOT NULL AND t.target IS NOT NULL AND t.base > 0
ORDER BY crescimento_pct DESC, t.iso_code"""

RENEWABLE_SHARE_SQL = f"""WITH {_W}
SELECT c.nome AS pais,
       sum(CASE WHEN n.fonte_energia IN ({_RENEWABLE}) THEN a.consumo ELSE 0 END) AS consumo_renovavel,
       sum(a.consumo) AS consumo_total,
       sum(CASE WHEN n.fonte_energia IN ({_RENEWABLE}) THEN a.consumo ELSE 0 END) * 100.0
         / nullif(sum(a.consumo), 0) AS participacao_renovavel_pct
FROM activity a JOIN countries c ON c.iso_code = a.iso_code
JOIN energy_names n USING (fonte_energia_id)
WHERE a.ano = 2020 GROUP BY c.nome ORDER BY participacao_renovavel_pct DESC NULLS LAST, pais"""

REGION_VOLATILITY_SQL = f"""WITH {_W},
yearly AS (
  SELECT r.nome AS regiao, p.ano, sum(p.emissao) AS total
  FROM pollutant p JOIN countries c ON c.iso_code = p.iso_code
  JOIN regions r ON r.regiao_code = c.regiao_code
  WHERE p.ano BETWEEN 2010 AND 2020 GROUP BY r.nome, p.ano)
SELECT regiao, count(*) AS n_anos, avg(total) AS media_emissao, stddev_samp(total) AS desvio_emissao
FROM yearly GROUP BY regiao ORDER BY desvio_emissao DESC NULLS LAST, regiao"""

TOP_EMITTERS_GDP_SQL = f"""WITH {_W},
gdp AS (
  SELECT iso_code, avg(pib) AS pib FROM (
    SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
    UNION
    SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL)
  WHERE ano = 2020 GROUP BY iso_code),
totals AS (SELECT iso_code, sum(emissao) AS total FROM pollutant WHERE ano = 2020 GROUP BY iso_code)
SELECT t.iso_code, c.nome AS pais, t.total AS total_emissao, g.pib,
       t.total * 1000000.0 / nullif(g.pib, 0) AS emissao_por_pib
FROM totals t JOIN countries c ON c.iso_code = t.iso_code
LEFT JOIN gdp g ON g.iso_code = t.iso_code
ORDER BY total_emissao DESC NULLS LAST, t.iso_code LIMIT 10"""

EMISSION_INTENSITY_SERIES_SQL = f"""WITH {_W},
gdp AS (
  SELECT iso_code, ano, avg(pib) AS pib FROM (
    SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
    UNION
    SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL)
  GROUP BY iso_code, ano),
totals AS (SELECT iso_code, ano, sum(emissao) AS total FROM pollutant GROUP BY iso_code, ano)
SELECT t.iso_code, c.nome AS pais, t.ano, t.total AS total_emissao, g.pib,
       t.total * 1000000.0 / nullif(g.pib, 0) AS emissao_por_pib
FROM totals t JOIN gdp g ON g.iso_code = t.iso_code AND g.ano = t.ano
JOIN countries c ON c.iso_code = t.iso_code
ORDER BY t.iso_code, t.ano"""
