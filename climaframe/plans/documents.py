"""Relational-to-nested conversion and the reports over country documents.

A country document embeds its region and carries three arrays of child facts
(emissions, energy consumption, GDP).  Building it aggregates each child table
to one array per country *before* joining, so the joins never multiply rows;
the three aggregates are hash-partitioned on the country code by their own
grouping and the left joins onto the countries reuse that partitioning.

Document reports filter array elements with ``filter`` before ``inline`` so
only the wanted elements are generated, then aggregate with partial
(map-side) aggregation.  No report needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import typed_null
from climaframe.operators.versions import latest_versions
from climaframe.plans import tables as TB
from climaframe.session import scratch_path
from climaframe.sources.files import stage_tables
from climaframe.sources.panels import (
    current_co2,
    current_energy,
    ingest_co2_panel,
    ingest_energy_panel,
    read_input,
    used_columns,
)

# ---------------------------------------------------------------------------
# Extracts and the document build
# ---------------------------------------------------------------------------


def extract_emissions(pollutant: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Pollutant facts with their source names (the lookup has a fixed size, so it is broadcast)."""
    names = F.broadcast(lookups["fontes_poluente"].select(
        "fonte_poluente_id", F.col("nome").alias("fonte_poluente")))
    return (pollutant.join(names, "fonte_poluente_id")
            .select("iso_code", "ano", "emissao", "fonte_poluente_id", "fonte_poluente"))


def extract_energy(activity: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Energy consumption facts with their source names."""
    names = F.broadcast(lookups["fontes_energia"].select(
        "fonte_energia_id", F.col("nome").alias("fonte_energia")))
    return (activity.join(names, "fonte_energia_id")
            .select("iso_code", "ano", "consumo", "fonte_energia_id", "fonte_energia"))


def _sorted_children(df: DataFrame, key: str, fields: list[str], out: str) -> DataFrame:
    """One sorted array of ``fields`` structs per key.

    The struct's field order is the sort order (year, then source, then value).
    Repeated facts are kept.
    """
    element = F.struct(*[F.col(c) for c in fields])
    return df.groupBy(F.col(key).alias("_id")).agg(F.array_sort(F.collect_list(element)).alias(out))


def _empty_array(element: T.StructType) -> Column:
    return F.array().cast(T.ArrayType(element))


def build_country_documents(countries: DataFrame, regions: DataFrame, emissions: DataFrame,
                            energy: DataFrame, gdp: DataFrame) -> DataFrame:
    """One document per country: _id, nome, regiao struct and three sorted arrays.

    A region code missing from the region table keeps its code and is named
    World.  Facts whose code matches no country (uncut comparison) are dropped;
    a country without facts gets empty arrays, never null.
    """
    region_names = regions.select("regiao_code", F.col("nome").alias("_regiao_nome"))
    base = (countries.join(region_names, "regiao_code", "left")
            .select(F.col("iso_code").alias("_id"), "nome",
                    F.struct(F.col("regiao_code"),
                             F.coalesce(F.col("_regiao_nome"), F.lit(S.DEFAULT_REGION[1])).alias("nome"))
                    .alias("regiao")))
    emissoes = _sorted_children(emissions, "iso_code", ["ano", "fonte_poluente", "emissao"], "emissoes")
    energia = _sorted_children(energy, "iso_code", ["ano", "fonte_energia", "consumo"], "energia")
    pib = _sorted_children(gdp, "iso_code", ["ano", "pib"], "pib")
    docs = base.join(emissoes, "_id", "left").join(energia, "_id", "left").join(pib, "_id", "left")
    return docs.select(
        "_id", "nome", "regiao",
        F.coalesce("emissoes", _empty_array(S.EMISSION_ELEMENT)).alias("emissoes"),
        F.coalesce("energia", _empty_array(S.ENERGY_ELEMENT)).alias("energia"),
        F.coalesce("pib", _empty_array(S.GDP_ELEMENT)).alias("pib"),
    )


_CO2_COLUMNS = ("iso_code", "year", "released_at", "gdp",
                *(c for _, _, annual, total in S.POLLUTANT_SOURCES for c in (annual, total)))
_ENERGY_COLUMNS = ("iso_code", "year", "released_at", "gdp",
                   *(S.energy_consumption_column(prefix) for _, _, prefix, _ in S.ENERGY_SOURCES))


def _current_facts(rows: DataFrame, schema: T.StructType, columns: tuple[str, ...]) -> DataFrame:
    """Current rows in which only ``columns`` are filled; the panel's other columns of ``schema`` are null."""
    current = latest_versions(used_columns(rows, T.StructType([schema[c] for c in columns])))
    return current.withColumns({f.name: typed_null(f.dataType) for f in schema
                                if f.name not in columns and f.name in rows.columns})


def stage_document_facts(co2: DataFrame, energy: DataFrame, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage the current rows of both panels with the values that documents hold."""
    staged = stage_tables({"co2_current": ingest_co2_panel(_current_facts(co2, S.CO2_INGEST_SCHEMA, _CO2_COLUMNS)),
                           "energy_current": ingest_energy_panel(
                               _current_facts(energy, S.ENERGY_INGEST_SCHEMA, _ENERGY_COLUMNS))}, staging_dir)
    return staged["co2_current"], staged["energy_current"]


def documents_from_inputs(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame,
                          staging_dir: str | None = None) -> DataFrame:
    """Build the country documents from the raw panels and the region map.

    Each panel's current rows feed two child tables (its facts and the GDP
    entries), so they are staged once under ``staging_dir`` (by default a
    fresh folder under the shared checkpoint root): the whole-row distinct and
    the newest-release join run once per panel instead of once per child
    table, and the builders read the staged copies with only the columns they
    need.  The staging write runs when this is called.
    """
    spark = raw_co2.sparkSession
    current = stage_document_facts(raw_co2, raw_energy, staging_dir or scratch_path(spark, "document-staging"))
    return documents_from_current(TB.build_countries(raw_co2, raw_energy, region_map), region_map, *current)


def documents_from_current(countries: DataFrame, region_map: DataFrame, co2_cur: DataFrame,
                           energy_cur: DataFrame) -> DataFrame:
    """The documents of ``countries`` from the current rows of both panels."""
    lookups = TB.build_lookups(countries.sparkSession)
    return build_country_documents(
        countries,
        TB.build_regions(region_map),
        extract_emissions(TB.build_pollutant_emissions(co2_cur), lookups),
        extract_energy(TB.build_energy_activity(energy_cur), lookups),
        TB.build_gdp(co2_cur, energy_cur),
    )


# ---------------------------------------------------------------------------
# Reports over stored documents
# ---------------------------------------------------------------------------


def doc_emission_trend(docs: DataFrame, doc_id: str = "UWFL", first_year: int = 2000,
                       last_year: int = 2020) -> DataFrame:
    """One document's emissions by year and source over an inclusive range."""
    one = docs.where(F.col("_id") == doc_id)
    rows = one.select(F.inline(F.filter("emissoes", lambda e: e["ano"].between(first_year, last_year))))
    return (rows.groupBy("ano", "fonte_poluente").agg(F.sum("emissao").alias("total_emissao"))
            .orderBy("ano", "fonte_poluente"))


def _year_emissions(docs: DataFrame, year: int, *carry: Column) -> DataFrame:
    return docs.select(*carry, F.inline(F.filter("emissoes", lambda e: e["ano"] == year)))


def doc_top_emitters(docs: DataFrame, year: int = 2020, k: int = 5) -> DataFrame:
    """The k country names with the largest emission totals in one year."""
    rows = _year_emissions(docs, year, F.col("nome").alias("pais"))
    return (rows.groupBy("pais").agg(F.sum("emissao").alias("total_emissao"))
            .orderBy(F.desc_nulls_last("total_emissao"), F.asc("pais")).limit(k))


def _bucket_sum(in_bucket: Column, value: Column) -> Column:
    """Sum of the bucket's values, 0 when it has none or only nulls."""
    return F.coalesce(F.sum(F.when(in_bucket, value)), F.lit(0.0))


def doc_energy_mix(docs: DataFrame, year: int = 2020, k: int = 10) -> DataFrame:
    """The k country names with the most renewable consumption in one year,
    with their fossil consumption."""
    rows = docs.select(F.col("nome").alias("pais"),
                       F.inline(F.filter("energia", lambda e: e["ano"] == year)))
    src, cons = F.col("fonte_energia"), F.col("consumo")
    return (rows.groupBy("pais")
            .agg(_bucket_sum(src.isin(*S.RENEWABLE_SOURCES), cons).alias("consumo_renovavel"),
                 _bucket_sum(src.isin(*S.FOSSIL_SOURCES), cons).alias("consumo_nao_renovavel"))
            .orderBy(F.desc("consumo_renovavel"), F.asc("pais")).limit(k))


def doc_emissions_by_region(docs: DataFrame, year: int = 2020) -> DataFrame:
    """Total emissions per embedded region name in one year; documents without
    a region name form one group with a null name."""
    rows = _year_emissions(docs, year, F.col("regiao.nome").alias("regiao"))
    return (rows.groupBy("regiao").agg(F.sum("emissao").alias("total_emissao"))
            .orderBy(F.desc_nulls_last("total_emissao"), F.asc_nulls_last("regiao")))


def doc_emission_reduction(docs: DataFrame, base_year: int = 2010, target_year: int = 2020,
                           k: int = 5) -> DataFrame:
    """The k country names whose emissions fell most from the base to the target year."""
    rows = docs.select(F.col("nome").alias("pais"),
                       F.inline(F.filter("emissoes", lambda e: e["ano"].isin(base_year, target_year))))
    e, ano = F.col("emissao"), F.col("ano")
    sums = (rows.groupBy("pais")
            .agg(F.sum(F.when(ano == base_year, e)).alias("base"),
                 F.sum(F.when(ano == target_year, e)).alias("target"))
            .where(F.col("base").isNotNull() & F.col("target").isNotNull()
                   & (F.col("target") < F.col("base"))))
    return (sums.select("pais", F.col("base").alias(f"emissao_{base_year}"),
                        F.col("target").alias(f"emissao_{target_year}"),
                        (F.col("target") - F.col("base")).alias("reducao_emissao"))
            .orderBy(F.asc("reducao_emissao"), F.asc("pais")).limit(k))


def document_emission_series(docs: DataFrame) -> DataFrame:
    """Each country name's yearly emission totals as one array sorted by year.

    Totals are reduced to one row per (name, year) before collecting, so an
    array holds one element per year however many documents share the name.
    """
    rows = docs.select(F.col("nome").alias("pais"), F.inline("emissoes"))
    yearly = rows.groupBy("pais", "ano").agg(F.sum("emissao").alias("total_emissao"))
    return yearly.groupBy("pais").agg(
        F.array_sort(F.collect_list(F.struct("ano", "total_emissao"))).alias("series"))


def document_region_series(docs: DataFrame) -> DataFrame:
    """Yearly emission totals per embedded region name, from the documents alone.

    The grouping is partial-aggregated before its shuffle, so a region holding
    most documents still sends one row per (region, year) from each task.
    """
    rows = docs.select(F.col("regiao.nome").alias("regiao"), F.inline("emissoes"))
    return (rows.groupBy("regiao", "ano").agg(F.sum("emissao").alias("total_emissao"))
            .orderBy(F.asc_nulls_last("regiao"), F.asc_nulls_last("ano")))


def document_lookup(docs: DataFrame, doc_id: str = "UWFL") -> DataFrame:
    """The stored document with this exact _id (the filter reaches the Parquet scan)."""
    return docs.where(F.col("_id") == doc_id)


def _size(col: str) -> Column:
    return F.coalesce(F.size(F.col(col)), F.lit(0)).cast("int")


def document_profile(docs: DataFrame) -> DataFrame:
    """Name, embedded region name and the three array sizes of every document."""
    return docs.select("_id", "nome", F.col("regiao.nome").alias("regiao_nome"),
                       _size("emissoes").alias("n_emissoes"), _size("energia").alias("n_energia"),
                       _size("pib").alias("n_pib"))


def count_documents(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n_documents"))


def document_unnest(docs: DataFrame) -> DataFrame:
    """One row per emissions element of every document; empty arrays give none."""
    return docs.select("_id", "nome", F.inline("emissoes"))


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "country_docs")


def _pollutant_lookups(spark: SparkSession, data_dir: str):
    co2_cur = current_co2(read_input(spark, data_dir, "co2_panel"))
    return TB.build_pollutant_emissions(co2_cur), TB.build_lookups(spark)


def extract_emissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pollutant, lookups = _pollutant_lookups(spark, data_dir)
    return extract_emissions(pollutant, lookups)


def extract_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    energy_cur = current_energy(read_input(spark, data_dir, "energy_panel"))
    return extract_energy(TB.build_energy_activity(energy_cur), TB.build_lookups(spark))


def build_country_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents_from_inputs(read_input(spark, data_dir, "co2_panel"),
                                 read_input(spark, data_dir, "energy_panel"),
                                 read_input(spark, data_dir, "region_map"))


def doc_emission_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_emission_trend(_docs(spark, data_dir))


def doc_top_emitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_top_emitters(_docs(spark, data_dir))


def doc_energy_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_energy_mix(_docs(spark, data_dir))


def doc_emissions_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_emissions_by_region(_docs(spark, data_dir))


def doc_emission_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_emission_reduction(_docs(spark, data_dir))


def document_emission_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_emission_series(_docs(spark, data_dir))


def document_region_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_region_series(_docs(spark, data_dir))


def document_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_lookup(_docs(spark, data_dir))


def document_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_profile(_docs(spark, data_dir))


def count_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_documents(_docs(spark, data_dir))


def document_unnest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_unnest(_docs(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements (views: co2_panel, energy_panel, region_map, country_docs)
# ---------------------------------------------------------------------------

_W = TB.WAREHOUSE_CTES
_RENEWABLE = ", ".join(f"'{n}'" for n in S.RENEWABLE_SOURCES)
_FOSSIL = ", ".join(f"'{n}'" for n in S.FOSSIL_SOURCES)

EXTRACT_EMISSIONS_SQL = f"""WITH {_W}
SELECT p.iso_code, p.ano, p.emissao, p.fonte_poluente_id, n.fonte_poluente
FROM pollutant p JOIN pollutant_names n USING (fonte_poluente_id)"""

EXTRACT_ENERGY_SQL = f"""WITH {_W}
SELECT a.iso_code, a.ano, a.consumo, a.fonte_energia_id, n.fonte_energia
FROM activity a JOIN energy_names n USING (fonte_energia_id)"""

BUILD_COUNTRY_DOCUMENTS_SQL = f"""WITH {_W},
gdp AS (
  SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
  UNION
  SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL),
e AS (SELECT p.iso_code, list({{'ano': p.ano, 'fonte_poluente': n.fonte_poluente, 'emissao': p.emissao}}
                              ORDER BY p.ano, n.fonte_poluente, p.emissao) AS emissoes
      FROM pollutant p JOIN pollutant_names n USING (fonte_poluente_id) GROUP BY p.iso_code),
g AS (SELECT a.iso_code, list({{'ano': a.ano, 'fonte_energia': n.fonte_energia, 'consumo': a.consumo}}
                              ORDER BY a.ano, n.fonte_energia, a.consumo) AS energia
      FROM activity a JOIN energy_names n USING (fonte_energia_id) GROUP BY a.iso_code),
b AS (SELECT iso_code, list({{'ano': ano, 'pib': pib}} ORDER BY ano, pib) AS pib FROM gdp GROUP BY iso_code)
SELECT c.iso_code AS _id, c.nome,
       {{'regiao_code': c.regiao_code, 'nome': coalesce(r.nome, 'World')}} AS regiao,
       coalesce(e.emissoes, []) AS emissoes, coalesce(g.energia, []) AS energia, coalesce(b.pib, []) AS pib
FROM countries c LEFT JOIN regions r ON r.regiao_code = c.regiao_code
LEFT JOIN e ON e.iso_code = c.iso_code LEFT JOIN g ON g.iso_code = c.iso_code
LEFT JOIN b ON b.iso_code = c.iso_code"""

_EMISSION_ELEMENTS = """
elements AS (
  SELECT d._id, d.nome, d.regiao.nome AS regiao, u.e.ano AS ano, u.e.fonte_poluente AS fonte_poluente,
         u.e.emissao AS emissao
  FROM country_docs d, unnest(d.emissoes) AS u(e))"""

_ENERGY_ELEMENTS = """
energy_elements AS (
  SELECT d.nome, u.e.ano AS ano, u.e.fonte_energia AS fonte_energia, u.e.consumo AS consumo
  FROM country_docs d, unnest(d.energia) AS u(e))"""

DOC_EMISSION_TREND_SQL = f"""WITH {_EMISSION_ELEMENTS}
SELECT ano, fonte_poluente, sum(emissao) AS total_emissao FROM elements
WHERE _id = 'UWFL' AND ano BETWEEN 2000 AND 2020
GROUP BY ano, fonte_poluente ORDER BY ano, fonte_poluente"""

DOC_TOP_EMITTERS_SQL = f"""WITH {_EMISSION_ELEMENTS}
SELECT nome AS pais, sum(emissao) AS total_emissao FROM elements WHERE ano = 2020
GROUP BY nome ORDER BY total_emissao DESC NULLS LAST, pais LIMIT 5"""

DOC_ENERGY_MIX_SQL = f"""WITH {_ENERGY_ELEMENTS}
SELECT nome AS pais,
       coalesce(sum(consumo) FILTER (WHERE fonte_energia IN ({_RENEWABLE})), 0.0) AS consumo_renovavel,
       coalesce(sum(consumo) FILTER (WHERE fonte_energia IN ({_FOSSIL})), 0.0) AS consumo_nao_renovavel
FROM energy_elements WHERE ano = 2020
GROUP BY nome ORDER BY consumo_renovavel DESC, pais LIMIT 10"""

DOC_EMISSIONS_BY_REGION_SQL = f"""WITH {_EMISSION_ELEMENTS}
SELECT regiao, sum(emissao) AS total_emissao FROM elements WHERE ano = 2020
GROUP BY regiao ORDER BY total_emissao DESC NULLS LAST, regiao NULLS LAST"""

DOC_EMISSION_REDUCTION_SQL = f"""WITH {_EMISSION_ELEMENTS},
sums AS (SELECT nome AS pais, sum(emissao) FILTER (WHERE ano = 2010) AS base,
                sum(emissao) FILTER (WHERE ano = 2020) AS target
         FROM elements WHERE ano IN (2010, 2020) GROUP BY nome)
SELECT pais, base AS emissao_2010, target AS emissao_2020, target - base AS reducao_emissao
FROM sums WHERE base IS NOT NULL AND target IS NOT NULL AND target < base
ORDER BY reducao_emissao, pais LIMIT 5"""

DOCUMENT_EMISSION_SERIES_SQL = f"""WITH {_EMISSION_ELEMENTS},
yearly AS (SELECT nome AS pais, ano, sum(emissao) AS total_emissao FROM elements GROUP BY nome, ano)
SELECT pais, list({{'ano': ano, 'total_emissao': total_emissao}} ORDER BY ano) AS series
FROM yearly GROUP BY pais"""

DOCUMENT_REGION_SERIES_SQL = f"""WITH {_EMISSION_ELEMENTS}
SELECT regiao, ano, sum(emissao) AS total_emissao FROM elements
GROUP BY regiao, ano ORDER BY regiao NULLS LAST, ano NULLS LAST"""

DOCUMENT_LOOKUP_SQL = "SELECT * FROM country_docs WHERE _id = 'UWFL'"

DOCUMENT_PROFILE_SQL = """
SELECT _id, nome, regiao.nome AS regiao_nome, CAST(len(emissoes) AS INTEGER) AS n_emissoes,
       CAST(len(energia) AS INTEGER) AS n_energia, CAST(len(pib) AS INTEGER) AS n_pib
FROM country_docs"""

COUNT_ROWS_SQL = "SELECT count(*) AS n_documents FROM country_docs"

DOCUMENT_UNNEST_SQL = f"""WITH {_EMISSION_ELEMENTS}
SELECT _id, nome, ano, fonte_poluente, emissao FROM elements"""

DOCUMENT_SINK_SQL = "SELECT _id, nome, regiao, emissoes, energia, pib FROM country_docs"
