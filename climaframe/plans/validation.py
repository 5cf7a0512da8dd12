"""Warehouse constraint checks: keys, references, not-null columns, string limits.

A Parquet warehouse enforces none of these itself, so every refresh runs them
before it writes.  The full report is one Spark job: all primary keys are
counted in one grouped aggregate, references to the same parent share one
anti-join, and not-null and length checks of a table share one scan.  Keys
are aggregated (partially, map-side) before any join.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import literal_table
from climaframe.operators.quality import duplicate_keys, orphan_keys
from climaframe.plans import tables as TB
from climaframe.session import scratch_path
from climaframe.sources.panels import current_co2, current_energy, read_input

REPORT_SCHEMA = "check string, table_name string, columns string, violations bigint"


def build_warehouse_tables(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame,
                           co2_cur: DataFrame | None = None,
                           energy_cur: DataFrame | None = None) -> dict[str, DataFrame]:
    """All 13 tables, in load order, with their declared column order and types.

    Pass ``co2_cur`` / ``energy_cur`` to reuse already materialized current panels.
    """
    spark = raw_co2.sparkSession
    co2_cur = co2_cur if co2_cur is not None else current_co2(raw_co2)
    energy_cur = energy_cur if energy_cur is not None else current_energy(raw_energy)
    built = {
        "regiao": TB.build_regions(region_map),
        "paises": TB.build_countries(raw_co2, raw_energy, region_map),
        **TB.build_lookups(spark),
        "demografia": TB.build_population(co2_cur, energy_cur),
        "indicadores_economicos": TB.build_gdp(co2_cur, energy_cur),
        "emissao_total_ghg": TB.build_ghg_totals(co2_cur),
        "mudanca_temperatura": TB.empty_table(spark, "mudanca_temperatura"),
        "emissao_comercio": TB.build_trade_emissions(co2_cur),
        "atividades_energia": TB.build_energy_activity(energy_cur),
        "emissao_poluentes": TB.build_pollutant_emissions(co2_cur),
    }
    return {t.name: built[t.name].select(*[F.col(c.name).cast(c.dtype) for c in t.columns])
            for t in S.WAREHOUSE_TABLES}


def _primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, violations) for every table: rows whose key occurs more than once.

    Each table is grouped by its own typed key columns; only the counts are united.
    """
    counts = [tables[t.name].groupBy(*t.primary_key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .agg(F.sum("n").alias("violations")).select(F.lit(t.name).alias("table_name"), "violations")
              for t in S.WAREHOUSE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, columns, violations): child rows whose non-null key has no parent.

    References to the same parent key are checked together: the child keys of
    all referencing tables are counted per (table, key) first, then one
    anti-join against the parent's distinct keys finds the orphans.
    """
    by_parent: dict[tuple, list] = {}
    for t in S.WAREHOUSE_TABLES:
        for fk in t.foreign_keys:
            by_parent.setdefault((fk.parent, fk.parent_columns), []).append((t.name, fk.columns))
    results = None
    for (parent, parent_cols), children in by_parent.items():
        child_keys = None
        for table, cols in children:
            not_null = F.lit(True)
            for c in cols:
                not_null = not_null & F.col(c).isNotNull()
            part = (tables[table].where(not_null)
                    .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
                            *[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]))
            child_keys = part if child_keys is None else child_keys.unionByName(part)
        key_cols = [f"_k{i}" for i in range(len(parent_cols))]
        counts = child_keys.groupBy("table_name", "columns", *key_cols).agg(F.count(F.lit(1)).alias("n"))
        parent_keys = tables[parent].select(*[F.col(p).alias(k) for p, k in zip(parent_cols, key_cols)]).distinct()
        orphans = counts.join(parent_keys, key_cols, "left_anti")
        part = orphans.groupBy("table_name", "columns").agg(F.sum("n").alias("violations"))
        results = part if results is None else results.unionByName(part)
    return results


def _cell_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(check, table_name, columns, violations) for not-null and length checks,
    one scan per table."""
    parts = []
    for t in S.WAREHOUSE_TABLES:
        checks = ([("not_null", c, F.count_if(F.col(c).isNull())) for c in t.not_null_columns]
                  + [("domain", c.name, F.count_if(F.length(F.col(c.name)) > c.max_length))
                     for c in t.limited_columns])
        if not checks:
            continue
        aliases = [f"_{i}" for i in range(len(checks))]
        wide = tables[t.name].agg(*[expr.alias(a) for (_, _, expr), a in zip(checks, aliases)])
        labels = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(col).alias("columns"),
                                    F.col(a).alias("violations"))
                           for (check, col, _), a in zip(checks, aliases)])
        parts.append(wide.select(F.lit(t.name).alias("table_name"), F.inline(labels)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", "table_name", "columns", "violations")


def declared_constraints(spark) -> DataFrame:
    """Every declared constraint as (check, table_name, columns), in schema order."""
    rows = []
    for t in S.WAREHOUSE_TABLES:
        rows.append(("primary_key", t.name, ",".join(t.primary_key)))
        rows.extend(("foreign_key", t.name, ",".join(fk.columns)) for fk in t.foreign_keys)
        rows.extend(("not_null", t.name, c) for c in t.not_null_columns)
        rows.extend(("domain", t.name, c.name) for c in t.limited_columns)
    return literal_table(spark, T.StructType.fromDDL("check string, table_name string, columns string"), rows)


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint (check, table_name, columns, violations).

    * primary_key: rows whose key value occurs more than once, all copies counted;
    * foreign_key: child rows whose non-null key equals no parent key;
    * not_null: null cells of a required column;
    * domain: non-null strings longer than the column's limit, in characters.

    Constraints without violations are reported with 0.
    """
    spark = next(iter(tables.values())).sparkSession
    pk = _primary_key_violations(tables).select(
        F.lit("primary_key").alias("check"), "table_name",
        F.col("table_name").alias("_t"), "violations")
    pk_cols = literal_table(spark, T.StructType.fromDDL("_t string, columns string"),
                            [(t.name, ",".join(t.primary_key)) for t in S.WAREHOUSE_TABLES])
    pk = pk.join(F.broadcast(pk_cols), "_t").select("check", "table_name", "columns", "violations")
    fk = _foreign_key_violations(tables).select(F.lit("foreign_key").alias("check"), "table_name",
                                                "columns", "violations")
    found = pk.unionByName(fk).unionByName(_cell_violations(tables))
    # The declared list is fixed by the schema (a few dozen rows), so it is broadcast.
    return (declared_constraints(spark)
            .join(F.broadcast(found), ["check", "table_name", "columns"], "left")
            .select("check", "table_name", "columns",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")))


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column."""
    return (_cell_violations(tables).where(F.col("check") == "not_null")
            .select("table_name", F.col("columns").alias("column_name"), F.col("violations").alias("nulls")))


def domain_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long strings of every length-limited column."""
    limits = F.create_map(*[x for t in S.WAREHOUSE_TABLES for c in t.limited_columns
                            for x in (F.lit(f"{t.name}.{c.name}"), F.lit(c.max_length))])
    return (_cell_violations(tables).where(F.col("check") == "domain")
            .select("table_name", F.col("columns").alias("column_name"),
                    limits[F.concat_ws(".", "table_name", "columns")].cast("int").alias("max_length"),
                    "violations"))


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return (read_input(spark, data_dir, "co2_panel"), read_input(spark, data_dir, "energy_panel"),
            read_input(spark, data_dir, "region_map"))


def staged_warehouse_tables(spark: SparkSession, data_dir: str,
                            names: Collection[str] | None = None) -> dict[str, DataFrame]:
    """Build the 13 tables and stage those that are read more than once (``names``, default
    all) under the shared checkpoint folder, so checks don't rebuild them."""
    from climaframe.plans.warehouse import materialize_warehouse

    return materialize_warehouse(*_inputs(spark, data_dir), scratch_path(spark, "validation-tables"), names)


def warehouse_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_report(staged_warehouse_tables(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_null_report(staged_warehouse_tables(spark, data_dir, ()))


def check_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_report(staged_warehouse_tables(spark, data_dir, ()))


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (iso_code, ano) keys of the GDP table, where disagreeing panels break the key."""
    co2, energy, _ = _inputs(spark, data_dir)
    return duplicate_keys(TB.build_gdp(current_co2(co2), current_energy(energy)), ["iso_code", "ano"])


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant fact codes with no country row (fact codes uncut, country codes cut)."""
    co2, energy, region_map = _inputs(spark, data_dir)
    return orphan_keys(TB.build_pollutant_emissions(current_co2(co2)), ["iso_code"],
                       TB.build_countries(co2, energy, region_map), ["iso_code"])


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

_W = TB.WAREHOUSE_CTES

CHECK_PRIMARY_KEY_SQL = f"""WITH {_W},
gdp AS (
  SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
  UNION
  SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL)
SELECT iso_code, ano, count(*) AS n FROM gdp GROUP BY iso_code, ano HAVING count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = f"""WITH {_W}
SELECT p.iso_code, count(*) AS n FROM pollutant p
WHERE p.iso_code IS NOT NULL AND p.iso_code NOT IN (SELECT iso_code FROM countries)
GROUP BY p.iso_code"""


def warehouse_table_ctes() -> str:
    """DuckDB statements of the 13 built tables, as one WITH list over the raw inputs."""
    gas_types = ", ".join(f"({i}, '{n}')" for i, n in S.GAS_TYPES)
    gases = ", ".join(f"({i}, {t}, '{n}')" for i, t, n in S.GASES)
    tables = {
        "regiao": "SELECT regiao_code, nome FROM regions",
        "paises": "SELECT iso_code, regiao_code, nome FROM countries",
        "tipo_gases": f"SELECT * FROM (VALUES {gas_types}) v(tipo_gases_id, nome)",
        "gases": f"SELECT * FROM (VALUES {gases}) v(gas_id, tipo_gas_id, nome)",
        "demografia": """SELECT iso_code, ano, CAST(round_even(avg(population), 0) AS BIGINT) AS populacao
            FROM (SELECT iso_code, year AS ano, population FROM co2_cur WHERE population IS NOT NULL
                  UNION ALL
                  SELECT iso_code, year AS ano, population FROM energy_cur WHERE population IS NOT NULL)
            GROUP BY iso_code, ano""",
        "indicadores_economicos": """SELECT iso_code, year AS ano, gdp AS pib FROM co2_cur WHERE gdp IS NOT NULL
            UNION SELECT iso_code, year AS ano, gdp AS pib FROM energy_cur WHERE gdp IS NOT NULL""",
        "emissao_total_ghg": """SELECT iso_code, year AS ano, total_ghg, total_ghg_excluding_lucf FROM co2_cur
            WHERE total_ghg IS NOT NULL OR total_ghg_excluding_lucf IS NOT NULL""",
        "mudanca_temperatura": """SELECT NULL::VARCHAR AS iso_code, NULL::INTEGER AS gas_id,
            NULL::INTEGER AS ano, NULL::DOUBLE AS mudanca_temp WHERE false""",
        "emissao_comercio": """SELECT iso_code, 1 AS gas_id, year AS ano, trade_co2 AS comercio_co2,
            consumption_co2 AS consumo_co2 FROM co2_cur
            WHERE trade_co2 IS NOT NULL OR consumption_co2 IS NOT NULL""",
        "fontes_energia": "SELECT fonte_energia_id, fonte_energia AS nome FROM energy_names",
        "fontes_poluente": "SELECT fonte_poluente_id, fonte_poluente AS nome FROM pollutant_names",
        "atividades_energia": "SELECT * FROM activity",
        "emissao_poluentes": "SELECT * FROM pollutant",
    }
    built = ",\n".join(f"t_{name} AS ({sql})" for name, sql in tables.items())
    return f"{TB.WAREHOUSE_CTES},\n{built}"


def _constraint_selects() -> list[str]:
    selects = []
    for t in S.WAREHOUSE_TABLES:
        pk = ", ".join(t.primary_key)
        selects.append(
            f"SELECT 'primary_key' AS \"check\", '{t.name}' AS table_name, '{','.join(t.primary_key)}' AS columns, "
            f"coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM t_{t.name} GROUP BY {pk} "
            f"HAVING count(*) > 1)), 0)::BIGINT AS violations")
        for fk in t.foreign_keys:
            child_nn = " AND ".join(f"c.{c} IS NOT NULL" for c in fk.columns)
            match = " AND ".join(f"p.{pc} = c.{c}" for c, pc in zip(fk.columns, fk.parent_columns))
            selects.append(
                f"SELECT 'foreign_key', '{t.name}', '{','.join(fk.columns)}', "
                f"(SELECT count(*) FROM t_{t.name} c WHERE {child_nn} AND NOT EXISTS "
                f"(SELECT 1 FROM t_{fk.parent} p WHERE {match}))::BIGINT")
        for c in t.not_null_columns:
            selects.append(f"SELECT 'not_null', '{t.name}', '{c}', "
                           f"(SELECT count(*) FROM t_{t.name} WHERE {c} IS NULL)::BIGINT")
        for c in t.limited_columns:
            selects.append(f"SELECT 'domain', '{t.name}', '{c.name}', "
                           f"(SELECT count(*) FROM t_{t.name} WHERE length({c.name}) > {c.max_length})::BIGINT")
    return selects


# Every declared constraint of the built warehouse with its violation count.
WAREHOUSE_VALIDATE_SQL = (f"WITH {warehouse_table_ctes()}\n"
                          + "\nUNION ALL\n".join(_constraint_selects()))

CHECK_NOT_NULL_SQL = f"""SELECT table_name, columns AS column_name, violations AS nulls
FROM ({WAREHOUSE_VALIDATE_SQL}) WHERE "check" = 'not_null'"""

_LIMITS = ", ".join(f"('{t.name}', '{c.name}', {c.max_length})"
                    for t in S.WAREHOUSE_TABLES for c in t.limited_columns)

CHECK_DOMAIN_SQL = f"""SELECT v.table_name, v.columns AS column_name, l.max_length, v.violations
FROM ({WAREHOUSE_VALIDATE_SQL}) v
JOIN (VALUES {_LIMITS}) l(table_name, column_name, max_length)
  ON l.table_name = v.table_name AND l.column_name = v.columns
WHERE v."check" = 'domain'"""

# Per table: rows as built, violations, and whether the refresh writes (no violation anywhere).
WAREHOUSE_REFRESH_SQL = (
    f"WITH {warehouse_table_ctes()},\n"
    f"report AS ({chr(10).join(['UNION ALL ' + s if i else s for i, s in enumerate(_constraint_selects())])}),\n"
    "counts AS (" + " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, count(*) AS rows FROM t_{t.name}" for t in S.WAREHOUSE_TABLES)
    + ")\n"
    "SELECT c.table_name, c.rows::BIGINT AS rows, coalesce(sum(r.violations), 0)::BIGINT AS violations,\n"
    "       (SELECT sum(violations) FROM report) = 0 AS written\n"
    "FROM counts c LEFT JOIN report r ON r.table_name = c.table_name\n"
    "GROUP BY c.table_name, c.rows")
