"""Loading the warehouse from dirty inputs: sound rows are published, the others set aside.

A row is quarantined when it breaks a declared constraint: a null in a required column, an
over-long string, a primary key that another row of its table also has (all copies go), or a
reference to a row that is not published. Tables go parents first, so a quarantined country
takes its facts along, and what is published passes every check.

The keys that break a constraint are gathered first, in aggregates that combine before they shuffle.
They are few as a rule, so Spark broadcasts them to the rows by their measured size; if not, it merges.

Some tables have several rows for a country and year, one for each source. These lie together in the
files, so one small summary for each country and year is shuffled first, and rows only where it
leaves a doubt.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import literal_table
from climaframe.operators.quality import duplicate_keys, orphan_keys
from climaframe.plans.validation import warehouse_table_ctes
from climaframe.plans.warehouse import default_location, inputs, materialize_warehouse
from climaframe.session import scratch_path
from climaframe.sources.files import read_stored, read_table, stage_tables, table_path, write_tables
from climaframe.sources.snapshots import publish_snapshot, read_snapshot

LOAD_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                            *[T.StructField(name, T.LongType()) for name in ("built", "published", "quarantined")]])

COUNTRY_YEAR = ("iso_code", "ano")
# The other derived tables are read straight from the current panels: they need no shuffle, and a copy would be larger.
STAGED_TABLES = ("regiao", "paises", "demografia", "indicadores_economicos")


def load_levels() -> list[list[S.Table]]:
    """The warehouse tables in groups: each group refers only to earlier ones."""
    levels: list[list[S.Table]] = []
    done: set[str] = set()
    while len(done) < len(S.WAREHOUSE_TABLES):
        level = [t for t in S.WAREHOUSE_TABLES if t.name not in done and all(fk.parent in done for fk in t.foreign_keys)]
        levels.append(level)
        done.update(t.name for t in level)
    return levels


def _label(check: str, columns: tuple[str, ...]) -> str:
    return f"{check}({','.join(columns)})"


def _id_columns(table: S.Table) -> list[str]:
    """The key columns that tell rows of one country and year apart, all of them small numbers."""
    return [c for c in table.primary_key if c not in COUNTRY_YEAR] if set(COUNTRY_YEAR) <= set(table.primary_key) else []


def _in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows whose country and year are among ``groups``, a null equal to a null."""
    named = groups.select(*[F.col(c).alias(f"_{c}") for c in COUNTRY_YEAR])
    return rows.join(named, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COUNTRY_YEAR]),
                     "left_semi")


def crowded_groups(table: S.Table, rows: DataFrame) -> DataFrame:
    """Every country and year in which a primary key may be repeated.

    Each row sets the bit of its ids. As many bits as rows mean that all keys differ; fewer may also come
    from two ids that share a bit.
    """
    place = F.pmod(reduce(lambda a, b: a * 16 + b, [F.col(c).cast("long") for c in _id_columns(table)]), F.lit(64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
    return (rows.groupBy(*COUNTRY_YEAR).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
            .where(F.coalesce(F.bit_count("bits"), F.lit(0)) < F.col("n")).select(*COUNTRY_YEAR))


def _broken_keys(table: S.Table, rows: DataFrame, parents: dict[str, DataFrame], crowded: DataFrame | None) -> DataFrame:
    """(label, key columns) of every repeated primary key and every reference without a published parent.

    Repeated keys are looked for in the groups of ``crowded``, if given."""
    repeated = duplicate_keys(rows if crowded is None else _in_groups(rows, crowded), table.primary_key).select(
        F.lit(_label("primary_key", table.primary_key)).alias("label"), *table.primary_key)
    orphans = [orphan_keys(rows, fk.columns, parents[fk.parent], fk.parent_columns).select(
        F.lit(_label("foreign_key", fk.columns)).alias("label"), *fk.columns) for fk in table.foreign_keys]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), orphans, repeated)


def mark_broken(table: S.Table, rows: DataFrame, broken_keys: DataFrame) -> DataFrame:
    """Add ``broken``: the labels of all constraints that each row breaks, in schema order."""
    marked, found = rows, []
    for n, (check, columns) in enumerate([("primary_key", table.primary_key),
                                          *(("foreign_key", fk.columns) for fk in table.foreign_keys)]):
        keys = broken_keys.where(F.col("label") == _label(check, columns)).select(
            *[F.col(c).alias(f"_{n}_{c}") for c in columns], F.lit(_label(check, columns)).alias(f"_broken_{n}"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{n}_{c}")) for c in columns])
        marked = marked.join(keys, same, "left")
        found.append(F.col(f"_broken_{n}"))
    found += [F.when(F.col(c).isNull(), _label("not_null", (c,))) for c in table.not_null_columns]
    found += [F.when(F.length(c.name) > c.max_length, _label("domain", (c.name,))) for c in table.limited_columns]
    return marked.select(*rows.columns, F.array_compact(F.array(*found)).alias("broken"))


def _count(tables: dict[str, DataFrame]) -> dict[str, int]:
    counts = [df.agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    return {row.name: row.n for row in reduce(DataFrame.unionByName, counts).collect()}


def quarantine_load(built: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Publish the sound rows of the 13 built tables as the next version of the warehouse.

    All tables of the version are switched to together, once complete. The other rows are stored
    beside it, see ``read_quarantine``. Returns table_name, built, published and quarantined (rows)
    of every table. ``built`` is read several times, so what takes a shuffle to build should be staged.
    """
    spark, root = next(iter(built.values())).sparkSession, warehouse_dir.rstrip("/")
    version = f"versions/{uuid.uuid4().hex}"
    published: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}
    crowded = stage_tables({t.name: crowded_groups(t, built[t.name]) for t in S.WAREHOUSE_TABLES if _id_columns(t)},
                           scratch_path(spark, "crowded-groups"))
    for level in load_levels():
        keys = stage_tables({t.name: _broken_keys(t, built[t.name], published, crowded.get(t.name)) for t in level},
                            scratch_path(spark, "broken-keys"))
        marked = {t.name: mark_broken(t, built[t.name], keys[t.name]) for t in level}
        write_tables({n: df.where(F.size("broken") == 0).drop("broken") for n, df in marked.items()}, f"{root}/{version}")
        published |= {t.name: read_table(spark, f"{root}/{version}", t.name) for t in level}
        aside |= {n: df.where(F.size("broken") > 0).withColumn("table_name", F.lit(n)) for n, df in marked.items()}
    quarantined = stage_tables(aside, f"{root}/{version}/quarantine")
    counts = [_count(tables) for tables in (built, published, quarantined)]
    publish_snapshot(spark, root, {name: table_path(version, name) for name in S.LOAD_ORDER})
    return literal_table(spark, LOAD_SCHEMA, [(name, *(c[name] for c in counts)) for name in S.LOAD_ORDER])


def read_quarantine(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` that the current version left out, with table_name and ``broken``:
    every constraint that a row breaks, such as ``primary_key(iso_code,ano)``."""
    folder = read_snapshot(spark, warehouse_dir).folders[table].removesuffix(f"/{table}")
    schema = T.StructType([*S.TABLES[table].spark_schema, T.StructField("broken", T.ArrayType(T.StringType())),
                           T.StructField("table_name", T.StringType())])
    return read_stored(spark, f"{warehouse_dir.rstrip('/')}/{folder}/quarantine", table, schema)


def changed_groups(table: S.Table, sides: DataFrame) -> DataFrame:
    """Every country and year whose rows differ between two versions, told by ``_side``, -1 or 1.

    Both versions' 64-bit row digests are added up in two halves, which cannot overflow.
    """
    # The hash skips nulls, so it also takes which columns are null.
    digest = F.xxhash64(*table.column_names, *[F.col(c).isNull() for c in table.column_names])
    halves = {"high": F.shiftright(digest, 32), "low": digest.bitwiseAND(F.lit(0xFFFFFFFF))}
    return (sides.groupBy(*COUNTRY_YEAR).agg(*[F.sum(F.col("_side") * half).alias(n) for n, half in halves.items()])
            .where((F.col("high") != 0) | (F.col("low") != 0)).select(*COUNTRY_YEAR))


def version_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """What a new version changed: each table's rows before and after, added and removed.

    Rows are equal when all columns are, a null equal to a null. Both versions are counted in one
    aggregate for each table; where a country and year has several rows, only of those that changed.
    """
    sides = {name: old[name].withColumn("_side", F.lit(-1)).unionByName(new[name].withColumn("_side", F.lit(1)))
             for name in S.LOAD_ORDER}
    changed = stage_tables({t.name: changed_groups(t, sides[t.name]) for t in S.WAREHOUSE_TABLES if _id_columns(t)},
                           scratch_path(next(iter(new.values())).sparkSession, "changed-groups"))
    before, after = _count(old), _count(new)
    parts = []
    for name, both in sides.items():
        compared = _in_groups(both, changed[name]) if name in changed else both
        rows = compared.groupBy(*S.TABLES[name].column_names).agg(F.sum("_side").alias("more"))
        total = {"added": F.greatest(F.col("more"), F.lit(0)), "removed": F.greatest(-F.col("more"), F.lit(0))}
        parts.append(rows.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(c) for c, value in total.items()])
                     .select(F.lit(name).alias("table_name"), F.lit(before[name]).cast("long").alias("before"),
                             F.lit(after[name]).cast("long").alias("after"), *total))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def load_warehouse(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame, warehouse_dir: str) -> DataFrame:
    """Build the 13 tables from the raw inputs and publish their sound rows; see ``quarantine_load``."""
    staging = scratch_path(raw_co2.sparkSession, "quarantine-load")
    return quarantine_load(materialize_warehouse(raw_co2, raw_energy, region_map, staging, STAGED_TABLES), warehouse_dir)


def warehouse_quarantine_load_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return load_warehouse(*inputs(spark, data_dir), warehouse_dir or default_location(spark, "quarantined-warehouse"))


# ---------------------------------------------------------------------------
# DuckDB statement
# ---------------------------------------------------------------------------


def _published_cte(table: S.Table) -> str:
    """The sound rows of a built table ``t_<name>`` as ``p_<name>``."""
    key = ", ".join(table.primary_key)
    sound = [f"count(*) OVER (PARTITION BY {key}) = 1"]
    sound += [f"{c} IS NOT NULL" for c in table.not_null_columns]
    sound += [f"coalesce(length({c.name}) <= {c.max_length}, true)" for c in table.limited_columns]
    sound += [f"({' OR '.join(f'{c} IS NULL' for c in fk.columns)} OR ({', '.join(fk.columns)}) IN "
              f"(SELECT ({', '.join(fk.parent_columns)}) FROM p_{fk.parent}))" for fk in table.foreign_keys]
    return f"p_{table.name} AS (SELECT * FROM t_{table.name} QUALIFY {' AND '.join(sound)})"


QUARANTINE_LOAD_SQL = (
    f"WITH {warehouse_table_ctes()},\n" + ",\n".join(map(_published_cte, S.WAREHOUSE_TABLES)) + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM t_{n}) AS built, (SELECT count(*) FROM p_{n}) AS published, "
        f"(SELECT count(*) FROM t_{n}) - (SELECT count(*) FROM p_{n}) AS quarantined" for n in S.LOAD_ORDER))
