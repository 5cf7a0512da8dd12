"""The warehouse schema, fixed lookups and raw-panel column mappings as plain data.

Builders, constraint checks, exports and tests all read these definitions, so a
table's columns, keys and limits are declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """Stored layout: tables keyed by year are partitioned by it, so a
        year filter reads one directory."""
        return ("ano",) if "ano" in self.column_names else ()

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limited_columns(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _fk_country() -> ForeignKey:
    return ForeignKey(("iso_code",), "paises", ("iso_code",))


def _fk_gas() -> ForeignKey:
    return ForeignKey(("gas_id",), "gases", ("gas_id",))


# The 13 warehouse tables, columns in declaration order.  Primary-key columns are
# not nullable; string limits are in characters.
WAREHOUSE_TABLES: tuple[Table, ...] = (
    Table("regiao",
          (Column("regiao_code", S, False, 4), Column("nome", S, False, 50)),
          ("regiao_code",)),
    Table("tipo_gases",
          (Column("tipo_gases_id", I, False), Column("nome", S, False, 50)),
          ("tipo_gases_id",)),
    Table("paises",
          (Column("iso_code", S, False, 4), Column("regiao_code", S, False, 4),
           Column("nome", S, False, 50)),
          ("iso_code",),
          (ForeignKey(("regiao_code",), "regiao", ("regiao_code",)),)),
    Table("gases",
          (Column("gas_id", I, False), Column("tipo_gas_id", I, False), Column("nome", S, False)),
          ("gas_id",),
          (ForeignKey(("tipo_gas_id",), "tipo_gases", ("tipo_gases_id",)),)),
    Table("demografia",
          (Column("iso_code", S, False, 4), Column("ano", I, False), Column("populacao", L)),
          ("iso_code", "ano"),
          (_fk_country(),)),
    Table("indicadores_economicos",
          (Column("iso_code", S, False, 4), Column("ano", I, False), Column("pib", D)),
          ("iso_code", "ano"),
          (_fk_country(),)),
    Table("emissao_total_ghg",
          (Column("iso_code", S, False, 4), Column("ano", I, False), Column("total_ghg", D),
           Column("total_ghg_excluding_lucf", D)),
          ("iso_code", "ano"),
          (_fk_country(),)),
    Table("mudanca_temperatura",
          (Column("iso_code", S, False, 4), Column("gas_id", I, False), Column("ano", I, False),
           Column("mudanca_temp", D)),
          ("iso_code", "gas_id", "ano"),
          (_fk_country(), _fk_gas())),
    Table("emissao_comercio",
          (Column("iso_code", S, False), Column("gas_id", I, False), Column("ano", I, False),
           Column("comercio_co2", D), Column("consumo_co2", D)),
          ("iso_code", "gas_id", "ano"),
          (_fk_country(), _fk_gas())),
    Table("fontes_energia",
          (Column("fonte_energia_id", I, False), Column("nome", S, True, 50)),
          ("fonte_energia_id",)),
    Table("fontes_poluente",
          (Column("fonte_poluente_id", I, False), Column("nome", S, True, 50)),
          ("fonte_poluente_id",)),
    Table("atividades_energia",
          (Column("iso_code", S, False, 4), Column("fonte_energia_id", I, False),
           Column("ano", I, False), Column("producao", D), Column("geracao", D), Column("consumo", D)),
          ("iso_code", "fonte_energia_id", "ano"),
          (_fk_country(), ForeignKey(("fonte_energia_id",), "fontes_energia", ("fonte_energia_id",)))),
    Table("emissao_poluentes",
          (Column("iso_code", S, False, 50), Column("gas_id", I, False),
           Column("fonte_poluente_id", I, False), Column("ano", I, False),
           Column("emissao", D), Column("emissao_cumulativa", D)),
          ("iso_code", "gas_id", "fonte_poluente_id", "ano"),
          (_fk_country(), _fk_gas(),
           ForeignKey(("fonte_poluente_id",), "fontes_poluente", ("fonte_poluente_id",)))),
)

TABLES: dict[str, Table] = {t.name: t for t in WAREHOUSE_TABLES}

# Parents first, so a loader that enforces references can follow this order.
LOAD_ORDER: tuple[str, ...] = tuple(t.name for t in WAREHOUSE_TABLES)

# Fixed lookups.  Gas type: (tipo_gases_id, nome).
GAS_TYPES: tuple[tuple[int, str], ...] = ((1, "Greenhouse Gas"),)

# Gases: (gas_id, tipo_gas_id, nome).
GASES: tuple[tuple[int, int, str], ...] = (
    (1, 1, "CO2"),
    (2, 1, "Methane"),
    (3, 1, "Nitrous Oxide"),
)

CO2_GAS_ID = 1

# Pollutant sources: (fonte_poluente_id, nome, annual column, cumulative column).
# "Land Use Change" deliberately reads the total including land use, and the
# "Other Industry" pair is irregular (its running total is cumulative_other_co2).
POLLUTANT_SOURCES: tuple[tuple[int, str, str, str], ...] = (
    (1, "Cement", "cement_co2", "cumulative_cement_co2"),
    (2, "Coal", "coal_co2", "cumulative_coal_co2"),
    (3, "Oil", "oil_co2", "cumulative_oil_co2"),
    (4, "Gas", "gas_co2", "cumulative_gas_co2"),
    (5, "Flaring", "flaring_co2", "cumulative_flaring_co2"),
    (6, "Other Industry", "other_industry_co2", "cumulative_other_co2"),
    (7, "Land Use Change", "co2_including_luc", "cumulative_co2_including_luc"),
)

# Energy sources: (fonte_energia_id, nome, column prefix, has a production column).
ENERGY_SOURCES: tuple[tuple[int, str, str, bool], ...] = (
    (1, "Biofuel", "biofuel", False),
    (2, "Coal", "coal", True),
    (3, "Gas", "gas", True),
    (4, "Hydro", "hydro", False),
    (5, "Nuclear", "nuclear", False),
    (6, "Oil", "oil", True),
    (7, "Solar", "solar", False),
    (8, "Wind", "wind", False),
    (9, "Other Renewables", "other_renewable", False),
)

# Energy-mix buckets by source name; Nuclear and Other Renewables are in neither.
RENEWABLE_SOURCES: tuple[str, ...] = ("Hydro", "Solar", "Wind", "Biofuel")
FOSSIL_SOURCES: tuple[str, ...] = ("Coal", "Oil", "Gas")

# Region given to countries that the region map does not place.
DEFAULT_REGION: tuple[str, str] = ("WLD", "World")

# Raw panel columns used by the jobs, in output order.
PANEL_KEY_COLUMNS: tuple[str, ...] = ("country", "iso_code", "year")
CO2_MEASURES: tuple[str, ...] = (
    "population", "gdp",
    "cement_co2", "cumulative_cement_co2", "coal_co2", "cumulative_coal_co2",
    "oil_co2", "cumulative_oil_co2", "gas_co2", "cumulative_gas_co2",
    "flaring_co2", "cumulative_flaring_co2", "other_industry_co2", "cumulative_other_co2",
    "co2_including_luc", "cumulative_co2_including_luc",
    "total_ghg", "total_ghg_excluding_lucf", "trade_co2", "consumption_co2",
)
ENERGY_REQUIRED: tuple[str, ...] = ("country", "iso_code", "year", "population", "gdp", "released_at")


def energy_consumption_column(prefix: str) -> str:
    return f"{prefix}_consumption"


def energy_electricity_column(prefix: str) -> str:
    return f"{prefix}_electricity"


def energy_production_column(prefix: str) -> str:
    return f"{prefix}_production"


ENERGY_MEASURES: tuple[str, ...] = (
    *(energy_consumption_column(p) for _, _, p, _ in ENERGY_SOURCES),
    *(energy_electricity_column(p) for _, _, p, _ in ENERGY_SOURCES),
    *(energy_production_column(p) for _, _, p, has in ENERGY_SOURCES if has),
)

CO2_INGEST_SCHEMA = T.StructType(
    [T.StructField("country", S), T.StructField("iso_code", S), T.StructField("year", I)]
    + [T.StructField(c, D) for c in CO2_MEASURES]
    + [T.StructField("released_at", T.TimestampNTZType())]
)

ENERGY_INGEST_SCHEMA = T.StructType(
    [T.StructField("country", S), T.StructField("iso_code", S), T.StructField("year", I),
     T.StructField("population", D), T.StructField("gdp", D)]
    + [T.StructField(c, D) for c in ENERGY_MEASURES]
    + [T.StructField("released_at", T.TimestampNTZType())]
)

# The nested country document.
EMISSION_ELEMENT = T.StructType([
    T.StructField("ano", I), T.StructField("fonte_poluente", S), T.StructField("emissao", D)])
ENERGY_ELEMENT = T.StructType([
    T.StructField("ano", I), T.StructField("fonte_energia", S), T.StructField("consumo", D)])
GDP_ELEMENT = T.StructType([T.StructField("ano", I), T.StructField("pib", D)])
REGION_STRUCT = T.StructType([T.StructField("regiao_code", S), T.StructField("nome", S)])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", S),
    T.StructField("nome", S),
    T.StructField("regiao", REGION_STRUCT),
    T.StructField("emissoes", T.ArrayType(EMISSION_ELEMENT)),
    T.StructField("energia", T.ArrayType(ENERGY_ELEMENT)),
    T.StructField("pib", T.ArrayType(GDP_ELEMENT)),
])
