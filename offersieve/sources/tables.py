"""Declared schemas and readers for the screening inputs.

Supplier files arrive as Parquet tables, one folder per table, with every
sheet cell kept as text. Reading with a declared schema (instead of letting
Spark infer one) keeps a malformed file from silently changing types, and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFER_FILES = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("brand_mode", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

OFFER_LINES = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATALOG_ENTRIES = T.StructType(
    [
        T.StructField("barcode", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("prohibited", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("avg_fq", T.DoubleType()),
        T.StructField("buy_box", T.DoubleType()),
        T.StructField("fba_fee", T.DoubleType()),
    ]
)

CODE_LOOKUPS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("ean_codes", T.StringType()),
        T.StructField("upc_codes", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

MARKET_STATS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rank_now", T.LongType()),
        T.StructField("rank_30d", T.LongType()),
        T.StructField("buy_box_now", T.DoubleType()),
        T.StructField("buy_box_30d", T.DoubleType()),
        T.StructField("buy_box_90d", T.DoubleType()),
        T.StructField("fba_fee", T.DoubleType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

BRAND_RESTRICTIONS = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

HEADER_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

SUPPLIER_CURRENCIES = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
    ]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("quoted_at", T.TimestampType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

SCHEMAS = {
    "supplier_currencies": SUPPLIER_CURRENCIES,
    "exchange_rates": EXCHANGE_RATES,
    "offer_files": OFFER_FILES,
    "offer_lines": OFFER_LINES,
    "catalog_entries": CATALOG_ENTRIES,
    "code_lookups": CODE_LOOKUPS,
    "market_stats": MARKET_STATS,
    "brand_restrictions": BRAND_RESTRICTIONS,
    "header_aliases": HEADER_ALIASES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Inputs:
    """The screening inputs as lazily read DataFrames.

    A table is opened (its files listed) only when a plan first uses it,
    and nothing is scanned until a query runs; each plan reads only the
    columns and row groups it needs.
    """

    def __init__(self, **tables: DataFrame):
        unknown = set(tables) - set(SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._tables = dict(tables)
        self._spark: SparkSession | None = None
        self._folder: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        inputs = cls()
        inputs._spark, inputs._folder = spark, folder
        return inputs

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            if self._spark is None:
                raise AttributeError(f"table {name} was not given")
            self._tables[name] = read_table(self._spark, self._folder, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Inputs":
        """The same inputs with some tables swapped for other DataFrames."""
        other = Inputs(**{**self._tables, **tables})
        other._spark, other._folder = self._spark, self._folder
        return other
