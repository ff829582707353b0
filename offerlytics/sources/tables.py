"""Readers and writers of the campaign tables.

Every reader applies a declared schema instead of trusting what the files
say, and fails early, naming the column, when a required column is missing or
stored with another type.  Reads stay lazy: the only eager step is reading one
Parquet footer to compare schemas.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlytics.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(declared)


def check_columns(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` naming the first missing or mistyped column."""
    found = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}: required column '{field.name}' is missing")
        if not _same_type(found[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column '{field.name}' is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Lazily scan a Parquet table with a declared schema after checking its footer.

    The footer is checked at every read, since a table may have been replaced.
    """
    check_columns(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event log, every stored record, with the declared column types."""
    return read_table(spark, path, schemas.EVENTS, "offer_events")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """All customer profile versions with the declared column types."""
    return read_table(spark, path, schemas.PROFILES, "customer_profiles")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The offer catalog from Parquet or from a JSON array (one line or pretty-printed)."""
    if path.rstrip("/").lower().endswith(".json"):
        raw = spark.read.option("multiLine", True).json(path)
        check_columns(raw.schema, _json_view(schemas.CATALOG), "offer_catalog")
        return spark.read.schema(schemas.CATALOG).option("multiLine", True).json(path)
    return read_table(spark, path, schemas.CATALOG, "offer_catalog")


def import_catalog(spark: SparkSession, path: str, data_dir: str, columns: Mapping[str, str],
                   label: Column | None = None) -> DataFrame:
    """Store an offers file of another form as the catalog of ``data_dir`` and read it back.

    ``path`` holds a JSON array of offers.  ``columns`` maps field names of the file to those of
    the catalog; the other fields go by their own names.  ``label`` is computed from the
    catalog's columns and becomes the offers' label; without it the file must have one.
    A catalog that is already there stays as it is, and the import fails.
    """
    own = {name: name for name in schemas.CATALOG.names if name not in columns.values()} | {
        name: field for field, name in columns.items()}
    given = [name for name in schemas.CATALOG.names if label is None or name != "offer_label"]
    fields = T.StructType([T.StructField(own[name], schemas.CATALOG[name].dataType) for name in given])
    found = spark.read.option("multiLine", True).json(path).columns
    for name in given:
        if own[name] not in found:
            raise SchemaMismatch(f"{path}: field '{own[name]}' for column '{name}' is missing")
    offers = spark.read.schema(fields).option("multiLine", True).json(path).select(
        *[F.col(own[name]).alias(name) for name in given])
    if label is not None:
        offers = offers.withColumn("offer_label", label)
    offers.select(*schemas.CATALOG.names).write.parquet(table_path(data_dir, "offer_catalog"))
    return read_catalog(spark, table_path(data_dir, "offer_catalog"))


def terms_label() -> Column:
    """An offer's label made of its terms, such as ``bogo_8_12_5d``: type, reward, spend needed and whole days."""
    return F.concat_ws("_", "offer_type", F.col("discount_value").cast("string"), F.col("min_value").cast("string"),
                       F.concat(F.floor("duration").cast("string"), F.lit("d")))


def _json_view(schema: T.StructType) -> T.StructType:
    # JSON has one integer and one floating type; whole-number doubles load as bigint.
    def widen(dt: T.DataType) -> T.DataType:
        if isinstance(dt, (T.IntegerType, T.LongType, T.DoubleType)):
            return T.LongType()
        return dt

    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            continue  # a JSON number column may infer as bigint or double
        fields.append(T.StructField(f.name, widen(f.dataType), f.nullable))
    return T.StructType(fields)


def write_table(df: DataFrame, root: str, relative_dir: str, name: str) -> str:
    """Write ``df`` as a Parquet folder ``<root>/<relative_dir>/<name>``, replacing it.

    ``root`` is any Hadoop file-system URI.  Missing folders are created by the
    writer; an earlier table at the same place is replaced as a whole.  No index
    column is added.  Returns the folder written.
    """
    parts = [root.rstrip("/"), relative_dir.strip("/"), name.strip("/")]
    path = "/".join(p for p in parts if p)
    df.write.mode("overwrite").parquet(path)
    return path
