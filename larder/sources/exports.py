"""Read the platform's Parquet exports with schema validation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, current_timezone, lit

from larder.sources import files


@dataclass(frozen=True, eq=False)
class Source:
    """An exported table's file name and required columns."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def is_stored_as(self, df: DataFrame) -> bool:
        """Return whether `df` has exactly the declared columns and types."""
        return dict(df.dtypes) == self.columns


FACTS = Source(
    "pricing_facts",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "email_id": "string",
        "product_name": "string",
        "unit_price": "double",
        "product_in_avg_expiry_file": "string",
        "avg_expiry_days": "int",
        "purchase_date": "date",
        "expected_expiry_date": "date",
        "expiry_date": "date",
        "expected_price": "double",
        "quantity": "double",
        "percentage_consumed": "double",
        "buying_customer_id": "bigint",
        "selling_date": "date",
        "arrived_at": "timestamp_ntz",
    },
)
GAZETTEER = Source(
    "locations",
    {
        "location_id": "bigint",
        "country_code": "string",
        "postal_code": "string",
        "place_name": "string",
        "admin_name1": "string",
        "admin_code1": "string",
        "admin_name2": "string",
        "admin_code2": "string",
        "admin_name3": "string",
        "admin_code3": "string",
        "latitude": "double",
        "longitude": "double",
        "accuracy": "int",
        "arrived_at": "timestamp_ntz",
    },
)
ADDRESSES = Source(
    "customer_locations", {"customer_id": "bigint", "location_id": "bigint"}
)

_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "customer_id_1": "bigint",
    "customer_id_2": "bigint",
}
PAIR_REQUESTS = Source("pair_requests", _REQUEST_COLUMNS)
PATH_REQUESTS = Source("path_requests", _REQUEST_COLUMNS)

SOURCES = (FACTS, GAZETTEER, ADDRESSES, PAIR_REQUESTS, PATH_REQUESTS)

# Compatible input types that are cast to each declared type.
_ACCEPTED_TYPES = {
    "int": {"byte", "short"},
    "bigint": {"byte", "short", "integer"},
    "double": {"byte", "short", "integer", "float", "decimal"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing from an export or has an incompatible type."""


class SourceRows(Protocol):
    """A lookup from source to DataFrame, such as `Exports` or a dict of DataFrames."""

    def __getitem__(self, source: Source) -> DataFrame: ...


def read_export(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Read a Parquet file or folder as `source`, reporting all schema mismatches in one error.

    If the `arrived_at` column is missing, it defaults to the file modification time.
    """
    df = spark.read.parquet(path)
    if source.is_stored_as(df):
        return df
    if "arrived_at" not in df.columns:
        df = df.withColumn("arrived_at", col("_metadata.file_modification_time"))
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, declared_type in source.columns.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].simpleString() != declared_type and actual_types[
            name
        ].typeName() not in _ACCEPTED_TYPES.get(declared_type, ()):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, expected {declared_type}"
            )
    if errors:
        raise SchemaError(
            f"{path} is no valid {source.name} export: {'; '.join(errors)}"
        )
    return df.select(
        *(
            _cast_to_declared_type(name, actual_types[name].typeName(), declared_type)
            for name, declared_type in source.columns.items()
        )
    )


def _cast_to_declared_type(name: str, actual_type: str, declared_type: str) -> Column:
    column = col(name).cast(declared_type)
    if actual_type == "timestamp":
        column = convert_timezone(current_timezone(), lit("UTC"), column)
    return column.alias(name)


class Exports:
    """One delivery of exports. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, paths: Mapping[Source, str]):
        self.spark = spark
        self.paths = dict(paths)
        self._opened: dict[Source, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, suffix: str = "") -> Exports:
        """Return the exports named `<table><suffix>.parquet` in `folder`."""
        return cls(
            spark,
            {source: f"{folder}/{source.name}{suffix}.parquet" for source in SOURCES},
        )

    def __getitem__(self, source: Source) -> DataFrame:
        if source not in self._opened:
            self._opened[source] = read_export(self.spark, source, self.paths[source])
        return self._opened[source]

    def fingerprint(self, sources: Iterable[Source]) -> str:
        """Return a short hash of the input file metadata, so a job can resume its work on the same files."""
        file_metadata = sorted(
            files.describe(self.spark, self.paths[source], self[source].inputFiles())
            for source in sources
        )
        return hashlib.sha256("\n".join(file_metadata).encode()).hexdigest()[:20]

    def digest(self, source: Source) -> str:
        """Return a content checksum of an export, independent of row order, file layout and modification times."""
        input_columns = self.spark.read.parquet(self.paths[source]).columns
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_args = ", ".join(
            f"{name} IS NULL, {name}"
            for name in source.columns
            if name in input_columns
        )
        row_count, hash_sum = (
            self[source]
            .selectExpr("count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28)))")
            .first()
        )
        return f"{row_count}-{hash_sum}"
