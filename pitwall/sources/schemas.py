"""Declared schemas of the eight raw datasets.

Schemas are always declared, never inferred.  Field names are the source's
camelCase names; every id is a 64-bit integer because ids outgrow 32 bits in
large archives.  Fact datasets carry the drop date as ``file_date`` text
(``yyyy-MM-dd``) once they are in the archive; dated file drops carry it in
the folder name instead and the reader adds the column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# Flat column types used in declared column lists.
_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
          "DOUBLE": DoubleType(), "FLOAT": FloatType(), "DATE": DateType(),
          "TIMESTAMP": TimestampType(), "BINARY": BinaryType()}


def columns(spec: str) -> StructType:
    """StructType from a flat column list such as ``"a BIGINT, b STRING"``.

    Usable at import time, before any session exists; Spark's own readers
    accept the same text directly."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ.upper()]))
    return StructType(fields)

CIRCUITS = StructType([
    StructField("circuitId", LongType()),
    StructField("circuitRef", StringType()),
    StructField("name", StringType()),
    StructField("location", StringType()),
    StructField("country", StringType()),
    StructField("lat", DoubleType()),
    StructField("lng", DoubleType()),
    StructField("alt", IntegerType()),
    StructField("url", StringType()),
])

RACES = StructType([
    StructField("raceId", LongType()),
    StructField("year", IntegerType()),
    StructField("round", IntegerType()),
    StructField("circuitId", LongType()),
    StructField("name", StringType()),
    StructField("date", DateType()),
    StructField("time", StringType()),
    StructField("url", StringType()),
])

# Constructors are declared as a DDL string, the other notation Spark accepts.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, "
    "nationality STRING, url STRING"
)
CONSTRUCTORS = columns(CONSTRUCTORS_DDL)

DRIVER_NAME = StructType([
    StructField("forename", StringType()),
    StructField("surname", StringType()),
])

DRIVERS = StructType([
    StructField("driverId", LongType()),
    StructField("driverRef", StringType()),
    StructField("number", IntegerType()),
    StructField("code", StringType()),
    StructField("name", DRIVER_NAME),
    StructField("dob", DateType()),
    StructField("nationality", StringType()),
    StructField("url", StringType()),
])

RESULTS = StructType([
    StructField("resultId", LongType()),
    StructField("raceId", LongType()),
    StructField("driverId", LongType()),
    StructField("constructorId", LongType()),
    StructField("number", IntegerType()),
    StructField("grid", IntegerType()),
    StructField("position", IntegerType()),
    StructField("positionText", StringType()),
    StructField("positionOrder", IntegerType()),
    StructField("points", FloatType()),
    StructField("laps", IntegerType()),
    StructField("time", StringType()),
    StructField("milliseconds", IntegerType()),
    StructField("fastestLap", IntegerType()),
    StructField("rank", IntegerType()),
    StructField("fastestLapTime", StringType()),
    StructField("fastestLapSpeed", FloatType()),
    StructField("statusId", IntegerType()),
])

PIT_STOPS = StructType([
    StructField("raceId", LongType()),
    StructField("driverId", LongType()),
    StructField("stop", StringType()),
    StructField("lap", IntegerType()),
    StructField("time", StringType()),
    StructField("duration", StringType()),
    StructField("milliseconds", IntegerType()),
])

LAP_TIMES = StructType([
    StructField("raceId", LongType()),
    StructField("driverId", LongType()),
    StructField("lap", IntegerType()),
    StructField("position", IntegerType()),
    StructField("time", StringType()),
    StructField("milliseconds", IntegerType()),
])

QUALIFYING = StructType([
    StructField("qualifyId", LongType()),
    StructField("raceId", LongType()),
    StructField("driverId", LongType()),
    StructField("constructorId", LongType()),
    StructField("number", IntegerType()),
    StructField("position", IntegerType()),
    StructField("q1", StringType()),
    StructField("q2", StringType()),
    StructField("q3", StringType()),
])

FILE_DATE = StructField("file_date", StringType())

SNAPSHOTS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
# Snapshots load before facts, in this order, within one drop.
DATASETS = SNAPSHOTS + FACTS

RAW_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}


def archive_schema(dataset: str) -> StructType:
    """Schema of a dataset as stored in the archive (facts gain ``file_date``)."""
    schema = RAW_SCHEMAS[dataset]
    if dataset in FACTS:
        return StructType(list(schema.fields) + [FILE_DATE])
    return schema
