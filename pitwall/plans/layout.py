"""Stored tables of the processed and presentation zones.

Facts are bucketed by race-id range and sorted by drop date inside each
file: the per-drop refreshes filter on ``file_date``, and sorted files let
Parquet statistics skip the row groups of other drops."""

from __future__ import annotations

from pyspark.sql.types import StructType

from pitwall.operators.tables import TableSpec, race_bucket
from pitwall.sources.schemas import archive_schema, columns

LINEAGE_DDL = "data_source STRING, file_date STRING, ingestion_date TIMESTAMP"


def _ddl(text: str) -> StructType:
    return columns(text)


def processed_specs(race_bucket_width: int = 100) -> dict[str, TableSpec]:
    """Processed tables: snapshots are replaced whole, facts are upserted by key
    into directories bucketed by race id."""
    bucket = race_bucket(race_bucket_width)
    return {
        "circuits": TableSpec("circuits", "processed", _ddl(
            "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
            "country STRING, latitude DOUBLE, longitude DOUBLE, altitude INT, " + LINEAGE_DDL),
            keys=("circuit_id",)),
        "races": TableSpec("races", "processed", _ddl(
            "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
            "ingestion_date TIMESTAMP, race_timestamp TIMESTAMP"),
            keys=("race_id",), partition_by="race_year"),
        "constructors": TableSpec("constructors", "processed", _ddl(
            "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
            + LINEAGE_DDL), keys=("constructor_id",)),
        "drivers": TableSpec("drivers", "processed", _ddl(
            "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
            "dob DATE, nationality STRING, " + LINEAGE_DDL), keys=("driver_id",)),
        "results": TableSpec("results", "processed", _ddl(
            "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
            "number INT, grid INT, position INT, position_text STRING, position_order INT, "
            "points FLOAT, laps INT, time STRING, milliseconds INT, fastest_lap INT, rank INT, "
            "fastest_lap_time STRING, fastest_lap_speed FLOAT, " + LINEAGE_DDL),
            keys=("result_id", "race_id"), partition_by="race_bucket", partition_expr=bucket,
            cluster_by=("file_date", "race_id")),
        "pit_stops": TableSpec("pit_stops", "processed", _ddl(
            "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, "
            "duration STRING, milliseconds INT, " + LINEAGE_DDL),
            keys=("race_id", "driver_id", "stop"), partition_by="race_bucket", partition_expr=bucket,
            cluster_by=("file_date", "race_id")),
        "lap_times": TableSpec("lap_times", "processed", _ddl(
            "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
            "milliseconds INT, " + LINEAGE_DDL),
            keys=("race_id", "driver_id", "lap"), partition_by="race_bucket", partition_expr=bucket,
            cluster_by=("file_date", "race_id")),
        "qualifying": TableSpec("qualifying", "processed", _ddl(
            "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
            "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, " + LINEAGE_DDL),
            keys=("qualify_id", "race_id"), partition_by="race_bucket", partition_expr=bucket,
            cluster_by=("file_date", "race_id")),
    }


RACE_RESULTS = TableSpec("race_results", "presentation", _ddl(
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, "
    "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
    "points FLOAT, position INT, file_date STRING, created_date TIMESTAMP"),
    keys=("race_id", "driver_name"), partition_by="race_year", cluster_by=("file_date",))

DRIVER_STANDINGS = TableSpec("driver_standings", "presentation", _ddl(
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
    "wins BIGINT, rank INT"),
    keys=("race_year", "driver_name", "driver_nationality"), partition_by="race_year")

CONSTRUCTOR_STANDINGS = TableSpec("constructor_standings", "presentation", _ddl(
    "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"),
    keys=("race_year", "team"), partition_by="race_year")

CALCULATED_RACE_RESULTS = TableSpec("calculated_race_results", "presentation", _ddl(
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP"),
    keys=("race_id", "driver_id"), partition_by="race_year")

PRESENTATION = {s.name: s for s in (RACE_RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS,
                                    CALCULATED_RACE_RESULTS)}

QUARANTINE = TableSpec("results_quarantine", "quarantine", _ddl(
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
    "file_date STRING, reason STRING"), partition_by="file_date")

# Delivered results that name no race, whole, so that they can be repaired and sent again.
RESULTS_WITHOUT_RACE = TableSpec("results_without_race", "quarantine", archive_schema("results"),
                                 partition_by="file_date")
