"""Declarative descriptions of the landing files and their curated tables.

A ``TableSpec`` is plain data: the landing file, its declared schema, whether the
missing-value token is cleaned, renames, derived columns, output order and partition
column.  ``curation.curate`` interprets it.  The defaults keep the landing zone's
historical naming and typing choices (for example the ``altitde`` and ``constructo_ref``
column names, integer points and integer ``positionText``) so that downstream readers see
the curated zone they expect; pass a changed spec for corrected names or wider types.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, StringType,
                               StructField, StructType)

from paddock.functions.columns import combine_timestamp, concat_columns

AUDIT_COLUMN = "ingestion_date"


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' (int, double, float, string, date)."""
    types = {"int": IntegerType(), "double": DoubleType(), "float": FloatType(),
             "string": StringType(), "date": DateType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """How one landing file becomes one curated table."""

    name: str                        # curated folder name
    landing_file: str                # file name in the landing folder
    schema: StructType               # declared landing schema, bound by position
    columns: tuple[str, ...]         # output columns in order, before the audit column
    renames: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    clean_nulls: bool = False        # turn the missing-value token into NULL in text columns
    partition_by: str | None = None
    multi_line: bool = False         # text cells may hold line breaks; the file is then read whole


# Declared landing schemas, in file column order.
CIRCUITS_SCHEMA = _schema(
    "circuitId int, circuitRef string, name string, location string, country string, "
    "lat double, lng double, alt int, url string")
RACES_SCHEMA = _schema(
    "raceId int, year int, round int, circuitId int, name string, date string, time string, "
    "url string, fp1_date date, fp1_time string, fp2_date date, fp2_time string, "
    "fp3_date date, fp3_time string, quali_date date, quali_time string, "
    "sprint_date date, sprint_time string")
CONSTRUCTORS_SCHEMA = _schema(
    "constructorId int, constructorRef string, name string, nationality string, url string")
DRIVERS_SCHEMA = _schema(
    "driverId int, driverRef string, number int, code int, forename string, surname string, "
    "dob string, nationality string, url string")
RESULTS_SCHEMA = _schema(
    "resultId int, raceId int, driverId int, constructorId int, number int, grid int, "
    "position int, positionText int, positionOrder int, points int, laps int, time string, "
    "milliseconds int, fastestLap int, rank int, fastestLapTime string, "
    "fastestLapSpeed float, statusId int")
PIT_STOPS_SCHEMA = _schema(
    "raceId int, driverId int, stop int, lap int, time string, duration float, "
    "milliseconds int")
LAP_TIMES_SCHEMA = _schema(
    "raceId int, driverId int, lap int, position int, time string, milliseconds int")
QUALIFYING_SCHEMA = _schema(
    "qualifyId int, raceId int, driverId int, constructorId int, number int, position int, "
    "q1 string, q2 string, q3 string")
SPRINT_RESULTS_SCHEMA = _schema(
    "resultId int, raceId int, driverId int, constructorId int, number int, grid int, "
    "position int, positionText string, positionOrder int, points int, laps int, "
    "time string, milliseconds int, fastestLap int, fastestLapTime string, statusId int")

CIRCUITS = TableSpec(
    name="circuits", landing_file="circuits.csv", multi_line=True, schema=CIRCUITS_SCHEMA,
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitde"},
    drop=("url",),
    columns=("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
             "longitude", "altitde"))

RACES = TableSpec(
    name="races", landing_file="races.csv", schema=RACES_SCHEMA, clean_nulls=True,
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    derived={"race_timestamp": lambda: combine_timestamp("date", "time")},
    drop=("date", "time", "url"),
    columns=("race_id", "race_year", "round", "circuit_id", "name", "fp1_date", "fp1_time",
             "fp2_date", "fp2_time", "fp3_date", "fp3_time", "quali_date", "quali_time",
             "sprint_date", "sprint_time", "race_timestamp"),
    partition_by="race_year")

CONSTRUCTORS = TableSpec(
    name="constructors", landing_file="constructors.csv", multi_line=True, schema=CONSTRUCTORS_SCHEMA,
    renames={"constructorId": "constructor_id", "constructorRef": "constructo_ref"},
    drop=("url",),
    columns=("constructor_id", "constructo_ref", "name", "nationality"))

DRIVERS = TableSpec(
    name="drivers", landing_file="drivers.csv", multi_line=True, schema=DRIVERS_SCHEMA,
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    derived={"name": lambda: concat_columns("forename", "surname")},
    drop=("forename", "surname", "url"),
    columns=("driver_id", "driver_ref", "name", "number", "code", "dob", "nationality"))

RESULTS = TableSpec(
    name="results", landing_file="results.csv", schema=RESULTS_SCHEMA, clean_nulls=True,
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    drop=("statusId",),
    columns=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
             "position", "position_text", "position_order", "points", "laps", "time",
             "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"),
    partition_by="race_id")

PIT_STOPS = TableSpec(
    name="pitstops", landing_file="pit_stops.csv", schema=PIT_STOPS_SCHEMA,
    renames={"raceId": "race_id", "driverId": "driver_id"},
    columns=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"))

LAP_TIMES = TableSpec(
    name="laptimes", landing_file="lap_times.csv", schema=LAP_TIMES_SCHEMA,
    renames={"raceId": "race_id", "driverId": "driver_id"},
    columns=("race_id", "driver_id", "lap", "position", "time", "milliseconds"))

QUALIFYING = TableSpec(
    name="qualifying", landing_file="qualifying.csv", schema=QUALIFYING_SCHEMA,
    clean_nulls=True,
    # qualifyId keeps its source name: the curated table has always exposed it that way.
    renames={"raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id"},
    columns=("qualifyId", "race_id", "driver_id", "constructor_id", "number", "position",
             "q1", "q2", "q3"))

SPRINT_RESULTS = TableSpec(
    name="sprint_results", landing_file="sprint_results.csv", schema=SPRINT_RESULTS_SCHEMA,
    clean_nulls=True,
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "statusId": "status_id"},
    columns=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
             "position", "position_text", "position_order", "points", "laps", "time",
             "milliseconds", "fastest_lap", "fastest_lap_time", "status_id"),
    partition_by="race_id")

# The eight tables of the weekly curated zone, in refresh order.
CURATED_ZONE = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES,
                QUALIFYING)
