"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema rather than an inferred one, so that a wrongly typed file
fails at the scan instead of silently changing the meaning of a column downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas (Spark DDL) of the raw inputs, in source column order.
SCHEMAS: dict[str, str] = {
    "plays": (
        "game_id string, play_id bigint, season int, week int, posteam string, defteam string, "
        "play_type string, qtr int, down int, ydstogo int, yardline_100 int, pass int, rush int, "
        "epa double, success int, third_down_converted int, qb_hit int, sack int, desc string, "
        "ingested_at timestamp"
    ),
    "games": (
        "game_id string, season int, week int, game_type string, gameday date, gametime string, "
        "home_team string, away_team string, home_score int, away_score int, spread_line double, "
        "total_line double"
    ),
    "injuries": "week int, team string, injury_impact double, season int",
    "roads_train": (
        "id bigint, road_type string, num_lanes bigint, curvature double, speed_limit bigint, "
        "lighting string, weather string, road_signs_present boolean, public_road boolean, "
        "time_of_day string, holiday boolean, school_season boolean, num_reported_accidents bigint, "
        "accident_risk double"
    ),
    "roads_test": (
        "id bigint, road_type string, num_lanes bigint, curvature double, speed_limit bigint, "
        "lighting string, weather string, road_signs_present boolean, public_road boolean, "
        "time_of_day string, holiday boolean, school_season boolean, num_reported_accidents bigint"
    ),
    "colleges": (
        "UNITID bigint, INSTNM string, CITY string, STABBR string, NUMBRANCH bigint, HIGHDEG bigint, "
        "REGION bigint, ADM_RATE string, SATVR25 double, SATMT25 double, ACTCM25 double"
    ),
    "roster": (
        "id bigint, employee_name string, market_office string, lat double, lon double, "
        "manager string, cost_center string"
    ),
    "offices": "site_order bigint, site_name string, lat double, lon double",
    "trades": (
        "trade_id bigint, symbol string, venue string, ts string, trade_size double, "
        "price_change double, bid_ask_spread double, order_book_depth double, volatility double, "
        "liquidity_score double, received_at timestamp"
    ),
    "series_base": "label string, values array<double>, unit string",
    "series_updates": "update_id bigint, label string, raw string, submitted_at timestamp",
    "grid_cells": "grid_id bigint, r int, c int, weight bigint",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Location of table ``name`` as a pattern. A stream takes a pattern whether the table is one file or a folder of
    files; it refuses the plain path of a single file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
