"""Builders for small test input rows. Each builder supplies defaults for unspecified columns."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.readings import MEASUREMENT_COLUMNS
from tallyhouse.sources.schemas import SCHEMAS_BY_TABLE

GOAL = ["Goal", "Accurate"]
KICK_OFF = datetime(2019, 8, 10, 15)
NAN = float("nan")
INFINITY = float("inf")

_ids = count(1_000_000)


def make_sale(publisher: str | None, release_date_iso: str | None, **columns) -> dict:
    release_date = date.fromisoformat(release_date_iso) if release_date_iso else None
    return {
        "title": "t",
        "platform": "PC",
        "publisher": publisher,
        "release_date": release_date,
        **columns,
    }


def make_archived_lines(*lines: str, first_id: int = 1) -> list[dict]:
    """Build the archive rows for one source file: a header followed by the given lines."""
    file_name = f"{first_id}.csv"
    return [
        {
            "line_id": first_id + n,
            "file_name": file_name,
            "line_no": n + 1,
            "line_text": line,
        }
        for n, line in enumerate(["Any|Header", *lines])
    ]


def event(
    team: str | None = "A", kind: str | None = "Pass", tags=(), **columns
) -> dict:
    return {
        "event_id": next(_ids),
        "competition": "L1",
        "season": "2017-2018",
        "match_id": 1,
        "home_team": "A",
        "away_team": "B",
        "event_type": kind,
        "sub_event": "Short pass",
        "event_team": team,
        "event_player_id": 1,
        "event_period": "1H",
        "event_time": 0.0,
        "tags": None if tags is None else list(tags),
        "start_position": {"x": 50, "y": 50},
        "end_position": {"x": 60, "y": 50},
        **columns,
    }


def match(
    home: str, away: str, home_goals: int, away_goals: int, **columns
) -> list[dict]:
    """Build the events for a new match with the given final score."""
    shared = {"match_id": next(_ids), "home_team": home, "away_team": away, **columns}
    scorers = [home] * home_goals + [away] * away_goals
    return [
        event(home, "Foul", **shared),
        *(event(t, "Shot", GOAL, **shared) for t in scorers),
    ]


def make_message(message_id: int, payload: dict, second: float = 0) -> dict:
    return {
        "message_id": message_id,
        "sent_at": KICK_OFF + timedelta(seconds=second),
        **payload,
    }


def reading(unix_time: int | None, site_id: int = 1, **columns) -> dict:
    defaults = dict.fromkeys(MEASUREMENT_COLUMNS, 1.0)
    return {"site_id": site_id, "unix_time": unix_time, **defaults, **columns}


def score(label: int | None, prediction: float | None, **columns) -> dict:
    defaults = {"score_id": next(_ids), "model_name": "m", "label_name": "month"}
    return {**defaults, "true_label": label, "prediction": prediction, **columns}


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS_BY_TABLE[table])


def append_parquet_file(data_dir: Path, table: str, rows: Iterable[dict]) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file and return the table path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path / f"part-{next(_ids)}.parquet")
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in ascending order, with nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS_BY_TABLE[table]))
