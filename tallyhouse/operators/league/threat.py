"""Expected threat (xT): the value of possession in each pitch zone."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.football import (
    DEFAULT_EVENT_RULES,
    ZONES_PER_SIDE,
    EventRules,
    is_on_pitch,
    get_pitch_zone,
)

_NUM_ZONES = ZONES_PER_SIDE**2
# Absorbing state entered after a shot or a failed pass. Its threat is zero.
_NO_ZONE = _NUM_ZONES
_SCHEMA = "competition string, zone_x int, zone_y int, actions long, goals long, threat double"


def compute_zone_threat(
    events: DataFrame, horizon: int = 10, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Compute the goal probability within ``horizon`` passes or shots, per competition and start zone.

    One aggregation reduces the log to zone transition counts. A competition has at most
    100 x 101 of these regardless of event volume, so one task can iterate its Markov chain.
    """

    def compute_competition_threat(transitions: pd.DataFrame) -> pd.DataFrame:
        start, end, counts = (
            transitions[name].to_numpy() for name in ("start", "end", "actions")
        )
        actions = np.bincount(start, counts, _NUM_ZONES + 1)
        goals = np.bincount(start, transitions["goals"], _NUM_ZONES + 1)
        threat = np.zeros(_NUM_ZONES + 1)
        for _ in range(horizon):
            pass_threat = np.bincount(start, counts * threat[end], _NUM_ZONES + 1)
            threat = (goals + pass_threat) / np.maximum(actions, 1)
        active_zones = np.flatnonzero(actions)
        return pd.DataFrame(
            {
                "competition": transitions["competition"].iloc[0],
                "zone_x": active_zones // ZONES_PER_SIDE,
                "zone_y": active_zones % ZONES_PER_SIDE,
                "actions": actions[active_zones].astype("int64"),
                "goals": goals[active_zones].astype("int64"),
                "threat": threat[active_zones],
            }
        )

    is_completed_pass = rules.is_successful_pass() & is_on_pitch("end_position")
    start_zone = _zone_index("start_position")
    end_zone = when(is_completed_pass, _zone_index("end_position")).otherwise(_NO_ZONE)
    return (
        events.where(
            (rules.is_pass() | rules.is_shot()) & is_on_pitch("start_position")
        )
        .groupBy("competition", start_zone.alias("start"), end_zone.alias("end"))
        .agg(
            count("*").alias("actions"),
            count_if(rules.is_shot() & rules.is_player_goal()).alias("goals"),
        )
        .groupBy("competition")
        .applyInPandas(compute_competition_threat, _SCHEMA)
    )


def _zone_index(position_col: str) -> Column:
    return get_pitch_zone(col(f"{position_col}.x")) * ZONES_PER_SIDE + get_pitch_zone(
        col(f"{position_col}.y")
    )
