"""Column expressions for classifying match events: goals, passes and pitch positions."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, least, lit, when

HALVES = ("1H", "2H")
PITCH_MAX_COORDINATE = 100
ZONES_PER_SIDE = 10


def has_tags(*tags: str) -> Column:
    """Check whether the event has all of ``tags``. Never returns null."""
    return reduce(and_, (array_contains("tags", tag) for tag in tags)).eqNullSafe(True)


@dataclass(frozen=True)
class EventRules:
    """Provider-specific event types and tags that identify goals, passes and shots."""

    goal_tag: str = "Goal"
    own_goal_tag: str = "Own goal"
    accurate_tag: str = "Accurate"
    pass_type: str = "Pass"
    shot_type: str = "Shot"
    save_type: str = "Save attempt"

    def is_pass(self) -> Column:
        return col("event_type") == self.pass_type

    def is_successful_pass(self) -> Column:
        return self.is_pass() & has_tags(self.accurate_tag)

    def is_shot(self) -> Column:
        return col("event_type") == self.shot_type

    def is_goal(self) -> Column:
        """Check for both goal and accurate tags, which excludes the keeper's duplicate event."""
        return has_tags(self.goal_tag, self.accurate_tag)

    def is_own_goal(self) -> Column:
        return has_tags(self.own_goal_tag)

    def is_player_goal(self) -> Column:
        """Check whether the event is a goal, excluding own goals."""
        return self.is_goal() & ~self.is_own_goal()

    def is_keeper_beaten(self) -> Column:
        """Check whether the event is the failed save attempt recorded alongside a goal."""
        return (col("event_type") == self.save_type) & has_tags(self.goal_tag)

    def scores_for_home(self) -> Column:
        return self._scores_for("home_team", opponent="away_team")

    def scores_for_away(self) -> Column:
        return self._scores_for("away_team", opponent="home_team")

    def _scores_for(self, team: str, opponent: str) -> Column:
        expected_team = when(self.is_own_goal(), col(opponent)).when(
            self.is_goal(), col(team)
        )
        return col("event_team") == expected_team


DEFAULT_EVENT_RULES = EventRules()


def is_team_in_match() -> Column:
    """Check whether ``event_team`` is the home or away team. Returns null if unknown."""
    return col("event_team").isin(col("home_team"), col("away_team"))


def is_within_pitch_bounds(coordinate: Column) -> Column:
    return coordinate.between(0, PITCH_MAX_COORDINATE)


def is_on_pitch(position: str) -> Column:
    """Check whether both coordinates of the position column are non-null and within bounds."""
    return is_within_pitch_bounds(col(f"{position}.x")) & is_within_pitch_bounds(
        col(f"{position}.y")
    )


def get_pitch_zone(coordinate: Column) -> Column:
    """Bucket a coordinate into pitch zones 0 to 9. The upper boundary falls in zone 9."""
    zone_index = (coordinate / (PITCH_MAX_COORDINATE // ZONES_PER_SIDE)).cast("int")
    return least(zone_index, lit(ZONES_PER_SIDE - 1))
