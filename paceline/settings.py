"""Training domain settings: thresholds, zones, sports and interval rules.

The rules, sports and monthly temperatures here are defaults. A data directory can override them
with its `interval_rules`, `activity_types` and `month_temperatures` tables.
"""

from typing import NamedTuple

# Default thresholds when a device reports none, in watts and beats per minute.
DEFAULT_FTP = 250
DEFAULT_THHR = 170

# Default training load for an activity with neither usable samples nor a stored load.
DEFAULT_LOAD = 10.0

# Heart rate imputed without a monitor (as a fraction of threshold) and during a dropout.
NO_MONITOR_THHR_FRACTION = 0.54999
DROPOUT_HEART_RATE = 135.0

# Upper bounds of zones 1 to 4 as fractions of threshold heart rate, and of zone 5 in bpm.
ZONE_EDGES = (0.68, 0.83, 0.94, 1.05)
MAX_HEART_RATE = 250

# A second counts as work when its centered moving average of power reaches this fraction of
# threshold power. The fraction is slightly below 80% so that exactly 80% always qualifies.
WORK_FTP_FRACTION = 0.7999999999999
SMOOTHING_RADIUS = 2

# Coasting for up to this many seconds does not end a work block.
MAX_COAST = 15

# Rolling mean window for normalized power, in seconds.
POWER_WINDOW = 30

# Half-lives in days.
FITNESS_HALFLIFE = 42
FATIGUE_HALFLIFE = 7
FEATURE_HALFLIVES = (7, 28, 42)

# Indoor trainer software vendors, and default temperatures for indoor and unknown sports.
INDOOR_MANUFACTURERS = ("zwift", "trainer_road")
INDOOR_TEMPERATURE = 20
UNKNOWN_SPORT_TEMPERATURE = 10


class Sports(NamedTuple):
    """Activity types categorized as cycling, outdoor and indoor."""

    cycling: tuple[str, ...]
    outdoor: tuple[str, ...]
    indoor: tuple[str, ...]


# Activity type names exactly as devices report them.
DEFAULT_SPORTS = Sports(
    cycling=(
        "Road Bike",
        "Bike",
        "COMMUTE",
        "GRAVEL",
        "Bike Commute",
        "Gravel Bike",
        "MTB",
        "ROAD",
        "Bike Indoor",
    ),
    outdoor=(
        "Run",
        "Hike",
        "Road Bike",
        "Bike Commute",
        "Ski",
        "XC Classic Ski",
        "Walk",
        "Bike",
        "Backcountry Ski",
        "Gravel Bike",
        "MTB",
    ),
    indoor=("Cardio", "HIIT", "Strength", "Yoga", "Bike Indoor", "Climb Indoor"),
)

# Default outdoor temperatures from January to December, in degrees Celsius.
DEFAULT_MONTH_TEMPERATURES = (-3, -3, 1, 5, 11, 15, 18, 16, 11, 7, 1, -3)

RULE_MEASURES = ("intensity", "duration", "rest", "cadence")


class IntervalRule(NamedTuple):
    """A label and the inclusive ranges a block must match. The lowest `priority` value wins."""

    priority: int
    label: str
    intensity: tuple[float, float]
    duration: tuple[float, float]
    rest: tuple[float, float]
    cadence: tuple[float, float]

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        """The (min, max) range of each measure, keyed by name."""
        return {measure: getattr(self, measure) for measure in RULE_MEASURES}


# Intensity is a fraction of threshold power, duration and rest are in seconds, cadence is in rpm.
DEFAULT_RULES = (
    IntervalRule(1, "Tabata_Micro", (1.20, 1.70), (15, 45), (10, 40), (73, 250)),
    IntervalRule(
        2, "VO2_Micro_Intervals", (1.06, 1.19999), (15, 60), (10, 60), (70, 250)
    ),
    IntervalRule(
        3, "Strength_Low_Cadence", (0.80, 1.20), (60, 1200), (60, 99999), (0, 72)
    ),
    IntervalRule(
        4, "Long_climbs", (0.82, 0.94999), (1000, 10800), (30, 99999), (0, 88)
    ),
    IntervalRule(5, "Sprint_Interval", (1.71, 10.0), (4, 12), (0, 99999), (0, 250)),
    IntervalRule(
        6, "Anaerobic_Capacity", (1.21, 3.0), (13, 300), (45, 99999), (0, 250)
    ),
    IntervalRule(7, "VO2_Max_Short", (1.06, 1.20999), (61, 179), (0, 99999), (73, 250)),
    IntervalRule(8, "VO2_Max_Long", (1.06, 1.20), (180, 480), (0, 99999), (73, 250)),
    IntervalRule(9, "Threshold", (0.95, 1.05999), (120, 3600), (0, 99999), (0, 250)),
    IntervalRule(10, "Sweet_Spot", (0.85, 0.94999), (120, 7200), (0, 99999), (0, 250)),
    IntervalRule(11, "Tempo", (0.76, 0.84999), (120, 7200), (0, 99999), (0, 250)),
    IntervalRule(
        12, "Z2_Decoupling_Block", (0.55, 0.75999), (2400, 99999), (0, 99999), (60, 250)
    ),
    IntervalRule(13, "Z2_Endurance", (0.55, 0.75999), (0, 2399), (0, 99999), (60, 250)),
    IntervalRule(14, "Anaerobic_Surge", (1.21, 3.0), (0, 300), (0, 99999), (0, 250)),
    IntervalRule(15, "VO2_Surge", (1.06, 1.20999), (0, 119), (0, 99999), (0, 250)),
    IntervalRule(
        16, "Threshold_Surge", (0.95, 1.05999), (0, 119), (0, 99999), (0, 250)
    ),
    IntervalRule(
        17, "Sweet_Spot_Surge", (0.85, 0.94999), (0, 119), (0, 99999), (0, 250)
    ),
    IntervalRule(18, "Tempo_Surge", (0.76, 0.84999), (0, 119), (0, 99999), (0, 250)),
)

# Fallback labels for blocks that match no rule, by intensity: above the first band, within a
# band (inclusive), or anything else (including the gaps between bands).
ABOVE_BANDS_LABEL = "Anaerobic (Unclassified)"
FALLBACK_BANDS = {
    "VO2 Max (Unclassified)": (1.06, 1.20),
    "Threshold/SS (Unclassified)": (0.88, 1.05),
    "Tempo (Unclassified)": (0.76, 0.87),
    "Z2 (Unclassified)": (0.55, 0.75999),
}
OUTSIDE_BANDS_LABEL = "Z1/Coast (Unclassified)"
FALLBACK_LABELS = (ABOVE_BANDS_LABEL, *FALLBACK_BANDS, OUTSIDE_BANDS_LABEL)

# Labels of the blocks used to compute the two daily model targets.
BASE_LABELS = ("Z2_Decoupling_Block",)
RACE_LABELS = ("Threshold", "Tempo", "Sweet_Spot")
