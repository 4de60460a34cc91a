"""Parameters of the outlet-demand estimate.

Every operator takes its thresholds from a :class:`Settings` value so a
caller can change the target month, boxes or model size in one place.
The defaults are the values the estimate was designed around.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude rectangle in WGS84 degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Service area of the outlets and the wider box used for map elements.
OUTLET_BOX = Box(5.9, 9.9, 79.5, 81.9)
POI_BOX = Box(5.9, 9.9, 79.5, 82.0)

# Location given to outlets with no usable coordinates.
DEFAULT_POINT = (7.5, 80.0)

# Map-element tag patterns: amenity and shop values match as substrings,
# tourism must equal "attraction" exactly.
AMENITY_PATTERNS = ("school", "hospital", "bus_station", "marketplace",
                    "restaurant", "cafe", "bar", "hotel")
SHOP_PATTERNS = ("supermarket", "convenience")
TOURISM_VALUE = "attraction"

# The POI types that become their own count columns, in output order.
MAIN_POI_TYPES = ("restaurant", "school", "hospital", "cafe", "supermarket", "bus_station")

# Label clean-up: whole-value replacements after stripping white space.
TYPE_ALIASES = {"Grocry": "Grocery", "Bakry": "Bakery"}
SIZE_ALIASES = {"small": "Small"}

# Outlet size ordinal codes; any other size is 0.
SIZE_CODES = {"Small": 0, "Medium": 1, "Large": 2, "Extra Large": 3}
SIZE_ORDER = ("Small", "Medium", "Large", "Extra Large")

# Distributor season labels and their demand factors; other labels are 1.0.
SEASON_SCORES = {"Favorable": 1.2, "Moderate": 1.0, "Un-Favorable": 0.8}


@dataclass(frozen=True)
class Settings:
    target_month: int = 1
    outlet_box: Box = OUTLET_BOX
    poi_box: Box = POI_BOX
    default_point: tuple = DEFAULT_POINT
    # quarantine
    min_volume: float = 0.0
    # spatial
    radius_m: float = 1000.0
    utm_zone: int = 44
    max_lon_offset_deg: float = 10.0
    # grid
    cell_deg: float = 0.01
    pressure_radius: int = 5
    # censoring
    flat_months: int = 4
    flat_tolerance: float = 0.05
    round_share: float = 0.6
    round_min_months: int = 3
    eps: float = 1e-8
    # peers and frontier
    peers: int = 20
    peer_quantile: float = 0.9
    peer_cap_factor: float = 3.0
    frontier_quantile: float = 0.95
    frontier_min_rows: int = 10
    # blend
    weights: tuple = (0.5, 0.3, 0.2)
    # boosted trees
    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.8
    min_leaf: int = 20
    seed: int = 42
    rows_per_fit_partition: int = 25_000
    # clustering
    clusters: int = 8
    restarts: int = 10
    main_poi_types: tuple = field(default=MAIN_POI_TYPES)


DEFAULTS = Settings()
