"""User-configurable settings, passed to jobs as immutable values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# A city's cached forecast is reused while its age is strictly less than this.
MAX_CACHE_AGE = timedelta(minutes=30)

# Timestamps are stored in UTC; this is the users' local time zone.
LOCAL_ZONE = "Europe/Rome"

# Approximate maximum number of rows per step when processing a backlog.
MAX_ROWS_PER_STEP = 50_000_000

# ML models train on data before this time and predict on data after it.
TRAINING_CUTOFF = datetime(2024, 4, 1)


@dataclass(frozen=True)
class Coefficients:
    """Hourly change in AQI per unit of congestion, rain and wind speed."""

    traffic: float = 15.0
    rain: float = -0.05
    wind: float = -0.1


@dataclass(frozen=True)
class Model:
    """Parameters of the hourly AQI recurrence.

    Attributes:
        coefficients: Weights for traffic, rain and wind.
        horizon: Hours of input to read after the request hour. Both ends are inclusive, so
            there are ``horizon + 1`` input slots and, with the seed, ``horizon + 2`` values.
        floor: Lower bound on the result of each update; ``None`` disables it.
        rest_days: Days that use the rest-day traffic profile. Published forecasts treat
            Thursday as a rest day, so the default does too; ``CORRECTED_MODEL`` does not.
        profile_path: Path to a JSON traffic profile that overrides the ``traffic_profile`` table.
    """

    coefficients: Coefficients = Coefficients()
    horizon: int = 96
    floor: float | None = 1.0
    rest_days: tuple[str, ...] = ("Thursday", "Sunday")
    profile_path: str | None = None

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least 1 hour, not {self.horizon}")
        if unknown_days := set(self.rest_days) - set(DAY_NAMES):
            raise ValueError(f"unknown rest days: {sorted(unknown_days)}")

    @property
    def n_slots(self) -> int:
        """Number of hourly input slots in a forecast."""
        return self.horizon + 1


CALENDAR_REST_DAYS = ("Sunday",)

# Model variants, and the initial AQI for the weather-only variant.
CORE_MODEL = Model()
CORRECTED_MODEL = Model(rest_days=CALENDAR_REST_DAYS)
ADDITIVE_MODEL = Model(Coefficients(traffic=1.0, rain=-0.1, wind=-0.5), floor=None)
WEATHER_ONLY_MODEL = Model(Coefficients(traffic=0.0, rain=-0.1, wind=-0.5))
WEATHER_ONLY_SEED = 50.0


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source or sink.

    Attributes:
        format: Data source format, such as ``kafka`` or ``json``.
        options: Reader or writer options for the format.
        archived_records: Whether the source files contain broker records rather than table rows.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    archived_records: bool = False


@dataclass(frozen=True)
class StreamSettings:
    """Sources, sink, trigger and batch size limits for a streaming job.

    Attributes:
        sources: Streaming sources, keyed by input table name. Unlisted tables are read as
            file streams from the input directory.
        stores: External stores for static tables, keyed by table name. These tables are read
            from the store, and new documents written by a job are also appended to it.
        sink: Message destination, in addition to the topic logs in the output directory.
        trigger_interval: Time between micro-batches for a long-running job. If ``None``,
            the job processes the available data and stops.
        max_bytes_per_batch: Soft limit on the total size of the files read per micro-batch.
        max_rows_per_batch: Soft limit on the rows read per micro-batch from a broker, or from
            a stored table that is processed in order.
    """

    sources: Mapping[str, Endpoint] = field(default_factory=dict)
    stores: Mapping[str, Endpoint] = field(default_factory=dict)
    sink: Endpoint | None = None
    trigger_interval: str | None = None
    max_bytes_per_batch: int | None = 64 * 2**30
    max_rows_per_batch: int = MAX_ROWS_PER_STEP


@dataclass(frozen=True)
class Provider:
    """HTTP client settings for a feed's provider.

    Attributes:
        url: URL template. Supports ``{id_location}``, ``{request_time}``, ``{lat}``,
            ``{lon}``, ``{n_days}``, ``{lang}`` and ``{secret}``.
        calls_per_second: The provider's rate limit, shared by all connections.
        connections: Number of tasks that call the provider concurrently.
        attempts: Maximum attempts when a call is throttled, fails or times out.
        backoff_seconds: Delay before the first retry; doubles with each subsequent retry.
        timeout_seconds: Timeout for a single call.
        secret_variable: Executor environment variable that holds ``{secret}``.
        transport: Replaces the default GET. Takes a URL and timeout and returns status and body.
    """

    url: str
    calls_per_second: float = 5.0
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 20.0
    secret_variable: str | None = None
    transport: Callable[[str, float], tuple[int | None, str | None]] | None = None
