"""Default parameter values shared across jobs."""

import os
from datetime import datetime, timezone

# Order books are fetched only for open markets with one of these tags.
DEFAULT_TAGS = ("sports", "bitcoin", "crypto")

# Assets that get a sentiment score, mapped to their spot trading pairs.
ASSET_PAIRS = {"Bitcoin": "BTCUSDC", "Quorvane": "QVNUSDC", "Tessaline": "TSLNUSDC"}
DEFAULT_ASSET = "Bitcoin"
DEFAULT_PAIR = ASSET_PAIRS[DEFAULT_ASSET]

# Schedulers and backfills can set this environment variable to an ISO timestamp to run all reports as of that time.
AS_OF_ENV_VAR = "MARKETBOOK_AS_OF"


def resolve_report_time(as_of: datetime | None = None) -> datetime:
    """Return `as_of`, falling back to `AS_OF_ENV_VAR` and then the current time. Operators never call this."""
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return as_of or (
        datetime.fromisoformat(env_value) if env_value else datetime.now(timezone.utc)
    )
