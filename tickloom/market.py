"""Feed and reporting calendar constants shared by all jobs."""

from datetime import UTC, datetime, time, timedelta

# All derived tables report local times in this time zone.
MARKET_ZONE = "Asia/Bangkok"

# The as-of time used when the caller provides none. It is fixed so that such calls are
# reproducible; a scheduled run passes its own.
DEFAULT_AS_OF = datetime(2024, 3, 5, 9, 10, tzinfo=UTC)

BITCOIN_FEED = "bitcoin"
GOLD_FEED = "gold"
FX_FEED = "exchange_rate"
FEEDS = (BITCOIN_FEED, GOLD_FEED, FX_FEED)

# Values of a tick's `type`.
BTC = "btc"
GOLD = "gold"

GOLD_METAL = "XAU"
DOLLAR = "USD"
BAHT = "THB"
GRAMS_PER_OUNCE = 31.1034768
KARATS = (24, 22, 21, 20, 18, 16, 14, 10)

# Daily change is measured from the bitcoin open (UTC) and from the gold close (market time zone).
BTC_OPEN_HOUR = 0
GOLD_CLOSE_HOUR = 3

# Period boundaries of the twice-daily schedule, in UTC.
DAY_PART_BOUNDARIES = (time(0, 30), time(17, 0))

STALE_AFTER = timedelta(hours=2)

# The gold provider's response when an API key exceeds its monthly quota, and the last key to try.
QUOTA_STATUS = 403
QUOTA_MESSAGE = "Monthly API quota exceeded"
LAST_KEY_NUMBER = 8
