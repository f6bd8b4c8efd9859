"""Default parameters of the scheduled report and upkeep jobs.

The data covers October 2023 to March 2025.  Reports are evaluated in the middle of the
last month, change batches are applied at the end of it, and retention keeps the last
half year.
"""

REPORT_AS_OF = "2025-03-15 12:00:00"
CHANGE_AS_OF = "2025-03-31 23:59:59"
RETENTION_CUTOFF = "2024-10-01 00:00:00"
OPEN_DAY = "2025-03-31"

RECENT_SINCE = "2025-03-01 00:00:00"
RECENT_K = 10

MAX_PRICE_AGE_SECONDS = 3600

WEBHOOK_STATS_SINCE = "2025-01-01 00:00:00"
WEBHOOK_PAGE = {"limit": 50, "offset": 100}
DEEP_WEBHOOK_PAGE = {"limit": 50, "offset": 500}
WEBHOOK_SOURCE_PAGE = {"source": "alerts-relay", "limit": 50, "offset": 0}
FAILED_WEBHOOK_PAGE = {"limit": 100, "offset": 0}
WEBHOOK_RANGE_PAGE = {"start": "2025-02-01 00:00:00", "end": "2025-02-02 00:00:00", "limit": 1000, "offset": 0}
