"""Defaults shared by the pipelines.

Codes, subjects and the staff domain differ per site, so every operator takes
them as arguments; these values are only the defaults.
"""

from __future__ import annotations

# Staff mail domain: addresses ending in "@" + this domain never enter a list.
STAFF_DOMAIN = "staff.example"

# Record status ids that count as an active account.
ACTIVE_STATUSES = (1,)

# Minimum lateness (seconds) for a message to count as landing late.
LATE_AFTER_SECONDS = 3600

# Time of day (UTC) at which the nightly sync runs, as (hour, minute).
SYNC_TIME = (23, 30)

# Address of an account's record; the account id is added at its end.
RECORD_ADDRESS = "https://records.example/accounts/"
