"""Source site constants and default job parameters."""

from datetime import date, datetime, timezone

SITE_HOST = "directory.example"
SITE_URL = f"https://{SITE_HOST}"
MAPS_HOST = "maps.example"
MAPS_LINK = f"{MAPS_HOST}/maps"
CONTINENT = "north_america"
COUNTRY_ROOT = f"/{CONTINENT}/usa/"
VENUE_ROOT = "/reviews/"
LISTING_ENDPOINT = f"{SITE_URL}/ajax/views/city/venues/"

# Batch jobs never read the system clock, so runs are reproducible. The as-of time defaults to
# the end of the March 2025 scrape. The CLI passes the current time.
AS_OF = datetime(2025, 3, 31, tzinfo=timezone.utc)
SCRAPE_START_DATE = date(2025, 3, 1)

# Defaults for jobs that select cities by name.
TRIGGER_PATTERNS = ("dravenmoor", "moor$", "^st. ", "SÃO", "no such town")
CUSTOM_CITIES = "Port Quillon, dravenmoor , São Verdim,Nowhere"
RESET_CITY = "Dravenmoor"
SEARCH_TERM = "St. "
