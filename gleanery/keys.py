"""Key columns for a run, and sort keys for selecting the latest row. Each sort key defines a total order."""

RUN = ("run_id", "city_path")

RESPONSE_ORDER = ("fetched_at", "response_id")
PAGE_ORDER = ("fetched_at", "page_id")
CARD_ORDER = ("scraped_at", "response_id", "card_no")
RECORD_ORDER = ("scraped_at", "record_id")
PROFILE_ORDER = ("scraped_at", "profile_id")
CALL_ORDER = ("called_at", "call_id")
LOG_LINE_ORDER = ("logged_at", "line_no")
