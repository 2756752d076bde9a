"""Column names and explicit schemas. This library never uses schema inference."""

from collections.abc import Iterable

PRICE_COLUMNS = ("open", "high", "low", "close")
INDICATOR_COLUMNS = ("chg", "macd", "dif", "dea")
BAR_VALUE_COLUMNS = PRICE_COLUMNS + INDICATOR_COLUMNS

BAR_KEY = ("code", "time")
# Deduplication order: the record that sorts last by these columns is the bar's latest version.
BAR_VERSION = ("fetched_at", "bar_id")
RUN_KEY = ("model", "run_date")

# A dataset row holds three consecutive bars, oldest first, with eight features each.
BAR_SLOTS = ("first", "second", "third")
BAR_FEATURES = tuple(f"col{i}" for i in range(1, 9))
NESTED_FEATURES = tuple(
    f"{slot}.{feature}" for slot in BAR_SLOTS for feature in BAR_FEATURES
)
# Flattened column names expected by downstream consumers. There is no col18.
FEATURES = tuple(f"col{i}" for i in range(1, 26) if i != 18)


def double_fields_ddl(field_names: Iterable[str]) -> str:
    """Build a DDL list of double fields for use in a schema or struct type."""
    return ", ".join(f"{name} double" for name in field_names)


LISTING_PAGES_SCHEMA = (
    "page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp, body string"
)
HISTORY_RESPONSES_SCHEMA = (
    "fetch_id bigint, symbol string, fetched_at timestamp, body string"
)
RAW_FILES_SCHEMA = "path string, content string"
DELIVERIES_SCHEMA = (
    f"bar_id bigint, code string, time date, {double_fields_ddl(BAR_VALUE_COLUMNS)}, volume bigint, "
    "fetched_at timestamp"
)
PAST_SCORES_SCHEMA = (
    "index string, model string, run_date date, attempt int, bid double, target double, "
    "probability array<double>, prediction double"
)

VENDOR_BAR_SCHEMA = f"time date, {double_fields_ddl(BAR_VALUE_COLUMNS)}, other_fields map<string, string>"
RAW_STORE_SCHEMA = f"code string, pos int, fetch_id bigint, {VENDOR_BAR_SCHEMA}"

BAR_SLOTS_SCHEMA = ", ".join(
    f"{slot} struct<{double_fields_ddl(BAR_FEATURES)}>" for slot in BAR_SLOTS
)
TRAINING_ROWS_SCHEMA = f"index string, code string, {BAR_SLOTS_SCHEMA}, label double"
SCORING_ROWS_SCHEMA = (
    f"index string, code string, {BAR_SLOTS_SCHEMA}, bid double, target double"
)

INPUT_SCHEMAS = {
    "listing_pages": LISTING_PAGES_SCHEMA,
    "history_responses": HISTORY_RESPONSES_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "daily_bars": DELIVERIES_SCHEMA,
    "bar_updates": DELIVERIES_SCHEMA,
    "training_rows": TRAINING_ROWS_SCHEMA,
    "scoring_rows": SCORING_ROWS_SCHEMA,
    "past_scores": PAST_SCORES_SCHEMA,
}
