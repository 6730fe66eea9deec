"""Schemas of the tables that the library reads and writes."""

WATCH_LIST_SCHEMA = (
    "watch_id bigint, url string, base_url string, start_id int, end_id int"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGE_CAPTURES_SCHEMA = f"{PAGES_SCHEMA}, captured_at timestamp_ntz"
LINK_FEED_SCHEMA = (
    "scrape_id bigint, link_id int, name string, url string, site string, page_url string, "
    "scraped_at timestamp_ntz"
)
WEB_RESPONSES_SCHEMA = "url string, http_status int, content_type string, body binary, error string, moved_to string"
LEDGER_SCHEMA = (
    "id bigint, name string, url string, download_date timestamp_ntz, status string, "
    "staging_path string, lake_path string"
)
STATUS_UPDATES_SCHEMA = (
    "seq bigint, name string, status string, lake_path string, issued_at timestamp_ntz"
)
STAGING_FILES_SCHEMA = "staging_path string, content binary, modified_at timestamp_ntz"
LAKE_OBJECTS_SCHEMA = "lake_path string, content binary, modified_at timestamp_ntz"
TRANSFER_LOG_SCHEMA = (
    "attempt_id bigint, started_at timestamp_ntz, step string, host string, name string, "
    "url string, http_status int, n_bytes bigint, elapsed_ms bigint, error string"
)
PUBLISH_RULES_SCHEMA = "rule_id bigint, name_prefix string"
EXPORT_ROWS_SCHEMA = "id bigint, name string, value bigint"

TABLE_SCHEMAS = {
    "watch_list": WATCH_LIST_SCHEMA,
    "pages": PAGES_SCHEMA,
    "page_captures": PAGE_CAPTURES_SCHEMA,
    "link_feed": LINK_FEED_SCHEMA,
    "web_responses": WEB_RESPONSES_SCHEMA,
    "file_ledger": LEDGER_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "staging_files": STAGING_FILES_SCHEMA,
    "lake_objects": LAKE_OBJECTS_SCHEMA,
    "transfer_log": TRANSFER_LOG_SCHEMA,
    "publish_rules": PUBLISH_RULES_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
}

# Columns persisted for each link that a run extracts.
RUN_LINKS_SCHEMA = (
    "page_id bigint, link_id int, name string, url string, page_url string, selected boolean, "
    "scraped_at timestamp_ntz"
)

# Columns persisted for each page that a run requests.
RUN_VISITS_SCHEMA = (
    "page_id bigint, page_url string, base_url string, start_id int, end_id int, http_status int, "
    "error string, n_bytes bigint, anchors array<struct<href: string, label: string>>, "
    "scraped_at timestamp_ntz"
)

LEDGER_COLUMNS = (
    "id",
    "name",
    "url",
    "download_date",
    "status",
    "staging_path",
    "lake_path",
)
