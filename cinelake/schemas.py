"""Explicit schemas for the stored tables. Readers never rely on schema inference."""

FEED_PAGES = "crawl_id bigint, source string, page int, fetched_at timestamp, status int, body string"
PAGE_KEY = ["crawl_id", "source", "page"]

MESSAGES = (
    "msg_offset bigint, msg_partition int, topic string, sent_at timestamp, "
    "msg_key string, msg_value binary"
)
MESSAGE_KEY = ["msg_partition", "msg_offset"]

RAW_COLLECTION = "id bigint, doc string"
TITLE_KEY = ["source", "id"]

MEDIA = (
    "id string, title string, type string, release_date string, genres array<string>, "
    "rating double, summary string, runtime int, source string"
)
MEDIA_FIELDS = [field.split()[0] for field in MEDIA.split(", ")]
STORED_MEDIA = f"{MEDIA}, store_id string"
TITLE_SHEET = MEDIA.replace("array<string>", "string")

SHEET_FILES = "file_id bigint, csv_text string"
SYNOPSES = "request_id bigint, received_at timestamp, synopsis string"
EVAL_LOG = "run_id bigint, epoch int, example_id bigint, label string, predicted string"
GENRE_NAMES = "genre_id bigint, genre string"
GENRE_PAYLOADS = "payload_id bigint, kind string, body string"
FILTER_CHOICES = "choice_id bigint, min_rating double, genres array<string>, year_from int, year_to int"
WEB_PAGES = "page_id bigint, url string, html string"
