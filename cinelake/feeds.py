"""Pagination settings and field mappings for the two upstream feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

SOURCE_FIELD = "_source"
EXTRACTED_AT_FIELD = "_extracted_at"
STORE_ID_FIELD = "_id"


@dataclass(frozen=True)
class FeedConfig:
    """Pagination settings and field mappings for one feed.

    A page body holds its records under ``records_key``, or as a top-level array if that is None.
    ``rating_path`` is the JSON path to the rating, relative to the value under ``rating_key``.
    """

    source: str
    media_type: str
    route: str
    first_page: int
    records_key: str | None
    required_keys: tuple[str, ...]
    title_key: str
    date_key: str
    genres_key: str
    summary_key: str
    rating_key: str
    rating_path: str
    rejects_bad_rating: bool


MOVIES = FeedConfig(
    source="tmdb",
    media_type="movie",
    route="movies",
    first_page=1,
    records_key="results",
    required_keys=(),
    title_key="title",
    date_key="release_date",
    genres_key="genre_ids",
    summary_key="overview",
    rating_key="vote_average",
    rating_path="$",
    rejects_bad_rating=True,
)
SHOWS = FeedConfig(
    source="tvmaze",
    media_type="tvshow",
    route="tv_shows",
    first_page=0,
    records_key=None,
    required_keys=("id", "name", "premiered"),
    title_key="name",
    date_key="premiered",
    genres_key="genres",
    summary_key="summary",
    rating_key="rating",
    rating_path="$.average",
    rejects_bad_rating=False,
)
FEEDS = (MOVIES, SHOWS)
SOURCES = [feed.source for feed in FEEDS]

# The movie feed's published genre ids, used as a fallback when a catalogue has no lookup table.
MOVIE_GENRES = {
    12: "Adventure",
    14: "Fantasy",
    16: "Animation",
    18: "Drama",
    27: "Horror",
    28: "Action",
    35: "Comedy",
    36: "History",
    37: "Western",
    53: "Thriller",
    80: "Crime",
    99: "Documentary",
    878: "Science Fiction",
    9648: "Mystery",
    10402: "Music",
    10749: "Romance",
    10751: "Family",
    10752: "War",
    10770: "TV Movie",
}


def per_feed(build_expr: Callable[[FeedConfig], Column | str | int | bool]) -> Column:
    """Return ``build_expr(feed)`` for the feed matching each row's ``source``, or null if unknown."""
    first_feed, *other_feeds = FEEDS
    case_expr = when(col("source") == first_feed.source, build_expr(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(col("source") == feed.source, build_expr(feed))
    return case_expr
