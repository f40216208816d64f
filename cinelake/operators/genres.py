"""Genre name resolution. Movies have ids that need a lookup table; shows already have names."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    forall,
    from_json,
    json_object_keys,
    lit,
    map_contains_key,
    map_from_entries,
    nullif,
    nvl2,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cinelake.feeds import MOVIES
from cinelake.functions import genre_text
from cinelake.functions.genre_text import UNKNOWN, join_genres, empty_genres
from cinelake.functions.json_text import edit_object
from cinelake.functions.json_values import (
    as_integer,
    as_text,
    parse_record,
    record_type,
)
from cinelake.functions.text import is_digits, strip, to_integer
from cinelake.operators.frames import compute_once, last_per_key

MAX_INLINE_GENRES = 1_000
SALT_BUCKETS = 256
_NAMES = "_names"


class GenreLookup:
    """Resolves the ids in genre arrays to names using a table of ``genre_id`` and ``genre``.

    A lookup of at most ``inline_limit`` rows is inlined in the plan as a map literal, so the
    titles are neither exploded nor shuffled. A larger one is joined to the distinct id arrays.
    """

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_GENRES):
        self.table = table.select("genre_id", "genre")
        rows = self.table.head(inline_limit + 1)
        self._constant = None
        if len(rows) <= inline_limit:
            entries_json = lit(json.dumps([row.asDict() for row in rows]))
            self._constant = map_from_entries(
                from_json(entries_json, "array<struct<genre_id:bigint,genre:string>>")
            )

    def for_analysis(self, titles: DataFrame) -> DataFrame:
        """Resolve ``genres`` to trimmed, non-null names. A null array becomes empty."""
        show_genres = transform(array_compact("genres"), strip)
        resolved = self._name_movie_ids(titles, "genres", show_genres)
        return resolved.withColumn("genres", coalesce("genres", empty_genres()))

    def for_export(self, titles: DataFrame) -> DataFrame:
        """Resolve ``genres`` to untrimmed names. A null or empty array becomes ['Unknown']."""
        normalized = titles.withColumn("genres", nullif("genres", empty_genres()))
        resolved = self._name_movie_ids(normalized, "genres", array_compact("genres"))
        return resolved.withColumn("genres", coalesce("genres", lit([UNKNOWN])))

    def clean_text(self, df: DataFrame) -> DataFrame:
        """Normalize ``genres`` strings to the export format. Malformed lists are left unchanged."""
        parsed = compute_once(df, "items", genre_text.bracketed_list(col("genres")))
        cleaned = coalesce(
            join_genres(col("items")), nullif("genres", lit("")), lit(UNKNOWN)
        )
        resolved = self._name_movie_ids(parsed, "items", col("items"))
        return resolved.withColumn("genres", cleaned).drop("items")

    def enrich_movies(self, movies: DataFrame) -> DataFrame:
        """Add ``genres`` to each raw movie's ``doc``, mapping each id to its name or 'Unknown'.

        Null names are preserved. The result also has ``title`` and ``genres`` columns.
        """
        record = col("record")
        ids = transform(
            record[MOVIES.genres_key].try_cast("array<variant>"), as_integer
        )
        names = transform(ids, _name_or_unknown)
        enriched_doc = edit_object(col("doc"), {"genres": col("genres")})
        keys = [MOVIES.genres_key, MOVIES.title_key]
        parsed = compute_once(movies, "record", parse_record(col("doc"), keys))
        return (
            self._with_names(parsed, ids)
            .withColumn("genres", coalesce(names, empty_genres()))
            .select(
                "id",
                as_text(record[MOVIES.title_key]).alias("title"),
                "genres",
                nvl2(record, enriched_doc, "doc").alias("doc"),
            )
        )

    def _name_movie_ids(
        self, titles: DataFrame, column: str, show_genres: Column
    ) -> DataFrame:
        """Filter a movie's genres to numeric ids and resolve them. Unmapped ids are kept as is."""
        codes = when(col("source") == MOVIES.source, F.filter(column, is_digits))
        names = transform(
            codes, lambda code: coalesce(_lookup_name(_as_id(code)), code)
        )
        genres = when(col("source") == MOVIES.source, names).otherwise(show_genres)
        with_lookup = self._with_names(titles, transform(codes, _as_id))
        return with_lookup.withColumn(column, genres).drop(_NAMES)

    def _with_names(self, df: DataFrame, ids: Column) -> DataFrame:
        """Add an id-to-name map column that covers each row's ``ids``."""
        if self._constant is not None:
            return df.withColumn(_NAMES, self._constant)
        # Salt the join key to avoid skew from a few very common id arrays and rows with no ids.
        salt = pmod(F.hash("id"), lit(SALT_BUCKETS))
        salted = df.withColumns(
            {"_ids": sort_array(array_distinct(ids)), "_salt": salt}
        )
        name_maps = (
            salted.select("_ids", "_salt")
            .distinct()
            .withColumn("genre_id", explode("_ids"))
            .join(self.table, "genre_id")
            .groupBy("_ids", "_salt")
            .agg(
                map_from_entries(collect_list(struct("genre_id", "genre"))).alias(
                    _NAMES
                )
            )
        )
        return salted.join(name_maps, ["_ids", "_salt"], "left").drop("_ids", "_salt")


def parse_genre_payloads(payloads: DataFrame) -> DataFrame:
    """Parse saved lookup payloads into rows of ``payload_id``, ``genre_id`` and ``genre``.

    Kind 'api' is ``{"genres": [{"id": 1, "name": "x"}]}`` and kind 'file' is ``{"1": "x"}``. A
    payload with any invalid entry is dropped. For duplicate ids, the last entry is kept.
    """
    entries = (
        _with_entries(payloads)
        .select("payload_id", posexplode("entries").alias("pos", "entry"))
        .select(
            "payload_id",
            "entry.genre_id",
            as_text(col("entry.name")).alias("genre"),
            "pos",
        )
    )
    return last_per_key(entries, ["payload_id", "genre_id"], col("pos")).drop("pos")


def latest_genre_names(payloads: DataFrame) -> DataFrame:
    """Merge the payloads into one lookup, taking each id's name from its highest ``payload_id``."""
    return last_per_key(
        parse_genre_payloads(payloads), ["genre_id"], col("payload_id")
    ).drop("payload_id")


def invalid_genre_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that ``parse_genre_payloads`` rejects. An empty genre list is valid."""
    return (
        _with_entries(payloads)
        .filter(col("entries").isNull())
        .select(*payloads.columns)
    )


def unmapped_ids(media: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Return the movie genre ids missing from ``genre_names``, with counts of affected titles."""
    codes = array_distinct(F.filter("genres", is_digits))
    return (
        media.filter(col("source") == MOVIES.source)
        .select("id", posexplode(codes).alias("pos", "genre_code"))
        .groupBy("genre_code")
        .agg(
            count("*").alias("titles"),
            count_if(col("pos") == 0).alias("as_primary"),
            F.min("id").alias("first_id"),
        )
        .join(genre_names, _as_id(col("genre_code")) == col("genre_id"), "left_anti")
    )


def compare_genre_parsers(df: DataFrame) -> DataFrame:
    """Parse each distinct ``genres`` string with the dashboard, report and training parsers."""
    raw_genres = col("genres")
    return (
        df.filter(raw_genres.isNotNull())
        .groupBy("genres")
        .agg(count("*").alias("titles"))
        .withColumns(
            {
                "dashboard": genre_text.dashboard_genres(raw_genres),
                "report": genre_text.report_genres(raw_genres),
                "training": genre_text.training_genres(raw_genres),
            }
        )
    )


def _with_entries(payloads: DataFrame) -> DataFrame:
    """Add each payload's parsed ``entries``, or null if any part of the payload is invalid."""
    record = col("record")
    api_entries = transform(
        record["genres"].try_cast(f"array<{record_type(['id', 'name'])}>"),
        lambda entry: _genre_entry(as_integer(entry["id"]), entry["name"]),
    )
    file_entries = transform(
        json_object_keys("body"), lambda key: _genre_entry(to_integer(key), record[key])
    )
    entries = when(col("kind") == "api", api_entries).when(
        col("kind") == "file", file_entries
    )
    all_valid = forall(
        "entries", lambda e: e["genre_id"].isNotNull() & e["name"].isNotNull()
    )
    return (
        compute_once(payloads, "record", parse_record(col("body")))
        .withColumn("entries", entries)
        .withColumn("entries", when(record.isNotNull() & all_valid, col("entries")))
    )


def _genre_entry(genre_id: Column, name: Column) -> Column:
    return struct(genre_id.alias("genre_id"), name.alias("name"))


def _as_id(code: Column) -> Column:
    return code.try_cast("bigint")


def _lookup_name(genre_id: Column) -> Column:
    return try_element_at(_NAMES, genre_id)


def _name_or_unknown(genre_id: Column) -> Column:
    return when(map_contains_key(_NAMES, genre_id), _lookup_name(genre_id)).otherwise(
        UNKNOWN
    )
