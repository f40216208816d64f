import csv
import io
import json
import re

from hypothesis import example, given
from hypothesis import strategies as st

from cinelake.jobs.export import export_sheet
from cinelake.operators.genres import GenreLookup
from cinelake.plans.sheets import scan_training_csv
from cinelake.schemas import GENRE_NAMES, RAW_COLLECTION, SHEET_FILES, STORED_MEDIA
from cinelake.sources.dataset import load
from cinelake.sources.dumps import read_media_dump
from cinelake.sources.sheets import (
    HEADER,
    SheetExport,
    parse_sheet_files,
    read_sheet_files,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

NUMERIC_CELLS = [("rating", r"-?\d+(\.\d+)?", float), ("runtime", r"-?\d+", int)]
EDGE_CASE_TEXT = st.text(
    'a ,"\\\n\r\t#\x00\ufeff\u2028\u00e9\U0001f3ac', max_size=6
) | st.sampled_from(["NA", "None", "null", '""', "\\N"])


def make_rows_with_titles(texts) -> list[tuple]:
    return [
        (f"tvmaze_{n}", text, "tvshow", "", [text], n / 7, text, n, "tvmaze", f"s{n}")
        for n, text in enumerate(texts)
    ]


def lookup(spark) -> GenreLookup:
    return GenreLookup(make_df(spark, [(21, "Drama")], GENRE_NAMES))


def read_with_python(file_id, text: str) -> list[tuple]:
    rows = []
    for record in csv.DictReader(io.StringIO(text, newline="")):
        cells = {name: record.get(name) or None for name in HEADER}
        for name, pattern, parse in NUMERIC_CELLS:
            cells[name] = (
                parse(cells[name]) if re.fullmatch(pattern, cells[name] or "") else None
            )
        rows.append((file_id, *cells.values()))
    return rows


@given(st.lists(EDGE_CASE_TEXT, min_size=60))
@example(["\r", "\r\n", "\n", " x ", "\\", '\\"', "\x00", '\x00"', "x" * 100_000])
def test_csv_export_round_trips(spark, tmp_path_factory, texts):
    export_dir = tmp_path_factory.mktemp("export")
    exported_df = export_sheet(
        make_df(spark, make_rows_with_titles(texts), STORED_MEDIA),
        lookup(spark),
        export_dir,
    )
    expected = [
        (f"s{n}", f"tvmaze_{n}", text, "tvshow", None, text, n / 7, text, n, "tvmaze")
        for n, text in enumerate(text or None for text in texts)
    ]
    assert_rows_equal(exported_df, expected)
    files = [path.read_bytes().decode() for path in export_dir.glob("*/*.csv")]
    assert_rows_equal(
        exported_df, [row[1:] for text in files for row in read_with_python(0, text)]
    )


def test_export_overwrites_previous_output_and_skips_empty_input(spark, tmp_path):
    def export_titles(texts):
        return export_sheet(
            make_df(spark, make_rows_with_titles(texts), STORED_MEDIA),
            lookup(spark),
            tmp_path / "csv",
        )

    assert export_titles([]).count() == 0
    assert not (tmp_path / "csv").exists()
    export_titles(["old", "older"])
    export_titles(["new"])
    assert_rows_equal(
        SheetExport(spark, tmp_path / "csv").read().select("title"), [("new",)]
    )
    assert_rows_equal(
        read_sheet_files(spark, tmp_path / "csv").select("title"), [("new",)]
    )


def test_parsing_sample_files_matches_python_csv(spark, sample_dir):
    files = load(spark, sample_dir, "sheet_files").collect()
    assert_rows_equal(
        scan_training_csv(spark, sample_dir),
        [row for file in files for row in read_with_python(*file)],
    )


@given(
    st.permutations([*HEADER[1:], "unknown"]),
    st.lists(
        st.lists(EDGE_CASE_TEXT | st.sampled_from(["7", "7.5"]), max_size=12),
        min_size=30,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_parses_any_column_order_and_record_length(
    spark, header, records, eol, has_trailing_eol
):
    def format_csv_row(cells):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    text = eol.join(map(format_csv_row, [header, *records])) + eol * has_trailing_eol
    assert_rows_equal(
        parse_sheet_files(make_df(spark, [(1, text)], SHEET_FILES)),
        read_with_python(1, text),
    )


def test_reads_files_with_bom_unescaped_quote_or_large_field(spark, tmp_path):
    long_title = 'a "quoted", line\n' * 50_000
    texts = [
        '\ufeffid,title\n1,5" disk\n2,x',
        "",
        "id,title\r\n",
        'title,id\n"' + long_title.replace('"', '""') + '",3',
    ]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.csv").write_bytes(text.encode())
    assert_rows_equal(
        read_sheet_files(spark, tmp_path).select("id", "title"),
        [("1", '5" disk'), ("2", "x"), ("3", long_title)],
    )


def test_reading_sample_files_from_disk_matches_python_csv(spark, sample_dir, tmp_path):
    files = load(spark, sample_dir, "sheet_files").collect()
    for file_id, text in files:
        (tmp_path / f"sheet [{file_id}] 100%.csv").write_bytes(text.encode())
    assert_rows_equal(
        read_sheet_files(spark, tmp_path).drop("file_id"),
        [row[1:] for file in files for row in read_with_python(*file)],
    )


def test_media_dump_round_trips_and_missing_dump_is_empty(spark, odd_dir, tmp_path):
    media_df = load(spark, odd_dir, "media")
    empty_df = read_media_dump(spark, tmp_path / "dump")
    assert (empty_df.dtypes, empty_df.count()) == (media_df.drop("store_id").dtypes, 0)
    documents = [
        row.asDict() for row in media_df.withColumnRenamed("store_id", "_id").collect()
    ]
    (tmp_path / "dump").write_text("\n".join(map(json.dumps, documents)))
    assert_rows_equal(
        read_media_dump(spark, tmp_path / "dump"),
        collect_sorted_rows(media_df.drop("store_id")),
    )


def test_enrich_movies_preserves_all_fields(spark):
    movie = {
        "_id": "x",
        "genre_ids": [21, "21", 21.0, None],
        "genres": "old",
        "more": {"a": None},
    }
    enriched_df = lookup(spark).enrich_movies(
        make_df(spark, [(1, json.dumps(movie))], RAW_COLLECTION)
    )
    assert json.loads(enriched_df.first().doc) == movie | {
        "genres": ["Drama"] + ["Unknown"] * 3
    }
