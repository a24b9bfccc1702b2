"""Text files, and what happens when deliveries come in parts, come twice, or a run is stopped.

The lines here, the broken ones too, are made up for the tests.
"""

import os
from datetime import datetime
from functools import partial
from itertools import permutations

import pytest

from reelrank.concurrency import run_concurrently
from reelrank.plans import ingest
from reelrank.settings import Settings
from reelrank.sources import arrivals
from reelrank.sources.deliveries import MOVIES, RATINGS, read_lines
from reelrank.sources.store import Store
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    SQL_FILES,
    Stopped,
    query_duckdb,
    assert_same_rows,
    session_settings,
    crash_before_commit,
    to_tuples,
    write_inputs,
)

DELIVERY_JOBS = [
    (ingest.load_ratings, "rating_lines", "loaded_ratings"),
    (ingest.load_movies, "movie_lines", "loaded_movies"),
    (ingest.load_users, "user_lines", "loaded_users"),
    (ingest.merge_ratings, "rating_lines", "merged_ratings"),
    (ingest.merge_movies, "movie_lines", "merged_movies"),
    (ingest.merge_users, "user_lines", "merged_users"),
    (ingest.refresh_movie_stats, "rating_lines", "movie_totals"),
]


@pytest.mark.parametrize("job, lines_table, dataset", DELIVERY_JOBS)
def test_each_file_counts_once_whatever_happens(
    spark, tmp_path, output_dir, job, lines_table, dataset
):
    folder = write_inputs(
        tmp_path / "input",
        **{table: EDGE_CASE_TABLES[table] for table in ("ratings", "movies", "users")},
    )
    store = Store(spark, output_dir)

    def deliver(*file_names):
        write_inputs(
            folder,
            **{
                lines_table: [
                    line
                    for line in EDGE_CASE_TABLES[lines_table]
                    if line[1] in file_names
                ]
            },
        )

    def run():
        return job(spark, folder, output_dir=output_dir)

    deliver("day-2.dat", "day-1.dat")
    earlier = run()
    rows_before = to_tuples(earlier)
    version_before = store.current(dataset)
    deliver("day-0.dat")
    with crash_before_commit(dataset), pytest.raises(Stopped):
        run()
    assert store.current(dataset) == version_before
    assert_same_rows(to_tuples(earlier), rows_before)

    # Outcomes describe the latest delivery only, so they differ from those of one run over all files.
    result = run()
    at_once = query_duckdb(folder, SQL_FILES[job.__name__].read_text())
    columns = [column for column in result.columns if column != "outcome"]
    assert_same_rows(
        to_tuples(result.select(columns)), to_tuples(at_once.select(columns))
    )
    assert_same_rows(to_tuples(run()), to_tuples(result))
    bad_lines = ingest.quarantine_lines(
        spark, write_inputs(tmp_path / "all", **EDGE_CASE_TABLES)
    )
    expected = [row for row in to_tuples(bad_lines) if row[0] == lines_table]
    assert_same_rows(to_tuples(store.read_appended(dataset, "quarantine")), expected)


@pytest.mark.parametrize("job, lines_table, dataset", DELIVERY_JOBS)
def test_files_that_land_in_overlapping_parts_count_once(
    spark, odd_dir, tmp_path, job, lines_table, dataset
):
    lines = EDGE_CASE_TABLES[lines_table]
    output_dir = str(tmp_path / "output")
    for part in (lines[::2], lines[1::2] + lines[:1]):
        result = job(
            spark,
            [write_inputs(tmp_path, **{lines_table: part}), odd_dir],
            output_dir=output_dir,
        )
    columns = [column for column in result.columns if column != "outcome"]
    at_once = query_duckdb(odd_dir, SQL_FILES[job.__name__].read_text())
    assert_same_rows(
        to_tuples(result.select(columns)), to_tuples(at_once.select(columns))
    )
    bad_lines = to_tuples(
        query_duckdb(odd_dir, SQL_FILES["quarantine_lines"].read_text())
    )
    quarantined = to_tuples(
        Store(spark, output_dir).read_appended(dataset, "quarantine")
    )
    assert_same_rows(quarantined, [row for row in bad_lines if row[0] == lines_table])


@pytest.mark.parametrize("most_listed", [10, 0])
def test_a_known_name_is_loaded_skipped_or_refused(
    spark, tmp_path, output_dir, monkeypatch, most_listed
):
    monkeypatch.setattr(arrivals, "MAX_LISTED_FILES", most_listed)

    def load(folder, text):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "ratings.dat").write_text(text)
        loaded = ingest.load_ratings(spark, tmp_path / folder, output_dir=output_dir)
        return sorted(row.rating for row in loaded.collect())

    assert (
        load("monday", "1::2::3::4\n")
        == load("monday", "1::2::3::4\n")
        == load("copy", "1::2::3::4\n")
        == [3]
    )
    assert load("tuesday", "1::2::5::4\n") == [3, 5]
    with pytest.raises(arrivals.ChangedDeliveryError, match="monday/ratings.dat"):
        load("monday", "1::2::3::4\n7::7::1::7\n7::7::1::7\n")


@pytest.mark.parametrize(
    "job, kind, stored, line",
    [
        (ingest.merge_movies, "movie", (1, "Stored", "War"), "{}::{}::War"),
        (ingest.merge_users, "user", (1, "F", 25, 0, "Stored"), "{}::F::25::0::{}"),
    ],
)
def test_the_latest_line_wins_in_whatever_order_the_files_are_merged(
    spark, tmp_path, job, kind, stored, line
):
    # For id 1, the latest line only repeats the stored values.
    files = {
        10: ("Oldest", "First"),
        15: ("Between", "Second"),
        20: ("Stored", "Third"),
    }

    def merged_in(order):
        folder = write_inputs(
            tmp_path / "-".join(map(str, order)), **{f"{kind}s": [stored]}
        )
        for day in order:
            texts = [line.format(key, value) for key, value in enumerate(files[day], 1)]
            landed = [
                (100 - 2 * day + at, f"{day}.dat", datetime(2024, 1, day), text)
                for at, text in enumerate(texts)
            ]
            result = job(
                spark,
                write_inputs(folder, **{f"{kind}_lines": landed}),
                output_dir=f"{folder}/output",
            )
        return sorted(to_tuples(result.drop("outcome")))

    expected = [
        stored,
        tuple({1: 2, "Stored": "Third"}.get(value, value) for value in stored),
    ]
    assert (
        run_concurrently(
            spark, *(partial(merged_in, order) for order in permutations(files))
        )
        == [expected] * 6
    )


def test_a_later_merge_writes_only_what_changed(spark, tmp_path, output_dir):
    write_inputs(tmp_path, ratings=[(1, movie_id, 3, 100) for movie_id in range(4)])
    (tmp_path / "ratings-1.dat").write_text("1::0::4::200\n")
    ingest.merge_ratings(spark, tmp_path, output_dir=output_dir)
    (tmp_path / "ratings-2.dat").write_text("1::1::5::200\n1::2::1::50\n1::9::2::10\n")
    assert sorted(
        to_tuples(ingest.merge_ratings(spark, tmp_path, output_dir=output_dir))
    ) == [
        (1, 0, 4, 200, "kept"),
        (1, 1, 5, 200, "updated"),
        (1, 2, 3, 100, "kept"),
        (1, 3, 3, 100, "kept"),
        (1, 9, 2, 10, "inserted"),
    ]
    assert Store(spark, output_dir).read("merged_ratings", "rows").count() == 2


def test_text_files_are_loaded_whatever_their_line_ends(spark, tmp_path, output_dir):
    (tmp_path / "ratings.dat").write_bytes(
        b"\xef\xbb\xbf7::42::4::1000000000\r\n\r\nuser::movie::stars::time\r\n"
    )
    (tmp_path / "ratings-late.dat").write_bytes(b"7::42::4::1000000000\n8::042::5::0")
    assert sorted(
        to_tuples(ingest.load_ratings(spark, tmp_path, output_dir=output_dir))
    ) == [
        *[(7, 42, 4, datetime(2001, 9, 9, 1, 46, 40))] * 2,
        (8, 42, 5, datetime(1970, 1, 1)),
    ]
    quarantine = Store(spark, output_dir).read_appended("loaded_ratings", "quarantine")
    assert sorted(to_tuples(quarantine.select("file_name", "raw_line", "reason"))) == [
        ("ratings.dat", "", "field_count"),
        ("ratings.dat", "user::movie::stars::time", "bad_id"),
    ]


@pytest.mark.parametrize(
    "encoding, title",
    [
        ("UTF-8", '"Échos", 映画: Two '),
        ("ISO-8859-1", '"Échos", ñ: Two '),
        ("cp1252", "“Œuvre” – €5"),
        ("koi8-r", "Эхо"),
    ],
)
def test_titles_survive_in_any_supported_encoding(spark, tmp_path, encoding, title):
    (tmp_path / "movies.dat").write_text(f"1::{title}::Drama|War\n", encoding=encoding)
    loaded = ingest.load_movies(spark, tmp_path, settings=Settings(encoding=encoding))
    assert to_tuples(loaded) == [(1, title, "Drama|War")]


def test_bytes_that_are_not_utf_8_do_not_fail_the_load(spark, tmp_path):
    (tmp_path / "movies.dat").write_bytes(b"1::Caf\xe9::Drama\n")
    assert to_tuples(ingest.load_movies(spark, tmp_path)) == [
        (1, "Caf\N{REPLACEMENT CHARACTER}", "Drama")
    ]


@pytest.mark.parametrize("encoding", ["UTF-16", "shift_jis"])
def test_multi_byte_encodings_are_refused(spark, tmp_path, encoding):
    (tmp_path / "movies.dat").write_text("")
    with pytest.raises(ValueError, match="single-byte"):
        read_lines(spark, tmp_path, MOVIES, encoding)


def test_the_last_line_of_the_latest_text_file_wins(spark, tmp_path):
    write_inputs(tmp_path, users=[])
    (tmp_path / "users-a.dat").write_text(
        "".join(f"1::F::25::0::{number:05d}\n" for number in range(502))
    )
    (tmp_path / "users-b.dat").write_text("1::M::56::20::older file\n")
    os.utime(tmp_path / "users-b.dat", (0, 0))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert to_tuples(ingest.merge_users(spark, tmp_path)) == [
            (1, "F", 25, 0, "00501", "inserted")
        ]


def test_folders_with_equally_named_parts_are_different_deliveries(
    spark, tmp_path, output_dir
):
    for n_delivered in (1, 2):
        folder = tmp_path / f"ratings-{n_delivered}.dat"
        folder.mkdir()
        (folder / "part-0").write_text("1::2::3::4\n")
        assert (
            ingest.load_ratings(spark, tmp_path, output_dir=output_dir).count()
            == n_delivered
        )


def test_only_new_text_files_are_opened_whatever_their_names(
    spark, tmp_path, output_dir
):
    store = Store(spark, output_dir)
    (tmp_path / "ratings old.dat").write_text("1::2::3::4\n")
    ingest.load_ratings(spark, tmp_path, output_dir=output_dir)
    (tmp_path / "ratings [new] {50%}.dat").write_text("5::6::1::7\n")
    (tmp_path / "ratings-empty.dat").write_text("")
    new = arrivals.read_incremental_batch(
        store, "loaded_ratings", tmp_path, RATINGS, "UTF-8"
    ).lines
    assert len([file for file in new.inputFiles() if file.endswith(".dat")]) == 1
    for _ in range(2):
        assert ingest.load_ratings(spark, tmp_path, output_dir=output_dir).count() == 2
    assert store.current("loaded_ratings").number == 2


def test_a_missing_delivery_is_named(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match=r"rating_lines.parquet or ratings\*.dat"
    ):
        read_lines(spark, tmp_path, RATINGS, "UTF-8")
