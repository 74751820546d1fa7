"""Tests for source file ingestion. All files are synthetic, and several are deliberately malformed."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from earshot.plans.refresh import land_feeds, land_csv, land_json_lines, land_table
from earshot.quality.profile import profile_json_fields
from earshot.sources.archive import unpack_archive
from earshot.sources.feeds import EVENT_LOGS, USERS
from earshot.sources.landing import (
    to_bronze_rows,
    list_files,
    read_csv,
    read_json_lines,
)
from tests.support import (
    assert_rows,
    utc_datetime,
    make_df,
    collect_rows,
    settings,
    write_files,
)


def test_csv_columns_are_mapped_by_header_per_file(spark, tmp_path):
    files = {
        "a.csv": "\n  \nid,name\n1,Ann\n\n1,Ann\n",
        "b [1]+%.csv": "name,note,id\r\nBob,new,2\r\n",
        "c.csv": "id\n3",
        "only_header.csv": "id,name\n",
        "nothing.csv": "",
    }
    df = read_csv(
        spark, list_files(spark, write_files(tmp_path, files)), ["id", "name"]
    )
    assert_rows(
        df.select("id", "name", "note", "_source_file"),
        [("1", "Ann", None, "a.csv")] * 2
        + [("2", "Bob", "new", "b [1]+%.csv"), ("3", None, None, "c.csv")],
    )
    assert df.select("_ingest_ts").distinct().count() == 1


def test_csv_values_preserve_raw_text(spark, tmp_path):
    expected_by_line = {
        " 1 , Füße ": (" 1 ", " Füße "),
        '2,"a, \\"b\\""': ("2", 'a, "b"'),
        '3,""': ("3", None),
        "4": ("4", None),
        "5,NA,surplus": ("5", "NA"),
        ",": (None, None),
        "#6,null": ("#6", "null"),
        "7,back\\slash": ("7", "back\\slash"),
        "id,name": ("id", "name"),
    }
    source_dir = write_files(
        tmp_path, {"a.csv": "\n".join(["id,name", *expected_by_line])}
    )
    assert_rows(
        read_csv(spark, list_files(spark, source_dir)).select("id", "name"),
        expected_by_line.values(),
    )


@pytest.mark.parametrize("split_bytes", ["700", "1024", "128m"])
def test_csv_rows_are_independent_of_split_size(spark, tmp_path, split_bytes):
    csv_body = "".join(f"{number},n\n" for number in range(300))
    files = {
        "a.csv": " \n" * 1500 + "id,name\n1,Ann\nid,name\n2,Bob\n",
        "b.csv": f"id,name\n{csv_body}id,name\n",
    }
    expected = [
        ("1", "Ann"),
        ("2", "Bob"),
        *[("id", "name")] * 2,
        *((str(number), "n") for number in range(300)),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(
            read_csv(spark, list_files(spark, write_files(tmp_path, files))).select(
                "id", "name"
            ),
            expected,
        )


def test_source_file_is_relative_to_feed_directory(spark, tmp_path):
    expected_by_path = {
        "users.csv": "users.csv",
        "users/d1/part-0.csv": "d1/part-0.csv",
        "users/d 2/users/é%20.csv": "d 2/users/é%20.csv",
        "users/d3/file_name=a%3Db.csv/part=0/part-1.txt": "d3/a=b.csv",
        "users_old/part-0.csv": "users_old/part-0.csv",
    }
    source_dir = write_files(
        tmp_path / "users" / "my source",
        dict.fromkeys(expected_by_path, "user_id\nu1\n"),
    )
    assert_rows(
        USERS.read_all(spark, source_dir).select("_source_file"),
        [(path,) for path in expected_by_path.values()],
    )


def test_unclosed_quote_does_not_corrupt_other_lines(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": 'id,name\n1,"open\n2,Bob\n'})
    rows = collect_rows(
        read_csv(spark, list_files(spark, source_dir)).select("id", "name")
    )
    assert len(rows) == 2 and ("2", "Bob") in rows


def test_conflicting_headers_get_unique_column_names(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": "ID,id,,_source_file\nw,x,y,z\n"})
    row = (
        read_csv(spark, list_files(spark, source_dir), ["id"])
        .drop("_ingest_ts")
        .first()
        .asDict()
    )
    assert row == {
        "id": "x",
        "ID_0": "w",
        "_2": "y",
        "_source_file_3": "z",
        "_source_file": "a.csv",
    }


def test_json_values_preserve_raw_text(spark, tmp_path):
    expected_by_line = {
        '{"v": 5}': "5",
        '{"v": 5.0}': "5.0",
        '{"v": 1.50e3}': "1.50e3",
        '{"v": -0}': "-0",
        '{"v": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"v": true}': "true",
        '{"v": ""}': "",
        '{"v": " a\\u00e9\\"\\n"}': ' aé"\n',
        '{"v": {"a" : [1.0, "}"]}}': '{"a" : [1.0, "}"]}',
        '{"v": null}': None,
        '{"V": 1, "other": {"v": 2}}': None,
        '{"v": 1, "v": 2.50}': "2.50",
        ' {"\\u0076": 3}\r': "3",
        "{}": None,
    }
    source_dir = write_files(
        tmp_path, {"a.json": "\n".join(["", " \t", *expected_by_line])}
    )
    df = read_json_lines(spark, list_files(spark, source_dir), {"v": "value"})
    assert_rows(
        df.select("value", "_corrupt_record"),
        [(value, None) for value in expected_by_line.values()],
    )


@pytest.mark.parametrize("depth", [1, 65, 500])
def test_deeply_nested_json_preserves_all_fields(spark, tmp_path, depth):
    nested = "[ " * depth + '"],\\"{", 1.0' + "]" * depth
    line = f'{{"deep": {nested}, "v": 1.50, "w" : {{"a": 1}}, "name": "é😀" }}'
    df = read_json_lines(
        spark,
        list_files(spark, write_files(tmp_path, {"a.json": line})),
        {"v": "v", "w": "w"},
    )
    assert_rows(
        df.select("v", "w", "_other_fields"),
        [("1.50", '{"a": 1}', f'{{"deep": {nested},"name": "é😀"}}')],
    )
    profile_df = profile_json_fields(
        make_df(spark, "file_name string, line_text string", [("a", line)]), []
    )
    expected_types = {"deep": "array", "v": "number", "w": "object", "name": "string"}
    assert_rows(profile_df.select("field_name", "json_type"), expected_types.items())


def test_json_key_discovery_has_no_limit(spark, tmp_path):
    source_dir = write_files(
        tmp_path,
        {"a.json": json.dumps({f"k{number}": number for number in range(1001)})},
    )
    assert_rows(
        read_json_lines(spark, list_files(spark, source_dir)).select("k0", "k1000"),
        [("0", "1000")],
    )


def test_malformed_or_non_object_json_is_preserved_as_corrupt_record(spark, tmp_path):
    invalid_lines = [
        '{"v": 1',
        '{"v": 1} tail',
        '{"v": 1}{"v": 2}',
        '{"v": 1},{"v": 2}',
        "{'v': 1}",
    ]
    invalid_lines += ['[{"v": 1}]', "null", "7"]
    source_dir = write_files(tmp_path, {"a.json": "\n".join(invalid_lines)})
    df = read_json_lines(spark, list_files(spark, source_dir), {"v": "v"})
    assert_rows(
        df.select("v", "_corrupt_record"), [(None, line) for line in invalid_lines]
    )


def test_undeclared_json_keys_are_preserved_or_discovered(spark, tmp_path):
    files = list_files(
        spark,
        write_files(tmp_path, {"a.json": '{"a": 1, "b": [2], "c": "x"}\n{"a": 3}'}),
    )
    other_fields = [
        row[0]
        for row in read_json_lines(spark, files, {"a": "a"})
        .select("_other_fields")
        .collect()
    ]
    assert [text and json.loads(text) for text in other_fields] == [
        {"b": [2], "c": "x"},
        None,
    ]
    assert_rows(
        read_json_lines(spark, files).select("a", "b", "c"),
        [("1", "[2]", "x"), ("3", None, None)],
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    rows = [
        ("b", '{"a": 1, "a": "1", "n": null}'),
        ("a", '{"a": "x", "o": {"a": []}}'),
        ("a", '{"a": 1'),
    ]
    assert_rows(
        profile_json_fields(
            make_df(spark, "file_name string, line_text string", rows), ["a"]
        ),
        [
            ("a", "string", 2, 2, "a", True),
            ("n", "null", 1, 1, "b", False),
            ("o", "object", 1, 1, "a", False),
        ],
    )


def test_unpack_archive_splits_large_file_into_parts_with_headers(spark, tmp_path):
    lines = ["", "id,name", *(f"{number},n{number}" for number in range(9))]
    archive_rows = [("a/b=c.csv", line_no, text) for line_no, text in enumerate(lines)]
    archive_df = make_df(
        spark, "file_name string, line_no bigint, line_text string", archive_rows
    )
    unpack_archive(archive_df, str(tmp_path), has_header=True, lines_per_part=4)
    files = list_files(spark, str(tmp_path))
    assert len(files) == 3
    expected = [(str(number), f"n{number}", "a/b=c.csv") for number in range(9)]
    assert_rows(read_csv(spark, files).select("id", "name", "_source_file"), expected)


def test_to_bronze_rows_casts_typed_columns_to_string(spark):
    ddl = "`a.b` bigint, x double, day date, moment timestamp, flag boolean, data binary, list array<int>"
    values = (
        -1,
        0.1,
        date(2025, 3, 9),
        utc_datetime("2025-03-09T02:30:00.250"),
        True,
        b"\xff",
        [1, None],
    )
    df = to_bronze_rows(
        make_df(spark, ddl, [values, (None,) * 7]),
        datetime(2025, 1, 1, tzinfo=timezone.utc),
    )
    expected_strings = (
        "-1",
        "0.1",
        "2025-03-09",
        "2025-03-09 02:30:00.25",
        "true",
        "FF",
        "[1,null]",
    )
    assert_rows(
        df,
        [
            (*expected_strings, "", utc_datetime("2025-01-01")),
            (*(None,) * 7, "", utc_datetime("2025-01-01")),
        ],
    )


def test_land_table_overwrites_existing_table(spark, warehouse):
    land_table(make_df(spark, "a int, b int", [(1, 2)]), warehouse, "numbers")
    table = land_table(make_df(spark, "c int", [(3,)]), warehouse, "numbers")
    assert_rows(table.read().drop("_source_file", "_ingest_ts"), [("3",)])


def test_csv_and_json_files_land_under_custom_table_name(warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "ratings.csv": "stars,by\n05,u1\n",
            "ads/1.json": '{"slot": 1.50}\n{"brand": "x"}\n',
        },
    )
    ratings_df = land_csv(str(tmp_path / "ratings.csv"), warehouse, "ratings").read()
    assert_rows(
        ratings_df.select("stars", "by", "_source_file"), [("05", "u1", "ratings.csv")]
    )
    ads_df = land_json_lines(str(tmp_path / "ads"), warehouse, "ads").read()
    assert_rows(ads_df.select("slot", "brand"), [("1.50", None), (None, "x")])
    with pytest.raises(ValueError, match="table name"):
        land_csv(str(tmp_path / "ratings.csv"), warehouse, "../ratings")


def test_missing_input_fails_before_any_write(warehouse, tmp_path):
    source_dir = write_files(tmp_path, {"users.csv": "user_id\nu1\n"})
    with pytest.raises(AnalysisException, match="event_logs"):
        land_feeds(source_dir, warehouse, [USERS, EVENT_LOGS])
    assert warehouse.table(USERS.table).versions() == []
