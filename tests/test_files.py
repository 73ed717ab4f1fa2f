"""Test the raw file readers and output writers. The malformed lines are synthetic."""

import gzip
from datetime import datetime

import pytest

from tallyard.sinks.folders import write_csv, write_table, write_text
from tallyard.sources.review_files import check_reviews, read_review_keys
from tallyard.sources.station_files import (
    check_register,
    read_register,
    read_station_list,
)
from tallyard.sources.text import read_lines
from tests.building import create_df, read_output_lines, write_lines
from tests.comparing import to_sorted_rows

NOON = datetime(2024, 3, 1, 12)


def test_read_lines_accepts_file_directory_glob_or_uri(spark, tmp_path):
    uncompressed_path = write_lines(tmp_path / "a.txt", ["one", "", "two"])
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"three\r\nfour"))

    def collect_lines(path) -> list[str]:
        return [line for (line,) in to_sorted_rows(read_lines(spark, str(path)))]

    assert collect_lines(uncompressed_path) == ["", "one", "two"]
    assert collect_lines(tmp_path / "*.gz") == ["four", "three"]
    assert (
        collect_lines(tmp_path)
        == collect_lines(tmp_path.as_uri())
        == ["", "four", "one", "three", "two"]
    )


def test_read_lines_rejects_http_urls_with_helpful_error(spark):
    with pytest.raises(ValueError, match="storage that the cluster can read"):
        read_lines(spark, "https://example.com/words.txt")


def test_read_review_keys_skips_headers_on_any_line(spark, tmp_path):
    lines = [
        '1,P1,U1,"Doe, J."',
        "Id,ProductId,UserId,Title",
        "2,P2",
        "",
        "3,ProductId,U2 ",
    ]
    keys_df = read_review_keys(spark, write_lines(tmp_path / "a.csv", lines))
    assert to_sorted_rows(keys_df.dropna()) == [("U1", "P1"), ("U2 ", "ProductId")]


def test_check_reviews_assigns_first_matching_status(spark, tmp_path):
    status_by_line = {
        '1,P,U,"Doe, ""J""",0,1,5,99,"", text ': "ok",
        "x,,U,n,0,1,5,99,s": "bad_shape",
        "x,,U,n,0,1,5,99,s,t": "bad_number",
        '1,"",U,n,0,1,5,99,s,t': "no_key",
    }
    validated_df = check_reviews(spark, write_lines(tmp_path / "a.csv", status_by_line))
    valid_line, *invalid_lines = status_by_line
    assert dict(to_sorted_rows(validated_df.select("bad_line", "status"))) == {
        None: status_by_line[valid_line],
        **{line: status_by_line[line] for line in invalid_lines},
    }
    assert to_sorted_rows(validated_df.filter("status = 'ok'")) == [
        ("ok", 1, "P", "U", 'Doe, "J"', 0, 1, 5, 99, None, " text ", None)
    ]


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    lines = ['1,P,U,"cut off', "2,P,U,n,0,1,5,99,s,t"]
    validated_df = check_reviews(spark, write_lines(tmp_path / "a.csv", lines))
    assert to_sorted_rows(validated_df.select("status", "review_id")) == [
        ("bad_shape", None),
        ("ok", 2),
    ]


def test_excessive_delimiters_do_not_affect_other_lines(spark, tmp_path):
    commas = "," * 25_000
    lines = [
        commas,
        f'a"b{commas}"c',
        f'2,P,U,n,0,1,5,99,s,"{commas}{2 * chr(34) * 9_000}"',
    ]
    validated_df = check_reviews(spark, write_lines(tmp_path / "a.csv", lines))
    assert to_sorted_rows(validated_df.select("status", "review_id")) == [
        ("bad_shape", None)
    ] * 2 + [("ok", 2)]


@pytest.mark.parametrize("padded", [0, 1], ids=["odd file first", "odd file last"])
def test_mismatched_header_does_not_affect_other_lines(spark, tmp_path, padded):
    def write_input_dir(name: str, *files: list[str]) -> str:
        # Pad one file to control the read order: Spark reads the larger file first.
        for index, lines in enumerate(files):
            write_lines(
                tmp_path / name / f"{index}.tsv", lines + [""] * 500 * (index == padded)
            )
        return str(tmp_path / name)

    header = "station\tused_slots\tfree_slots\ttimestamp"
    row = f"4\t7\t0\t{NOON}"
    validated_df = check_register(
        spark, write_input_dir("tab", [f"{header}\t", row], [header, row])
    )
    assert to_sorted_rows(validated_df.select("status")) == [
        ("bad_shape",),
        ("ok",),
        ("ok",),
    ]

    swapped_header_dir = write_input_dir(
        "swapped", ["station\tfree_slots\tused_slots\ttimestamp", row], [header, row]
    )
    assert (
        to_sorted_rows(read_register(spark, swapped_header_dir).dropna())
        == [(4, "7", "0", NOON)] * 2
    )
    by_header_df = read_register(spark, swapped_header_dir, by_header=True)
    assert to_sorted_rows(by_header_df) == [(4, "0", "7", NOON), (4, "7", "0", NOON)]

    short_header_dir = write_input_dir(
        "short", ["id\tname"], ["1\tnorth\t2.1\t41.3\tA"]
    )
    stations_df = read_station_list(spark, short_header_dir)
    assert to_sorted_rows(stations_df.dropna()) == [(1, "north", "2.1", "41.3", "A")]


def test_register_columns_are_resolved_by_name(spark, tmp_path):
    header = "station\ttimestamp\tgateway\tused_slots\tfree_slots"
    path = write_lines(
        tmp_path / "a.tsv", ["", header, f"4\t{NOON}\tg1\t7\tn/a", header]
    )
    assert to_sorted_rows(read_register(spark, path, by_header=True)) == [
        (4, "7", "n/a", NOON)
    ]
    assert to_sorted_rows(check_register(spark, path, by_header=True)) == [
        ("ok", 4, "7", "n/a", NOON, None)
    ]


def test_column_names_are_read_only_from_first_line(spark, tmp_path):
    lines = [f"4\t7\t1\t{NOON}", "timestamp\tfree_slots\tused_slots\tstation"]
    validated_df = check_register(
        spark, write_lines(tmp_path / "a.tsv", lines), by_header=True
    )
    assert to_sorted_rows(validated_df.select("status", "ts")) == [
        ("bad_station", None),
        ("ok", NOON),
    ]


def test_extra_station_columns_pass_through(spark, tmp_path):
    path = write_lines(tmp_path / "a.tsv", ["zone\tid\tname", "A\t1\tnorth", "\tnew-2"])
    stations_df = read_station_list(spark, path, by_header=True)
    assert stations_df.columns == ["station_id", "station_name", "zone"]
    assert to_sorted_rows(stations_df) == [(1, "north", "A"), (None, None, None)]


def test_write_csv_preserves_commas_quotes_and_spaces(spark, tmp_path):
    write_csv(
        create_df(spark, "a string, b string", [('x, "y"', " z ")]), str(tmp_path)
    )
    assert read_output_lines(tmp_path) == ["a,b", '"x, ""y""", z ']


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    for rows in ([(1, 1), (2, 2)], [(3, 2)]):
        written_df = write_table(
            create_df(spark, "n int, day int", rows), str(tmp_path), "day"
        )
    assert to_sorted_rows(written_df) == [(3, 2)]


@pytest.mark.parametrize("folder", ["plain", "draft [2]"])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, folder, target):
    write_lines(tmp_path / folder / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        write_text(
            create_df(spark, "line string", [("new",)]), str(tmp_path / folder / target)
        )
    assert (tmp_path / folder / "notes.txt").read_text() == "keep me\n"
