"""End-to-end CLI tests covering arguments, output directories, console output and logging."""

import json
import re
from dataclasses import asdict

import pytest

from tallyard.cli import build_parser, main
from tallyard.jobs import station_criticality, word_count
from tallyard.jobs.station_criticality import Config, load_config
from tallyard.plans.catalogue import get_all_queries
from tests.building import create_df, read_output_lines, write_lines
from tests.comparing import to_sorted_rows

REGISTER_LINES = [
    "station\tused_slots\tfree_slots\ttimestamp",
    "1\t3\t0\t2008-05-15 12:01:00",
    "1\tx\t\t2008-05-15 12:05:00",
    "1\t2\tabc\t2008-05-15 12:09:00",
    "1\t2\t5\t2008-05-15 12:30:00",
    "2\t4\t1\t2008-05-16 09:05:00",
    "9\t7\t0\t2008-05-18 00:10:00",
    "9\t7\t0\t2008-05-12 02:10:00",
    "9\t7\t0\t2008-05-12 10:10:00",
    "??\t7\t0\tnever",
    *["2\t4\t0\t2008-05-17 08:00:00"] * 3,
    *["2\t4\t1\t2008-05-17 08:00:00"] * 17,
]


@pytest.fixture(autouse=True)
def in_empty_folder(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)


def run(command: str, *args, **options) -> None:
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])


def parse_printed_rows(capsys) -> list[list[str]]:
    """Parse the table printed to stdout into rows of cells, excluding the header."""
    lines = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
    return [[cell.strip() for cell in line.split("|")] for line in lines[1:]]


def test_word_count_prints_top_100_without_writing_output(tmp_path, capsys, caplog):
    rare_words = [f"w{n:03d}" for n in range(120)]
    input_path = write_lines(
        tmp_path / "in.txt", [" ".join(rare_words), "The cat, the END"]
    )
    run("word-count", input_path=input_path, output_path=tmp_path / "out")

    expected = [
        ("the", 2),
        ("cat", 1),
        ("end", 1),
        *((word, 1) for word in rare_words[:97]),
    ]
    assert parse_printed_rows(capsys) == [
        [str(r), w, str(n)] for r, (w, n) in enumerate(expected, 1)
    ]
    assert not (tmp_path / "out").exists()
    assert re.search("word count started.*word count finished", caplog.text, re.DOTALL)


def test_word_count_writes_filtered_words_and_overwrites_on_rerun(tmp_path):
    input_path = write_lines(
        tmp_path / "in.txt", ["side side side silk silk sing sit sit sit the"]
    )
    options = {"start_with": "SI", "letter_limit": 4, "output_path": tmp_path / "out"}
    run("word-count", input_path=input_path, greater_than=0, **options)
    assert read_output_lines(tmp_path / "out") == ["side", "silk", "sing"]
    run("word-count", input_path=input_path, greater_than=60, **options)
    assert read_output_lines(tmp_path / "out") == ["side", "silk"]


def test_url_takes_precedence_over_input_path(spark, tmp_path):
    write_lines(tmp_path / "remote.txt", ["remote"])
    lines = word_count.read_input(
        spark, "missing.txt", (tmp_path / "remote.txt").as_uri()
    )
    assert to_sorted_rows(lines) == [("remote",)]


def test_job_failure_is_logged(caplog):
    with pytest.raises(ValueError, match="input_path or url"):
        run("word-count")
    assert "word count failed" in caplog.text


def test_product_pairs_are_saved_in_rank_order(tmp_path, capsys):
    purchases = "P1,U2 P2,U2 P1,U1 P3,U1 P2,U1 P4,U3 P1,U3 P3,U3 P1,U4 P3,U4".split()
    lines = [
        "Id,ProductId,UserId,Title",
        *(f"0,{keys},t" for keys in purchases),
        "short",
    ]
    paths = {
        "input_path": write_lines(tmp_path / "in.csv", lines),
        "output_path": tmp_path / "out",
    }

    run("product-pairs", **paths)
    assert read_output_lines(tmp_path / "out") == [
        "(('P1', 'P3'), 3)",
        "(('P1', 'P2'), 2)",
    ]
    assert parse_printed_rows(capsys) == [
        ["1", "P1", "P3", "3"],
        ["2", "P1", "P2", "2"],
    ]

    run("product-pairs", "--id_characters", top=2, **paths)
    assert read_output_lines(tmp_path / "out") == ["(('1', 'P'), 4)", "(('3', 'P'), 3)"]


def test_product_pairs_reads_input_from_url(tmp_path):
    write_lines(tmp_path / "in.csv", ["1,A,U", "2,B,U", "3,A,V", "4,B,V"])
    run(
        "product-pairs",
        url=(tmp_path / "in.csv").as_uri(),
        output_path=tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == ["(('A', 'B'), 2)"]


def test_station_criticality_writes_sorted_report(tmp_path, capsys):
    stations = ["id\tname\tzone", "1\tnorth\tzone A, upper", "2\tsouth\tzone B"]
    config = Config(
        input_register=write_lines(tmp_path / "register.tsv", REGISTER_LINES),
        input_stations=write_lines(tmp_path / "stations.tsv", stations),
        output_results=str(tmp_path / "report"),
        display_amount=2,
        columns_by_header=True,
    )
    config_file = write_lines(tmp_path / "c.json", [json.dumps(asdict(config))])
    run("station-criticality", config=config_file)

    assert read_output_lines(tmp_path / "report") == [
        "station,dayofweek,hour,criticality,zone",
        ",,,1.0,",
        "9,Mon,10,1.0,",
        "9,Mon,2,1.0,",
        "9,Sun,0,1.0,",
        '1,Thu,12,0.75,"zone A, upper"',
        "2,Sat,8,0.15,zone B",
    ]
    assert len(parse_printed_rows(capsys)) == 2


def test_skip_unreadable_excludes_malformed_values_from_report(spark, tmp_path):
    config = Config(
        input_register=write_lines(tmp_path / "register.tsv", REGISTER_LINES[:6]),
        input_stations=write_lines(tmp_path / "stations.tsv", ["id\tname"]),
        output_results=str(tmp_path / "report"),
        skip_unreadable=True,
        columns_by_header=True,
    )
    assert to_sorted_rows(station_criticality.run(spark, config)) == [
        (1, "Thu", "12", 0.5)
    ]


def test_parses_spark_options_before_subcommand():
    args = build_parser().parse_args(["--master=local[2]", "--conf", "a.b=c=d", "list"])
    assert (args.master, args.conf) == ("local[2]", [("a.b", "c=d")])
    with pytest.raises(SystemExit):
        main(["--conf", "no value", "list"])


def test_load_config_falls_back_to_default_file(spark, tmp_path):
    with pytest.raises(ValueError, match="--files"):
        load_config(spark, None)
    paths = {"input_register": "r", "input_stations": "s", "output_results": "o"}
    write_lines(
        tmp_path / "report_cfg.json", [json.dumps(paths | {"criticality_limit": 40})]
    )
    assert load_config(spark, None) == Config(
        **paths, criticality_limit=40, display_amount=200
    )


def test_config_errors_name_missing_or_invalid_keys():
    with pytest.raises(ValueError, match="lacks input_stations, output_results"):
        Config.from_json('{"input_register": "r"}')
    with pytest.raises(ValueError, match="criticality_limit"):
        Config("r", "s", "o", criticality_limit="15")


def test_ingest_partitions_by_date_and_overwrites_both_outputs_on_rerun(
    spark, tmp_path
):
    outputs = {"table_path": tmp_path / "table", "quarantine_path": tmp_path / "bad"}
    for lines in (REGISTER_LINES, [*REGISTER_LINES[:6], "cut off"]):
        run(
            "ingest",
            "register",
            input_path=write_lines(tmp_path / "in.tsv", lines),
            **outputs,
        )

    partitions = sorted(
        path.name for path in (tmp_path / "table").glob("reading_date=*")
    )
    assert partitions == ["reading_date=2008-05-15", "reading_date=2008-05-16"]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("bad_shape", "cut off")
    ]


def test_ingest_rejects_same_table_and_quarantine_path(tmp_path):
    with pytest.raises(ValueError, match="different folders"):
        run(
            "ingest",
            "reviews",
            input_path=tmp_path,
            table_path="out",
            quarantine_path="out/",
        )


def test_merge_is_idempotent(spark, tmp_path, caplog):
    create_df(spark, "line string", [("to be or not to be",)]).write.parquet(
        str(tmp_path / "day1")
    )
    paths = {"input_path": tmp_path / "day1", "table_path": tmp_path / "counts"}
    for _ in range(2):
        run("merge", "word_counts", output_path=tmp_path / "out", **paths)
    assert caplog.text.count("merged before") == 1
    saved = spark.read.parquet(str(tmp_path / "out")).select("word", "n")
    assert dict(to_sorted_rows(saved)) == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_streaming_criticality_report_requires_stations_path(tmp_path):
    with pytest.raises(ValueError, match="stations_path"):
        run(
            "stream",
            "criticality_report",
            input_path=tmp_path,
            table_path=tmp_path / "report",
        )


def test_lists_named_queries_and_saves_query_output(
    spark, small_tables, tmp_path, capsys
):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    run(
        "query",
        "criticality_limit_sweep",
        data_dir=small_tables,
        output_path=tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 101
