"""Tests for the catalog, file ingestion and CSV exports. Malformed records and edge-case strings are synthetic."""

import itertools
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from sidelined.errors import CommitError, SourceError
from sidelined.jobs import intake
from sidelined.jobs.run import quarantine_of
from sidelined.session import settings
from sidelined.sinks.csv_export import export_csv
from sidelined.sources.catalog import Catalog
from sidelined.sources.csv_files import CSV_DIALECT, read_positional_csv
from sidelined.sources.schemas import columns
from sidelined.sources.text_tables import cast_to_schema
from sidelined.storage import Location
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    parse_utc_timestamp,
    collect_sorted_rows,
)

SPECIAL_CHARACTERS = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "\0", "\ufeff"]
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(SPECIAL_CHARACTERS, repeat=length)
    ),
    *("NA", "null", "\\N", "x," * 600_000),
]


def test_source_location_can_be_overridden(spark, small_dir, empty_dir):
    catalog = Catalog(
        spark, empty_dir, {"club_aliases": f"{small_dir}/club_aliases.parquet"}
    )
    assert catalog["gameweeks"].isEmpty() and not catalog["club_aliases"].isEmpty()


def test_source_error_identifies_missing_source_or_schema_mismatch(spark, tmp_path):
    make_df(spark, "code string", [("1",)]).write.parquet(
        str(tmp_path / "player_prices.parquet")
    )
    catalog = Catalog(spark, str(tmp_path))
    with pytest.raises(
        SourceError, match="player_prices .* code is string.* now_cost is missing"
    ):
        catalog.discover("player_prices")
    for read in (catalog.discover, catalog.__getitem__, Catalog(spark).discover):
        with pytest.raises(SourceError, match="source gameweeks"):
            read("gameweeks")


def test_csv_export_round_trips_edge_case_text(spark, tmp_path):
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = make_df(spark, "first string, n int, last string", [*rows, ("", None, None)])
    assert_rows_equal(
        export_csv(df, Location(spark, tmp_path), "texts"), [*rows, (None, None, None)]
    )


def test_export_is_replaced_only_after_successful_write(spark, tmp_path):
    def read_exported_lines():
        return {
            line
            for part in (tmp_path / "bios").glob("*.csv")
            for line in part.read_text("utf-8").splitlines()
        }

    export_dir = Location(spark, tmp_path)
    export_csv(spark.range(5), export_dir, "bios")
    bios_df = make_df(
        spark,
        "name string, club string, dob date, age int",
        [("Éva", "", date(1990, 1, 5), 33)],
    )
    export_csv(bios_df, export_dir, "bios")
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(9).where(assert_true(col("id") < 8).isNull()),
            export_dir,
            "bios",
        )
    assert read_exported_lines() == {"name,club,dob,age", "Éva,,1990-01-05,33"}
    assert (
        len((export_dir / "_earlier/bios").names()) == 1
        and (export_dir / "_drafts").names() == []
    )


def test_export_is_rolled_back_if_commit_fails(spark, tmp_path, monkeypatch):
    export_dir = Location(spark, tmp_path)
    original_move_to = Location.move_to
    export_csv(spark.range(0, 2, numPartitions=1), export_dir, "ids")
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda src, dst: "_drafts" not in src.path and original_move_to(src, dst),
    )
    with pytest.raises(CommitError):
        export_csv(spark.range(9), export_dir, "ids")
    assert [part.read_text() for part in (tmp_path / "ids").glob("*.csv")] == [
        "id\n0\n1\n"
    ]


def write_and_read_csv(spark, path, content: bytes, line_breaks: bool):
    path.write_bytes(content)
    return read_positional_csv(
        spark, str(path), columns("id int, a string, b string"), (2, 3), line_breaks
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_crlf_terminates_records_in_both_layouts_and_quoted_cr_is_preserved(
    spark, tmp_path, line_breaks
):
    content = (
        b'1,2\r\n2,x,y\r\n3,"x\r"\r\n4,x,"y\r"\r\n\r\n5,\r\n6,x,\r\n7,"x"\r\n8\r\n'
    )
    accepted_df, rejected_df = write_and_read_csv(
        spark, tmp_path / "drop.csv", content, line_breaks
    )
    expected = [(1, "2", None), (2, "x", "y"), (3, "x\r", None), (4, "x", "y\r")]
    assert_rows_equal(
        accepted_df, [*expected, (5, None, None), (6, "x", None), (7, "x", None)]
    )
    assert_rows_equal(
        rejected_df.select("raw_record", "reason"), [("8", "wrong_field_count")]
    )


def test_unclosed_quote_fails_multiline_read_but_otherwise_rejects_one_record(
    spark, tmp_path
):
    content = b'1,a\n2,"open\n' + b"".join(
        b"%d,a\n" % record_id for record_id in range(3, 1001)
    )
    with pytest.raises(SourceError, match="drop.csv"):
        write_and_read_csv(spark, tmp_path / "drop.csv", content, line_breaks=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        accepted_df, rejected_df = write_and_read_csv(
            spark, tmp_path / "drop.csv", content, line_breaks=False
        )
    assert accepted_df.count() == 999 and len(accepted_df.inputFiles()) == 3
    assert_rows_equal(
        rejected_df.select("raw_record", "reason"), [('2,"open', "open_quote")]
    )


@pytest.mark.parametrize("width", [3, 4])
def test_csv_ingestion_preserves_edge_case_text_in_both_layouts(spark, tmp_path, width):
    schema_ddl = "id int, a string, b string, at timestamp"
    rows = [
        (n, text, text, parse_utc_timestamp("2022-12-15 01:02:03.000004"))
        for n, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = make_df(spark, schema_ddl, rows)
    df.select(*df.columns[:width]).write.options(**CSV_DIALECT).csv(
        str(tmp_path / "drop")
    )
    accepted_df, rejected_df = read_positional_csv(
        spark, str(tmp_path / "drop"), columns(schema_ddl), widths=(3, 4)
    )
    assert rejected_df.isEmpty()
    assert_rows_equal(accepted_df, [(*row[:width], None)[:4] for row in rows])


def test_malformed_records_are_quarantined_with_raw_text(run, tmp_path):
    old_layout_record = "1" + ",x" * 14 + ","
    new_layout_record = "2" + ",x" * 15 + ",2022-12-15T00:00:00.000000Z"
    malformed_records = {
        '3,"a,\n""b"': "wrong_field_count",
        "4" + ",x" * 14: "wrong_field_count",
        "5" + ",x" * 17: "wrong_field_count",
        "six" + ",x" * 15: "bad_injury_id",
        "7" + ",x" * 16: "bad_upload_time",
    }
    (tmp_path / "drop.csv").write_text(
        "\n".join([old_layout_record, *malformed_records, new_layout_record])
    )
    accepted_df = intake.load_injury_drops(run, str(tmp_path / "drop.csv"))
    expected = [(1, None, None), (2, "x", parse_utc_timestamp("2022-12-15"))]
    assert_rows_equal(
        accepted_df.select("injury_id", "games_missed", "upload_time"), expected
    )
    assert_rows_equal(
        run.warehouse.read(quarantine_of(intake.RAW_INJURIES)).select(
            "raw_record", "reason"
        ),
        malformed_records.items(),
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("bigint", {"9007199254740993.0": 9007199254740993, "-4": -4}),
        (
            "double",
            {
                "1.0E-7": 1e-7,
                "-inf": -math.inf,
                "Infinity": math.inf,
                "0.30000000000000004": 0.1 + 0.2,
            },
        ),
        ("boolean", {"True": True, "False": False}),
        ("date", {"2022-02-03": date(2022, 2, 3)}),
        ("string", {"": "", "none": "none"}),
    ],
)
def test_cast_to_schema_parses_strings_and_null_markers(spark, kind, expected):
    expected = expected | dict.fromkeys(["nan", "NaN", "NaT", "None", None])
    typed_df = cast_to_schema(
        make_df(spark, "cell string", zip(expected)), {"cell": kind}
    )
    assert [row[0] for row in typed_df.collect()] == list(expected.values())


@pytest.mark.parametrize(
    ("kind", "cell"),
    [
        ("int", "4.5"),
        ("int", ""),
        ("int", "3000000000"),
        ("double", "1d"),
        ("double", "NAN"),
        ("boolean", "yes"),
        ("date", "2022"),
        ("date", "2022-02-30"),
    ],
)
def test_cast_to_schema_raises_on_invalid_value(spark, kind, cell):
    with pytest.raises(
        PySparkException, match=f"column cell holds text that is no {kind}: {cell}"
    ):
        cast_to_schema(
            make_df(spark, "cell string", [(cell,)]), {"cell": kind}
        ).collect()


def test_layouts_are_unioned_by_name_and_require_compatible_types(spark, tmp_path):
    layouts = {
        "old": make_df(spark, "id int, club string, gone int", [(1, "Oak", 5)]),
        "new": make_df(spark, "added int, team string, id bigint", [(6, "Elm", 2)]),
        "odd": make_df(spark, "id string", [("3",)]),
    }
    paths = {name: str(tmp_path / name) for name in layouts}
    for name, df in layouts.items():
        df.write.parquet(paths[name])
    with pytest.raises(SourceError, match="column id"):
        intake.read_gameweek_files(spark, paths)
    del paths["odd"]
    combined_df = intake.read_gameweek_files(spark, paths).select(
        "layout", "id", "team", "gone", "added"
    )
    assert collect_sorted_rows(combined_df) == [
        ("new", 2, "Elm", None, 6),
        ("old", 1, "Oak", 5, None),
    ]
