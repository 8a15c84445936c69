import csv
import random
import re

import pytest

from meterworks.domain import DEFAULT_DEVICE
from meterworks.errors import MissingInputError
from meterworks.jobs.preprocess import preprocess
from meterworks.jobs.reporting import read_report
from meterworks.operators.parsing import check_structure, parse_lines
from meterworks.sources.landing import (
    LandingFolder,
    read_landing,
    split_archive,
    unpack_archive,
)
from meterworks.sources.processed import read_processed
from tests.support import (
    EDGE_CASE_IDS,
    column,
    make_df,
    hour,
    get_physical_plan,
    records,
    settings,
)

HEADER = "timestamp,voltage,current,power_factor,frequency,active_power,energy"
REQUIRED = HEADER.split(",")


def line(hour_offset: float, voltage: object = 230) -> str:
    return f"{hour(hour_offset)},{voltage},2,1,50,460,0.46"


def make_archive(spark, files):
    rows = ((i, device, text) for i, (device, text) in enumerate(files))
    return make_df(spark, "file_id long, device_id string, file_text string", rows)


# Synthetic files, intentionally malformed.
MESSY_CSV = (
    f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\n{line(0, ' 2.31e2 ')}\r\n\n"
    f"{line(1, 'N/A')},surplus\n2025-08"
)
# Each case is (file text, data line count, missing columns, non-numeric columns).
FILE_CASES = [
    (None, 0, REQUIRED, []),
    ("", 0, REQUIRED, []),
    (HEADER, 0, [], []),
    (MESSY_CSV, 3, [], []),
    (f'note,voltage,{HEADER}\n"x, ""y""","232",{line(2, "ignored")}\n', 1, [], []),
    (
        f"{HEADER}\n{line(3, '230 V')}\n--:--,233,2,1,50,460,ovf",
        2,
        [],
        ["voltage", "energy"],
    ),
    (f"{HEADER.capitalize()}\n{line(4, 'ERR')}", 1, ["timestamp"], []),
    (f"{HEADER}\n{line(5)}".replace(",", ";"), 1, REQUIRED, []),
]


@pytest.fixture(scope="module", params=["table", "whole files", "in blocks"])
def exports(request, spark, tmp_path_factory):
    archive_df = make_archive(
        spark, ((device, file[0]) for device, file in zip(EDGE_CASE_IDS, FILE_CASES))
    )
    if request.param == "table":
        return split_archive(archive_df)
    landing_dir = str(tmp_path_factory.mktemp("exports") / "landing ü")
    unpack_archive(archive_df, landing_dir)
    return LandingFolder(
        spark, landing_dir, 80 if request.param == "in blocks" else 10_000
    ).exports()


def test_check_structure_returns_validation_result_per_file(exports):
    results = records(
        check_structure(exports.files, parse_lines(exports.lines)), "file_id"
    )
    assert [tuple(row.values())[1:] for row in results] == [
        (device, n, missing, non_numeric, not missing and not non_numeric)
        for device, (_, n, missing, non_numeric) in zip(EDGE_CASE_IDS, FILE_CASES)
    ]


def test_parse_lines_resolves_columns_by_name_and_keeps_all_rows(exports):
    rows = records(parse_lines(exports.lines), "file_id", "line_no")
    assert [(r["file_id"], r["line_no"], r["ts"], r["voltage"]) for r in rows] == [
        (3, 1, hour(0), 231),
        (3, 2, hour(1), None),
        (3, 3, None, None),
        (4, 1, hour(2), 232),
        (5, 1, hour(3), None),
        (5, 2, None, 233),
        (6, 1, None, None),
        (7, 1, None, None),
    ]


def parse_voltages_with_csv_module(text: str) -> list[float | None]:
    rows = [next(csv.reader([line])) for line in re.split("\r?\n", text) if line]
    voltage_index = rows[0].index("voltage") if "voltage" in rows[0] else len(text)
    cells = [
        "".join(row[voltage_index : voltage_index + 1]).strip(" ") for row in rows[1:]
    ]
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return [
        float(cell) if re.fullmatch(decimal_pattern, cell) else None for cell in cells
    ]


def test_fuzzed_file_parsing_matches_csv_module(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*'",,\\ \t\n.-e1ü$', '""', "\r\n"]

    def fuzz_text(text):
        return "".join(rng.choice(tokens) if rng.random() < 0.02 else c for c in text)

    # Synthetic files, intentionally malformed.
    valid_csv = "\n".join([HEADER, *[line(0, 230.5), line(1, '"2.3e2"')] * 100])
    texts = [fuzz_text(valid_csv) for _ in range(60)]
    expected = [
        voltage for text in texts for voltage in parse_voltages_with_csv_module(text)
    ]
    archive_df = make_archive(spark, (("a", text) for text in texts))
    unpack_archive(archive_df, f"{tmp_path}/landing")
    landing_exports = (
        LandingFolder(spark, f"{tmp_path}/landing", size).exports()
        for size in (0, 10**6)
    )
    for exports in (split_archive(archive_df), *landing_exports):
        assert (
            column(parse_lines(exports.lines), "voltage", "file_id", "line_no")
            == expected
        )


def test_large_file_is_read_in_multiple_partitions_without_manifest(spark, tmp_path):
    lines = [HEADER, *(line(i, i) for i in range(1, 2001))]
    (tmp_path / "b large+ü.csv").write_text("\n\n".join(lines))
    (tmp_path / "a 100%.csv").write_text(f"{HEADER}\n{line(1, 1)}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        lines = LandingFolder(spark, str(tmp_path), whole_bytes=10_000).exports().lines
        rows = records(parse_lines(lines), "file_id", "line_no")
    assert [row["file_id"] for row in rows] == [1] + [2] * 2000
    assert all(row["line_no"] == row["voltage"] for row in rows)
    assert {row["device_id"] for row in rows} == {DEFAULT_DEVICE}


def test_small_files_are_parsed_without_shuffle(spark, tmp_path):
    for name in ("a b", "c%20"):
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n{line(1)}")
    landing = LandingFolder(spark, str(tmp_path))
    assert not re.search(
        r"\bExchange ", get_physical_plan(parse_lines(landing.exports().lines))
    )
    assert column(
        landing.exports(make_df(spark, "file_id long", [(2,)])).lines, "file_id"
    ) == [2]


def test_read_landing_raises_on_file_missing_from_manifest(spark, tmp_path):
    unpack_archive(make_archive(spark, [("a", HEADER)]), f"{tmp_path}/landing")
    (tmp_path / "landing" / "stray.csv").write_text(HEADER)
    with pytest.raises(Exception, match="Not in the manifest: stray.csv"):
        read_landing(spark, f"{tmp_path}/landing")


def test_preprocess_raises_on_missing_landing_dir(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw CSV files"):
        preprocess(spark, f"{tmp_path}/absent", f"{tmp_path}/out", f"{tmp_path}/report")


def test_preprocess_quarantines_files_keeps_first_duplicate_and_overwrites_output(
    spark, tmp_path
):
    files = [
        ("a", f"{HEADER}\n{line(0, 199)}\n{line(9, 'ERR')}"),
        ("a", f"{HEADER}\n{line(2, 240)}\n{line(2, 199)}\n{line(1, '')}"),
        ("a", f"{HEADER}\n{line(2, 199)}\n{line(0, 220)}"),
    ]
    processed_dir = f"{tmp_path}/processed"
    report_dir = f"{tmp_path}/report"
    for run, input_files in enumerate([files, files + files]):
        unpack_archive(make_archive(spark, input_files), f"{tmp_path}/landing-{run}")
        preprocess(spark, f"{tmp_path}/landing-{run}", processed_dir, report_dir)
        assert column(read_processed(spark, processed_dir), "voltage", "ts") == [
            220,
            230,
            240,
        ]
    assert column(read_report(spark, report_dir, "quarantined_files"), "file_id") == [
        0,
        3,
    ]
    assert read_report(spark, report_dir, "quarantined_lines").count() == 4
    action_counts = {
        row["action"]: row["n"]
        for row in records(read_report(spark, report_dir, "cleaning"))
    }
    assert action_counts == {
        "rows_in": 10,
        "dropped_duplicate": 7,
        "filled": 1,
        "rows_out": 3,
    }


def test_summary_counts_every_file_row_and_value(spark, tmp_path):
    files = [
        (
            "a",
            f"{HEADER}\n{line(0, 300)}\n{line(0)}\n{line(1, '')}\nnoon,230,2,1,50,460,0.46",
        ),
        ("a", f"{HEADER}\n{line(5, 'ERR')}"),
        ("b", HEADER.replace(",current", "")),
        ("c", HEADER),
    ]
    unpack_archive(make_archive(spark, files), f"{tmp_path}/landing")
    preprocess(
        spark, f"{tmp_path}/landing", f"{tmp_path}/processed", f"{tmp_path}/report"
    )
    assert sorted(read_report(spark, f"{tmp_path}/report", "summary").collect()) == [
        ("a", "clipped", "voltage", 2),
        ("a", "dropped_bad_time", "all", 1),
        ("a", "dropped_duplicate", "all", 1),
        ("a", "duplicate_timestamps", "all", 1),
        ("a", "files_in", "all", 2),
        ("a", "files_refused", "all", 1),
        ("a", "filled", "voltage", 1),
        ("a", "invalid_timestamps", "all", 1),
        ("a", "missing_values", "voltage", 1),
        ("a", "non_numeric_columns", "voltage", 1),
        ("a", "out_of_range", "voltage", 1),
        ("a", "power_mismatches", "all", 1),
        ("a", "rows_in", "all", 4),
        ("a", "rows_out", "all", 2),
        ("b", "files_in", "all", 1),
        ("b", "files_refused", "all", 1),
        ("b", "missing_columns", "current", 1),
        ("b", "rows_out", "all", 0),
        ("c", "files_in", "all", 1),
        ("c", "rows_out", "all", 0),
    ]


def test_exploded_rows_do_not_retain_lines_array(spark):
    lines_df = split_archive(
        make_archive(spark, [("a", f"{HEADER}\n{line(0)}\n{line(1)}")])
    ).all_lines
    (retained_columns,) = re.findall(
        r"Generate posexplode\(.*?\), \[(.*?)\]", get_physical_plan(lines_df)
    )
    assert "n_rows" in retained_columns and "lines" not in retained_columns
    assert column(lines_df, "n_rows") == [2, 2, 2]


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"{HEADER}\n{line(i)}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8 << 20}):
        lines_df = LandingFolder(spark, str(tmp_path)).exports().lines
        assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert lines_df.count() == 60
