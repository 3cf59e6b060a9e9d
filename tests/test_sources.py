"""Tests for reading raw inputs. The malformed lines are synthetic test data."""

import gzip

import pytest

from playtrail.schemas import (
    LISTEN_FEED,
    LISTEN_LINES,
    LISTENS,
    USER_PROFILES,
    MissingColumnsError,
)
from playtrail.session import configured
from playtrail.sources.line_archive import format_header_line, restore_files
from playtrail.sources.listens import read_listens
from playtrail.sources.tables import read_path, read_table
from playtrail.storage.tsv import ExportFormat
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    create_df,
    raw_profile,
    rows,
)

PROFILE_HEADER = format_header_line(USER_PROFILES)

# Maps each profile export line to its expected leading fields. The remaining fields are null.
LINE_PARSING_CASES = {
    "u\tf\t30\tPeru\tnever\tsurplus": ("u", "f", "30", "Peru", "never"),
    "short\t\t 7 ": ("short", None, " 7 "),
    '"Heroes"\tx': ("Heroes", "x"),
    '"a\tb"\t"say \\"hi\\""': ("a\tb", 'say "hi"'),
    'u\t"unclosed\tx': ("u", "unclosed\tx"),
    'mid"quote\tx"\t""\t"': ('mid"quote', 'x"'),
    "#1\tNULL\tback\\slash": ("#1", "NULL", "back\\slash"),
    "wide" + "\t" * 30_000: ("wide",),
    PROFILE_HEADER: tuple(USER_PROFILES.columns),
}


def write_lines(path, lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join([*lines, ""]).encode())
    return str(path)


def padded(fields):
    return (*fields, *[None] * (len(USER_PROFILES.columns) - len(fields)))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_one_row_per_non_blank_line(spark, tmp_path, line_end):
    path = write_lines(
        tmp_path / "p.tsv",
        [PROFILE_HEADER, "", *LINE_PARSING_CASES, " \t\t "],
        line_end,
    )
    assert rows(read_path(spark, path, USER_PROFILES)) == [
        *map(padded, LINE_PARSING_CASES.values())
    ]


def test_quoting_and_header_can_be_disabled(spark, tmp_path):
    path = write_lines(tmp_path / "p.tsv", ['"unclosed\t"x"'])
    profiles_df = read_path(
        spark, path, USER_PROFILES, ExportFormat(header=False, quoting=False)
    )
    assert rows(profiles_df) == [padded(['"unclosed', '"x"'])]


def test_reads_directory_of_plain_and_gzipped_files_with_headers(spark, tmp_path):
    table_dir = tmp_path / "user_profiles"
    write_lines(table_dir / "one.tsv", [PROFILE_HEADER, "a"])
    (table_dir / "two.tsv.gz").write_bytes(
        gzip.compress(f"{PROFILE_HEADER}\nb\n".encode())
    )
    profiles_df = read_table(spark, str(tmp_path), USER_PROFILES)
    assert_same_rows(rows(profiles_df), [padded("a"), padded("b")])


def test_resolves_columns_by_name_and_allows_missing_artist(spark, tmp_path):
    lines = [
        "traname\tnote\tTRAID\ttimestamp\tuserid",
        "Song\tx\tt\t2024-01-01T00:00:05Z\tu",
    ]
    write_lines(
        tmp_path / "listens.tsv", [*lines, "No id\tx\t\t2024-01-01T00:10:00Z\tu"]
    )
    assert read_table(spark, str(tmp_path), LISTENS).schema == LISTENS.schema
    assert rows(read_listens(spark, str(tmp_path))) == [("u", at(5), "t", "Song")]


def test_rejects_input_missing_required_column(spark, tmp_path):
    write_lines(tmp_path / "listens.tsv", ["userid\ttimestamp\ttraname"])
    create_df(spark, "userid string", [("u",)]).write.parquet(
        str(tmp_path / "user_profiles.parquet")
    )
    with pytest.raises(MissingColumnsError, match="traid"):
        read_table(spark, str(tmp_path), LISTENS)
    with pytest.raises(MissingColumnsError, match="country"):
        read_table(spark, str(tmp_path), USER_PROFILES)


def test_error_identifies_missing_table_or_data_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="listens"):
        read_table(spark, str(tmp_path), LISTENS)
    with pytest.raises(ValueError, match="data folder"):
        read_table(spark, "", LISTENS)


def test_restores_large_archived_file_as_ordered_parts_with_headers(spark, tmp_path):
    lines = [PROFILE_HEADER, "a", "b", "c", "d"]
    records = [
        (line_number, "big.tsv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    archive_df = create_df(spark, LISTEN_LINES.schema.toDDL(), records[::-1])
    restore_files(archive_df, USER_PROFILES, str(tmp_path / "files"), lines_per_piece=4)
    parts = [
        path.read_text().splitlines() for path in sorted(get_data_file_mtimes(tmp_path))
    ]
    assert parts == [[PROFILE_HEADER, "a", "b"], [PROFILE_HEADER, "c", "d"]]


def test_detects_parquet_directory_without_extension(spark, tmp_path):
    profiles_df = create_df(spark, "userid string, country string", [("u", "Peru")])
    profiles_df.write.parquet(str(tmp_path / "user_profiles"))
    assert rows(read_table(spark, str(tmp_path), USER_PROFILES)) == [
        raw_profile("u", "Peru")
    ]


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    write_lines(tmp_path / "a.tsv", ["userid\tcountry", "al\tPeru"])
    write_lines(
        tmp_path / "b.tsv", ["Country\tage\tuserid", "Italy\t7\tcy"] * 2, "\r\n"
    )
    write_lines(tmp_path / "empty.tsv", [])
    profiles_df = read_path(spark, str(tmp_path), USER_PROFILES).select(
        "userid", "age", "country"
    )
    expected = [
        ("al", None, "Peru"),
        ("userid", "age", "Country"),
        *[("cy", "7", "Italy")] * 2,
    ]
    assert_same_rows(rows(profiles_df), expected)


@pytest.mark.parametrize("header", ["userid\tage", "dee\t33"])
def test_error_identifies_text_file_missing_required_column(spark, tmp_path, header):
    write_lines(tmp_path / "a.tsv", ["userid\tcountry", *["al\tPeru"] * 50])
    write_lines(tmp_path / "odd.tsv", [header, "userid\tcountry"])
    with pytest.raises(MissingColumnsError, match="odd.tsv.*country"):
        read_path(spark, str(tmp_path), USER_PROFILES)


@pytest.mark.parametrize("column", ["delivery_id", "received_at", "traname"])
def test_error_identifies_parquet_file_missing_required_column(spark, tmp_path, column):
    nulls_df = create_df(
        spark, LISTEN_FEED.schema.toDDL(), [[None] * len(LISTEN_FEED.columns)]
    )
    nulls_df.write.parquet(f"{tmp_path}/part=a")
    assert read_path(spark, str(tmp_path), LISTEN_FEED).count() == 1
    nulls_df.drop(column).write.parquet(f"{tmp_path}/part=odd one")
    with pytest.raises(MissingColumnsError, match=f"odd one.*{column}"):
        read_path(spark, str(tmp_path), LISTEN_FEED)


def test_rejects_directory_with_mixed_parquet_and_text_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path), mode="append")
    write_lines(tmp_path / "more.tsv", [PROFILE_HEADER])
    with pytest.raises(ValueError, match="more.tsv"):
        read_path(spark, str(tmp_path), USER_PROFILES)


def test_only_line_feed_terminates_lines_regardless_of_input_splits(spark, tmp_path):
    lines = ["side\rB", "\f", "return\r", PROFILE_HEADER] * 20
    path = write_lines(tmp_path / "p.tsv", [PROFILE_HEADER, *lines])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        actual = rows(read_path(spark, path, USER_PROFILES))
    assert_same_rows(actual, [padded(line.split("\t")) for line in lines])
