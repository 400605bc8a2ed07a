"""Tests for province dictionary parsing and lookups. Province names are synthetic."""

from airtally.operators import common, provinces
from airtally.session import session_settings
from airtally.sources.text_files import read_dictionary_lines
from tests.builders import dictionary, make_df, write_lines
from tests.compare import get_physical_plan, collect_sorted_rows


def test_dictionary_file_yields_one_name_per_code(spark, tmp_path, caplog):
    path = tmp_path / "provinces.txt"
    path.write_bytes(
        "﻿311 Old\r\n100\t首府 more\r\n\r\n902\r\n200  Spaced\r\n311 New\r\n".encode()
    )
    lines_df = read_dictionary_lines(spark, str(path))
    assert collect_sorted_rows(provinces.build_dictionary(lines_df)) == [
        ("100", "首府"),
        ("200", ""),
        ("311", "New"),
    ]
    assert collect_sorted_rows(provinces.get_rejected_lines(lines_df)) == [
        (3, "", "empty_line"),
        (4, "902", "no_separator"),
    ]
    provinces.warn_of_rejected_lines(lines_df)
    assert "Skipped 2 lines" in caplog.text


def test_code_lookup_requires_exact_string_match(spark):
    codes_df = make_df(
        spark, "province_code string", [("311",), ("0311",), ("311 ",), (None,)]
    )
    enriched_df = provinces.with_province(
        codes_df, dictionary(spark, "311 North"), unknown="?"
    )
    assert collect_sorted_rows(enriched_df) == [
        (None, "?", False),
        ("0311", "?", False),
        ("311", "North", True),
        ("311 ", "?", False),
    ]


def test_dictionary_is_broadcast_only_within_size_threshold(
    spark, tmp_path, monkeypatch
):
    path = write_lines(tmp_path / "the provinces.txt", ["311 North"])
    dictionary_df = provinces.build_dictionary(read_dictionary_lines(spark, path))
    codes_df = make_df(spark, "province_code string", [("311",)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = provinces.with_province(codes_df, dictionary_df)
        monkeypatch.setattr(common, "BROADCAST_BYTES", 5)
        shuffle_join_df = provinces.with_province(codes_df, dictionary_df)
        assert "BroadcastHashJoin" in get_physical_plan(
            broadcast_join_df
        ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert (
            collect_sorted_rows(broadcast_join_df)
            == collect_sorted_rows(shuffle_join_df)
            == [("311", "North", True)]
        )
