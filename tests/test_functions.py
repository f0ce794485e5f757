import csv
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from evenbooks.functions import lines, times
from evenbooks.functions.amounts import sum_amounts
from evenbooks.functions.identifiers import short_id, strip_leading_zeros
from evenbooks.session import create_local_df
from tests.support.compare import rows


def apply_to_texts(spark, function, texts):
    return dict(
        rows(
            create_local_df(spark, zip(texts), "text string").select(
                "text", function(F.col("text"))
            )
        )
    )


def test_timestamps_are_split_by_position_without_validation(spark):
    compact = {"202510011430": ["20251001", "1430"], "2025": ["2025", ""]}
    dayfirst = {
        "01/10/2025 14:30:05": ["20251001", "143005"],
        "01-10-2025": ["20251001", ""],
    }
    assert (
        apply_to_texts(
            spark, lambda text: F.array(*times.split_compact_timestamp(text)), compact
        )
        == compact
    )
    assert (
        apply_to_texts(
            spark, lambda text: F.array(*times.split_dayfirst_timestamp(text)), dayfirst
        )
        == dayfirst
    )


def test_event_time_parsing_is_strict_and_ignores_dst(spark):
    def parse_on_dst_start(time_col):
        return times.parse_event_time(F.lit("20250907"), time_col)

    expected = {
        "0030": datetime(2025, 9, 7, 0, 30),
        "235959": datetime(2025, 9, 7, 23, 59, 59),
    }
    expected |= dict.fromkeys(["2400", "1260", "120060", "12", "12345", "12:30", None])
    assert apply_to_texts(spark, parse_on_dst_start, expected) == expected
    evening_before = F.expr("timestamp_ntz '2025-09-06 23:30:00'")
    elapsed_minutes = apply_to_texts(
        spark,
        lambda time_col: times.minutes_between(
            evening_before, parse_on_dst_start(time_col)
        ),
        ["0130"],
    )
    assert elapsed_minutes == {"0130": 120}


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    first, last = date(2025, 2, 27), date(2025, 3, 1)
    for bounds, size in (((first, last), 3), ((first, first), 1), ((last, first), 0)):
        days = [
            day
            for (day,) in rows(
                spark.range(1).select(times.explode_date_range(*map(F.lit, bounds)))
            )
        ]
        assert days == times.date_range(*bounds)
        assert len(days) == size


def test_sums_do_not_overflow(spark):
    amounts_df = create_local_df(spark, [(2**63 - 1,)] * 3, "amount bigint")
    assert rows(amounts_df.agg(sum_amounts(), sum_amounts(where=F.lit(False)))) == [
        (3 * (2**63 - 1), 0)
    ]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    def split(line):
        fields = F.transform(lines.split_fields(line, ";"), lines.unquote)
        return F.when(~lines.has_unclosed_quote(line, ";"), fields)

    def split_with_csv_module(line):
        records = list(csv.reader([line, "next"], delimiter=";"))
        return records[0] if len(records) == 2 else None

    texts = [
        "".join(characters)
        for size in range(1, 8)
        for characters in product('a;"', repeat=size)
    ]
    assert apply_to_texts(spark, split, texts) == {
        text: split_with_csv_module(text) for text in texts
    }


def test_long_quoted_field_is_not_truncated(spark):
    value = 'x";' * 100_000
    line = "a;" + '"' + value.replace('"', '""') + '"'
    assert apply_to_texts(
        spark, lambda text: lines.unquote(lines.split_fields(text, ";")[1]), [line]
    ) == {line: value}


def test_fields_are_quoted_only_where_needed(spark):
    expected = {" a ": " a ", "": "", None: "", "#a": "#a", "a;b": "a;b"}
    expected |= {"a,b": '"a,b"', 'a"b': '"a""b"', "a\nb": '"a\nb"'}
    assert (
        apply_to_texts(spark, lambda _: lines.join_fields(["text"], ","), expected)
        == expected
    )
