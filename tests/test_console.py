"""Tests that console output prints cells untruncated and transfers little data to the driver."""

from __future__ import annotations

from tests.builders import make_observations_df
from trendlens import window_changes
from trendlens.streaming.console import print_rows


def test_driver_fetches_fraction_of_printed_output_size(spark, capsys, monkeypatch):
    records = [(10 * (n // 4), 1, f"N{n % 4}", n * n % 89) for n in range(12_000)]
    changes_df = window_changes(make_observations_df(spark, records))
    original_to_local_iterator = type(changes_df).toLocalIterator
    fetched_sizes = []

    def spy_to_local_iterator(df, **kwargs):
        for row in original_to_local_iterator(df, **kwargs):
            fetched_sizes.extend(
                len(value) for value in row if not isinstance(value, int)
            )
            yield row

    monkeypatch.setattr(type(changes_df), "toLocalIterator", spy_to_local_iterator)
    print_rows(changes_df, "Changes")
    stdout = capsys.readouterr().out

    strings_df = changes_df.select(
        *(changes_df[name].cast("string") for name in changes_df.columns)
    )
    lines = [
        line
        for line in stdout.splitlines()[1:]
        if line != " | ".join(changes_df.columns)
    ]
    assert 0 < sum(fetched_sizes) < len(stdout) / 5
    assert lines == sorted(
        " | ".join(row) for row in strings_df.fillna("NULL").collect()
    )


def test_special_characters_and_nulls_preserve_table_layout(spark, capsys):
    records = [("", ""), ("a | b", None), ("c\r\nd", "\U0001f600\t\x00"), ("e", "")]
    print_rows(spark.createDataFrame(records, "x string, y string"), "Odd")
    assert capsys.readouterr().out == (
        "Odd\nx | y\n | \na | b | NULL\nc\\r\\nd | \U0001f600\t\x00\ne | \n"
    )
