import fnmatch
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, struct

from stocktake.functions import index_html, parts, paths, redaction, times
from stocktake.functions.globs import glob_to_regex, matches
from stocktake.functions.sizes import format_size, parse_size
from stocktake.functions.suffixes import file_suffix
from tests.builders import texts


@pytest.fixture
def expect(spark):
    def assert_results(function, cases):
        results = (
            texts(spark, cases)
            .select(function("value").alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_results


def test_parse_size_uses_first_letter_of_unit(expect):
    valid = {
        "0": 0,
        "16MB": 2**24,
        "16.5m": 17301504,
        "1KiB": 1024,
        "0.9B": 0,
        "8191P": 8191 * 2**50,
    }
    invalid = dict.fromkeys(
        [
            "",
            "5",
            "00",
            "1 M",
            "-1K",
            "1.K",
            ".5K",
            "1X",
            "1K\n",
            "١K",
            "8192P",
            "9" * 400 + "B",
        ]
    )
    expect(parse_size, valid | invalid)
    expect(
        lambda text: parse_size(text, saturate=True), {"8192P": 2**63 - 1, "5": None}
    )


def test_format_size_rounds_to_human_readable_units(expect):
    expect(
        format_size,
        {
            0: "0B",
            1023: "1023B",
            1025: "1K",
            1280: "1.2K",
            1792: "1.8K",
            1048575: "1M",
            17301504: "16.5M",
            2**59: "512P",
        }
        | dict.fromkeys([-1, 2**60 - 1, 2**60, 2**63 - 1]),
    )


def test_format_size_round_trips_within_rounding_error(spark):
    rng = random.Random(1)
    sizes_df = texts(
        spark, [rng.randrange(2 ** rng.randrange(1, 59)) for _ in range(2000)]
    )
    for size, text, parsed_size in (
        sizes_df.withColumn("text", format_size("value"))
        .withColumn("shown", parse_size("text"))
        .collect()
    ):
        assert abs(parsed_size - size) <= 1024 ** "BKMGTP".index(text[-1]) / 20 + 1


def test_file_suffix_skips_invalid_and_compression_extensions(expect):
    expect(
        file_suffix,
        {
            "README": "",
            "dump.sql.gz": "sql",
            "dump.gz": "gz",
            "nightly_export.sql.gz": "gz",
            "dump.extraordinarily": "dump",
            "a.TAR.GZ": "GZ",
            "my notes.old copy": "old copy",
            ".very_long_hidden_name": "",
            "report.pdf--\tversion_10\t": "version_10",
            "a--b.gz": "a--b",
            "x." + "📦" * 10: "📦" * 10,
            "...": "",
        },
    )


def test_glob_matching_agrees_with_fnmatch(spark):
    rng = random.Random(2)
    alphabet = ["a", "b", "c", "/", "\\", "-", "^", "!", "]", "[", "&", "📦", "\n"]
    char_classes = [
        "[" + "".join(rng.choices(alphabet, k=rng.randrange(5))) + "]"
        for _ in range(300)
    ]
    globs = [
        "".join(
            rng.choice([*"**?", rng.choice(alphabet), rng.choice(char_classes)])
            for _ in range(rng.randrange(5))
        )
        for _ in range(6000)
    ]
    names = ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in globs]
    cases_df = spark.createDataFrame(pa.table({"glob": globs, "name": names}))
    results = cases_df.withColumn(
        "matched", matches("name", glob_to_regex("glob"))
    ).collect()
    assert [
        row for row in results if row.matched != fnmatch.fnmatchcase(row.name, row.glob)
    ] == []
    assert sum(row.matched for row in results) > 500


def test_glob_with_many_wildcards_matches_in_linear_time(expect):
    expect(
        lambda text: matches(text, glob_to_regex(lit("*a" * 40 + "b"))),
        {"a" * 800: False, "a" * 800 + "b": True},
    )


def test_timestamps_are_classified_and_truncated_to_microseconds(expect):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01 00:00:00Z",
        "2023-01-01T00:00:00Z\n",
        "x",
    ]
    expect(
        times.time_status,
        {
            "": "empty",
            "0001-01-01T00:00:00": "zero_time",
            "2024-02-29T00:00:00": "no_zone",
            "2024-02-29T00:00:00-07:00": "ok",
        }
        | dict.fromkeys(invalid, "invalid"),
    )
    expect(
        times.parse_zoned_time,
        {
            "2024-01-01T00:30:00.9999999+23:30": datetime(
                2023, 12, 31, 1, 0, 0, 999999, UTC
            ),
            "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30, tzinfo=UTC),
            "2024-01-01T00:00:00": None,
        },
    )
    expect(times.utc_date, {datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31)})


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2025, 1, 1))


def test_paths_split_on_forward_slashes_only(expect):
    expect(
        paths.parent_of,
        {"a": "", "é/📦/ü": "é/📦", "a\\b": "", "/a": "", "a/": "a", "": ""},
    )
    expect(
        paths.lineage_of,
        {
            "": [""],
            "a/b": ["", "a", "a/b"],
            "/a": ["", "/a"],
            "a//b": ["", "a", "a/", "a//b"],
        },
    )
    expect(
        lambda path: paths.relative_to(path, lit("run-4")),
        {"run-4/a/b": "a/b", "run-42/a": None, "run-4": None},
    )
    expect(
        paths.table_name,
        {"Lab Share:Ü/x-1": "files_lab_share_ü_x-1", "A:Z": "files_a_z"},
    )


def test_parse_address_handles_all_address_formats(expect):
    cases = {
        "C:\\data/./x\\f": ("drive", "C", ["data", "x"], "f"),
        ":sftp,host=a:x//y:z": ("inline", ":sftp,host=a", ["x"], "y:z"),
        "::": ("inline", ":", [], None),
        "work:a\\b/../": ("remote", "work", ["a\\b"], ".."),
        ":x/y": ("local", "", [":x"], "y"),
        "": ("local", "", [], None),
    }
    expect(
        lambda text: struct(
            *[value.alias(name) for name, value in paths.parse_address(text).items()]
        ),
        {
            text: dict(zip(("kind", "remote", "parents", "name"), fields, strict=True))
            for text, fields in cases.items()
        },
    )


def test_part_names_round_trip(expect):
    expect(
        lambda number: parts.part_name(number, lit(600), lit(700)),
        {7: "part.00007_600-700", 123456: "part.123456_600-700"},
    )
    expect(
        lambda name: parts.parse_part_name(name)["part_number"],
        {
            "part.00007_600-700": 7,
            "part.7": None,
            "part.7_1-2.partial": None,
            f"part.1_1-{'9' * 19}": None,
        },
    )


def test_secrets_are_redacted(expect):
    # The tokens are synthetic test data.
    long_value = "\\n" * 50_000
    expect(
        redaction.redact,
        {
            '{"Access_Token" : "a\\"b", "code":401}': '{"Access_Token" : "<redacted>", "code":401}',
            "?code=a&STATE=&zipcode=1": "?code=<redacted>&STATE=<redacted>&zipcode=1",
            "error_code=2 écode=3": "error_code=2 écode=3",
            f'"id_token":"{long_value}"': '"id_token":"<redacted>"',
        },
    )
    expect(
        redaction.cap_length,
        {"📦" * 500: "📦" * 500, "📦" * 501: "📦" * 486 + "...<truncated>"},
    )


def test_entry_names_extracts_only_links_in_name_spans_of_file_rows(expect):
    def make_page(cell, row_attrs='class="file"'):
        return f"<table><tr {row_attrs}><td>{cell}</td></tr></table>"

    link = '<span class="name"><a href="x">f</a></span>'
    expect(
        index_html.entry_names,
        {
            make_page(link, "id=1 CLASS='odd file'"): ["f"],
            make_page(link, "class=file"): ["f"],
            make_page(link, 'class="filehead"'): [],
            make_page(link, 'data-class="file" title=\' class="file"\''): [],
            make_page(f"<!-- {link} --><script>{link}</script><a>g</a>") + link: [],
            make_page(
                '<span class="name"><span class="icon"></span><A title="a>b"><span>f</span>g/</A></span><a>h</a>'
            ): ["fg/"],
            make_page(
                '<span class="name"><a>&nbsp;&amp;lt;&eacute;&#x1F4E6; &lt;b&gt;</a><a> </a><a>2</a></span>'
            ): ["&lt;é📦 <b>", "2"],
            make_page(link + "<i></i>" * 50_000) * 2: ["f", "f"],
            make_page(
                f'<span class="name">{"<span>" * 50}<a>f</a>{"</span>" * 50}<a>g</a></span><a>h</a>'
            ): ["f", "g"],
            make_page(f"<table><tr><td>icon</td></tr><tr><td></table>{link}"): ["f"],
            make_page(f"{link}<tr>{link}"): ["f"],
        },
    )
