import json
import random

from stocktake.sources import wire
from stocktake.sources.file_lists import read_text_lists
from stocktake.workflows import listings
from tests.builders import entry, inventory, line, rows, table, texts, values


def test_parse_lines_reports_first_validation_error(spark):
    # These lines are intentionally irregular or malformed.
    valid = line("a")
    cases = {
        f" {valid}\r": ("ok", None),
        line("a", Hashes={"Name": 1}): ("ok", None),
        valid.replace("Path", "\\u0050ath"): ("ok", None),
        valid.replace("{", '{"Size":5,'): ("ok", None),
        line("a", Size=-(2**63)): ("ok", None),
        valid.replace("Path", "path"): ("missing_key", "Path"),
        line("a", Name=1, ModTime=None): ("missing_key", "ModTime"),
        line("a", Size=2**63, ModTime=1): ("bad_type", "Size"),
        line("a", Size=True): ("bad_type", "Size"),
        line("a", Size={"Size": 1}): ("bad_type", "Size"),
        line("a", Size=[1]): ("bad_type", "Size"),
        line("a", Name=["a"]): ("bad_type", "Name"),
        line("a", Name=5).replace("Name", "\\u004eame"): ("bad_type", "Name"),
    }
    malformed = [
        "",
        "1",
        f"[{valid}]",
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid[:-1] + ",}",
        valid.replace('"', "'"),
    ]
    cases |= dict.fromkeys(malformed, ("bad_json", None))
    parsed = wire.parse_lines(texts(spark, cases, "line")).collect()
    assert {row.line: (row.status, row.bad_key) for row in parsed} == cases
    assert all((row.path == "a") == (row.status == "ok") for row in parsed)


def test_parse_lines_matches_stdlib_json_on_fuzzed_input(spark):
    def mutate(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *'"\\{}[]:, \t\x010.-eé'])
            + text[index + rng.randrange(3) :]
        )

    def parse_with_stdlib(text):
        try:
            field_values = [json.loads(text).get(key) for key in wire.FILE_FIELDS]
        except (ValueError, AttributeError):
            return "bad_json", *[None] * 5
        if [type(value) for value in field_values] == [str, str, int, str, str]:
            return "ok", *field_values
        return "missing_key" if None in field_values else "bad_type", *[None] * 5

    rng = random.Random(6)
    valid_lines = [
        line("d/f", Size=105),
        line("f", Tier="x", Hashes={"md5": "0"}),
        line("f")[:-1] + ',"Name":"again"}',
    ]
    lines = {*valid_lines, *[mutate(rng.choice(valid_lines)) for _ in range(20_000)]}
    parsed = rows(wire.parse_lines(texts(spark, lines, "line")).drop("bad_key"))
    assert {row[0]: row[1:] for row in parsed} == {
        text: parse_with_stdlib(text) for text in lines
    }


def test_exported_listing_round_trips(spark, store):
    paths = ['q"uo\\te', " é\n📦\u2028 ", "\x00\x7f"]
    inventory_df = inventory(
        spark,
        *[entry(f"Lab Share:b/{path}", size=2**63 - 1, mod_time="") for path in paths],
        "work:b/d/",
    )
    exported = listings.export_listing(inventory_df, store)

    for row in exported.withColumn("back", wire.deserialize_entry("wire")).collect():
        expected = [row[name] for name in wire.ENTRY_COLUMNS]
        assert list(json.loads(row.wire).items()) == list(
            zip(wire.ENTRY_FIELDS, expected, strict=True)
        )
        assert list(row.back) == expected
    partition_df = wire.read_lines(
        spark, f"{store.versions('listing')[0]}/remote=Lab Share"
    )
    assert values(partition_df, "path") == sorted(paths)


def test_read_text_lists_preserves_line_order_across_splits(spark, tmp_path, settings):
    names = [f"name-{number * 7919 % 1000}" for number in range(1000)]
    (tmp_path / "7.txt").write_text("\n".join(names))
    (tmp_path / "8.txt").write_text(" a \r\n\nb\n")
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    expected = [
        (7, line_number, name) for line_number, name in enumerate(names, start=1)
    ] + [(8, 1, " a "), (8, 2, ""), (8, 3, "b")]
    assert rows(read_text_lists(spark, str(tmp_path))) == expected


def test_malformed_pages_are_quarantined_with_their_bodies(spark, store):
    bodies = ["[]", "[{", '[{"Path": "no other keys"}]']
    pages_df = table(
        spark, "dir_pages", [{"dir_path": "", "body": body} for body in bodies]
    )
    assert listings.unpack_pages(pages_df, store).isEmpty()
    assert rows(store.load("rejected_pages"), "page_id", "body") == [
        (2, bodies[1]),
        (3, bodies[2]),
    ]
