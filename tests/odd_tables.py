"""Generate synthetic input tables dominated by edge-case values and key collisions.

Values are sampled from small pools, so near-duplicates, duplicates, ties and nulls occur in many
combinations. The malformed JSON and the tokens in error messages are fake test data.
"""

import json
import random

import pyarrow.parquet as pq

from stocktake.schemas import COUNTERS
from stocktake.sources.tables import table_path
from tests.builders import MIB, MOD_TIME, make_arrow_table, at, line, make_wire_entry

FOLDERS = [
    "a",
    "a",
    "a",
    "b",
    "A",
    "a b",
    "a-old",
    "run-4",
    "run-42",
    "caf\u00e9",
    "cafe\u0301",
    "📦",
    "ｚ",
    "[x]",
    ".",
]
NAMES = [
    "a",
    "f.txt",
    "F.TXT",
    "f.txt ",
    "x.sql.gz",
    "a--b.c--d",
    "b\\c.*",
    ".rc",
    "o'k\".my notes",
]
TIMES = [
    MOD_TIME,
    "2024-07-01T00:00:00Z",
    "2024-07-01T01:59:59.999999999+02:00",
    "2025-06-29T16:59:59.5-07:00",
    "2023-01-01T00:00:00",
    "2023-02-30T00:00:00Z",
    "0001-01-01T00:00:00Z",
    " 2023-01-01T00:00:00Z",
    "",
]
ROOTS = [
    "work:b",
    "work:b",
    "vault:b",
    "vault:b",
    "work:B",
    "vault:c",
    "scratch:b",
    "Lab Share:b",
    "lab_share:b",
]
BAD_LINES = [
    "",
    "null",
    "[]",
    '{"Path":',
    line("a") + "x",
    line("a", Size="1"),
    line("a", Size=1.0),
    line("a", Name=None),
]
BAD_LINES += [
    line("a", Size=2**63),
    line("a", MimeType=7),
    line("a", ModTime={"x": 1}, Size=None),
]
ERRORS = [
    None,
    "",
    "boom",
    "context canceled",
    'x {"Code" : "a\\"b", "state":1} zipcode=1&STATE=&id_token=t u',
    "é" * 501,
]
VERBS = "ls ls ls diff diff check stat size_files copy_files copy_files delete_files delete_files".split()
VERBS += "purge copy sync move copy_to move_to copy_bytes".split()


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.paths = [self.new_path() for _ in range(45)]
        self.addresses = [
            f"{self.one(*ROOTS)}/{self.one(*self.paths)}" for _ in range(330)
        ]
        self.asked = [self.request() for _ in range(150)]

    def write(self, folder):
        tables = {
            "remotes": [
                {"remote": "work", "hash_type": "md5"},
                {"remote": "vault", "backend": "b2", "hash_type": "md5"},
                {"remote": "scratch", "backend": "local", "hash_type": "sha1"},
                {"remote": "spare", "backend": "S3"},
            ],
            "inventory": [self.entry(address) for address in self.addresses],
            "listing_feed": self.delivered([self.feed_row(seq) for seq in range(300)]),
            "catalog_files": [
                self.catalog_row(address)
                for address in sorted(set(self.addresses[:120]))
            ],
            "dir_pages": [self.page() for _ in range(120)],
            "object_bodies": [
                self.body(address) for address in sorted(set(self.addresses))
            ],
            "requests": self.asked,
            "request_lines": [self.request_line() for _ in range(700)],
            "uploads": [self.upload() for _ in range(80)],
            "staged_chunks": self.delivered([self.chunk() for _ in range(900)]),
            "job_results": [self.result() for _ in range(200)],
            "job_polls": self.delivered([self.poll(poll_id) for poll_id in range(500)]),
        }
        for name, records in tables.items():
            pq.write_table(make_arrow_table(name, records), table_path(folder, name))

    def one(self, *choices):
        return self.random.choice(choices)

    def flag(self):
        return self.one(True, False, None)

    def some(self, factory):
        return self.one(
            None,
            [],
            *[
                [self.one(None, factory(), factory(), factory()) for _ in range(n)]
                for n in (1, 2, 3)
            ],
        )

    def new_path(self):
        return "/".join(
            [
                *self.random.choices(FOLDERS, k=self.one(0, 1, 2, 2, 3, 4)),
                self.one(*NAMES),
            ]
        )

    def delivered(self, records):
        records = records + self.random.sample(records, len(records) // 10)
        return self.random.sample(records, len(records))

    def located(self, address):
        root, path = address.split("/", 1)
        return {
            **dict(zip(("remote", "bucket"), root.split(":"), strict=True)),
            "root": root,
            "path": path,
        }

    def entry(self, address):
        return {
            **self.located(address),
            "name": address.rpartition("/")[2],
            "size": self.one(5, 5, 5, 5, 0, -1, 1280, 1048575, 200 * MIB),
            "mod_time": self.one(*TIMES[:2] * 4, *TIMES),
            "is_dir": self.random.random() < 0.15,
            "hash": self.one("x", "x", "y", None),
            "read_error": self.one(*[None] * 14, "", "denied"),
        }

    def catalog_row(self, address):
        return {
            **self.located(address),
            "name": self.one(*NAMES),
            "size": self.one(1, 1, None, 2**40),
        }

    def body(self, address):
        contents = (
            None,
            b"",
            b"abc",
            b"abd",
            b"\xef\xbb\xbfa\r\n",
            b"\xed\xa0\x80",
            b"\xff",
            "📦".encode() * 600,
        )
        return {**self.located(address), "content": self.one(*contents)}

    def feed_row(self, seq):
        scan_id = self.random.randrange(14)
        row = {
            "scan_id": scan_id,
            "seq": seq * 9,
            "root": ("work:b", "work:B", "work:b", "new:b", "Lab Share:b")[scan_id % 5],
        }
        if seq > 150 and self.random.random() < 0.15:
            return {**row, "done": True, "error": self.one("", "", "", None, "broke")}
        valid_line = line(self.one(*self.paths), Size=self.one(1, 1, 5, -1))
        return {**row, "line": self.one(*[valid_line] * 7, self.one(None, *BAD_LINES))}

    def page(self):
        children = self.random.choices(
            ["a/", "a/", "b/", "a/b/", "/", "f", "é & <g>", "f"], k=self.one(0, 1, 4, 6)
        )
        page = {
            "root": self.one("work:b", "work:B", "vault:b"),
            "dir_path": "/".join(
                self.random.choices("aab", k=self.one(0, 1, 1, 2, 2, 3, 4))
            ),
            "error": self.one(*[None] * 12, "", "denied"),
        }
        if self.one(True, False):
            row_template = '<tr class="odd file"><td><span class="name"><a href="x"> <b>{}</b>\n</a></span></td></tr>'
            body = "".join(
                row_template.format(name.replace("&", "&amp;").replace("<", "&#60;"))
                for name in children
            )
            return {**page, "body_format": "html", "body": self.one(*[body] * 12, None)}
        entries = [make_wire_entry(name, IsDir=name.endswith("/")) for name in children]
        body = json.dumps(entries)
        invalid_body = json.dumps(
            [
                *entries,
                self.one(
                    None, 1, make_wire_entry("x", IsDir=0), make_wire_entry("x", Name=1)
                ),
            ]
        )
        return {
            **page,
            "body": self.one(
                *[body] * 12, invalid_body, body[:-1], line("bare"), None, "null"
            ),
        }

    def request(self):
        verb = self.one(*VERBS)
        address = self.one(*self.addresses)
        if verb not in ("copy_to", "move_to", "copy_bytes"):
            address = "/".join(
                address.split("/")[
                    : self.one(2, 3) if verb == "purge" else self.one(1, 1, 2, 3)
                ]
            )
        return {
            "verb": verb,
            "src": self.one(*[address] * 8, f"{address}//", None),
            "dst": self.one(
                *["vault:" + address.split(":", 1)[1]] * 6, address, "vault:b/", None
            ),
            "listing_option": self.one(None, "all", "files-only", "dirs-only"),
            "list_order": self.one(None, "normal", "reverse"),
            "max_depth": self.one(None, 0, 2, -1, -1, -5),
            "path_glob": self.one(
                None, None, None, "*.txt", "b/?/*", "*[!a-f]", "*\\*", "*["
            ),
            "diff_option": self.one(
                None,
                "combined",
                "missing-on-dst",
                "missing-on-src",
                "differ",
                "match",
                "error",
            ),
            "min_size": self.one(None, None, None, "", "0", "5b", "5"),
            "max_size": self.one(None, None, None, "1.25KiB", "99999P", "1 M"),
            "size_only": self.flag(),
            "one_way": self.flag(),
            "rmdirs": self.flag(),
            "max_workers": self.one(None, 0, 1, 2),
            "byte_offset": self.one(None, -1, 0, 0, 1, 3, 2**63 - 1),
            "byte_count": self.one(0, 2, 2, 2**63 - 1),
        }

    def request_line(self):
        request_id = self.random.randrange(1, len(self.asked) - 10)
        request = self.asked[request_id - 1]
        address = self.one(*self.addresses)
        name = (
            address
            if request["verb"] in ("delete_files", "stat")
            else address.split("/", 1)[1]
        )
        edge_case_lines = [
            "",
            f"\t{name} ",
            name.rpartition("/")[0],
            self.one(f"{name}/", "C:\\a/b", ":s,h=1:a/./b", ":a", "work:", "//a/../b"),
        ]
        return {
            "request_id": request_id,
            "line": self.one(*[name] * 20, *edge_case_lines),
        }

    def upload(self):
        size = self.one(*[12 * MIB] * 6, 0, 5, 160 * MIB)
        chunk_size = self.one(*[5 * MIB] * 8, 0, MIB)

        def make_finished_part():
            part_number = self.one(1, 1, 2, 3, 0, 99)
            return self.one(
                {"PartNumber": part_number, "ETag": '"x"'},
                {
                    "PartNumber": None,
                    "part_number": part_number,
                    "ETag": "",
                    "etag": self.one("y", ""),
                },
                {"part_number": part_number},
            )

        planned_parts = [
            {"part_number": number, "s3_key": self.one(*"klmnopqrs", None)}
            for number in (2, 1, 3, 2)
        ]
        state = {
            **{
                key: self.one(*["x"] * 15, None)
                for key in ("merge_path", "bucket", "dst_key", "upload_id")
            },
            "all": planned_parts,
            "finished": self.some(make_finished_part),
            "finished_parts": self.some(make_finished_part),
            "upload_info": {
                "file_size": self.one(size, size, size, 7, str(size)),
                "chunk_size": chunk_size,
            },
        }
        state_json = json.dumps(state)
        return {
            "upload_mode": self.one(
                "staged", "staged", "staged", "direct", "direct", "other"
            ),
            "dst": self.one(
                *[self.one(*self.addresses)] * 6,
                "vault: b // k ",
                "vault:b",
                "no/colon",
            ),
            "size": size,
            "chunk_size": chunk_size,
            "max_chunks": self.one(None, None, -1, 0, 1, 2),
            "state_json": self.one(
                *[state_json] * 8, None, state_json[:-1], state_json + "}", "[]"
            ),
        }

    def chunk(self):
        part_number = self.one(*[1, 2, 3] * 6, 0, 5, 6, 10**17)
        start = (part_number - 1) % 10 * 5 * MIB
        name = f"part.{part_number:05d}_{start}-{min(start + 5 * MIB, 12 * MIB)}"
        return {
            "upload_id": self.random.randrange(5, 90),
            "name": self.one(
                *[name] * 12,
                f"part.{part_number}_0-1",
                f"{name}\n",
                name.upper(),
                "part.7",
                "info.json",
            ),
            "size": self.one(5 * MIB, 5 * MIB, 2 * MIB),
            "written_at": at(self.one(*[0, 1, 2] * 8, 29 * 86400 - 1, 29 * 86400)),
        }

    def stats(self):
        counters = {name: self.one(*range(40), None, None, -1) for name in COUNTERS}
        gauges = {
            "speed": self.one(1.5, 0.0, 2.0, float("nan"), -0.5),
            "fatal_error": self.flag(),
            "retry_error": self.flag(),
        }
        return self.one(*[{**counters, **gauges}] * 6, None)

    def result(self):
        def make_attempt():
            flags = {name: self.flag() for name in ("ok", "fatal_error", "retry_error")}
            timings = {
                "started_at": at(1),
                "ended_at": self.one(at(0), at(1), None),
                "duration": self.one(1.0, None, -1.0),
            }
            return {
                **flags,
                **timings,
                "number": self.one(1, 2, 0, None),
                "error": self.one(None, "", "x"),
            }

        return {
            "request_id": self.random.randrange(60),
            "job_id": self.one(1, 2, 3),
            "operation": self.one("copy", "copy", "Copy", "purge"),
            "source": self.one(None, "work:b"),
            "ok": self.one(True, True, False),
            "cancelled": self.one(True, False, False),
            "error": self.one(*ERRORS),
            "started_at": at(self.one(0, 86399.999999, 86400)),
            "ended_at": at(self.one(0.5, 86400)),
            "duration": self.one(
                *[self.random.random()] * 8, -1.0, float("inf"), float("nan")
            ),
            "stats": self.stats(),
            "attempts": self.some(make_attempt),
        }

    def poll(self, poll_id):
        execute_id = self.one("p", "P")
        return {
            "poll_id": poll_id,
            "execute_id": execute_id,
            "job_id": self.random.randrange(40),
            "request_id": self.one(1, 1, 2),
            "polled_at": at(
                self.one(
                    0, 0.499999, 0.5, 59, 60, 60.5, 119, 120.000001, 180.000001, 200
                )
            ),
            "cancel_requested": self.random.random() < 0.2,
            "reply_execute_id": self.one(*[execute_id] * 30, None, "other"),
            "finished": self.one(*[False] * 8, True, True, None),
            "success": self.one(True, False, False, False, None),
            "error": self.one(
                "", "", "x: context canceled", "job not found", "runtime closed", None
            ),
            "start_time": self.one(*TIMES[:4] * 5, *TIMES),
            "end_time": self.one(*TIMES[:4] * 2, *TIMES),
            "duration": self.one(*[0.0] * 12, -1.0, None),
            "stats": self.stats(),
            "transferring": self.some(
                lambda: {
                    "name": "f",
                    "bytes": self.one(1, -1, None),
                    "percentage": self.one(0, 100, 101),
                }
            ),
            "checking": self.some(lambda: "f"),
        }
