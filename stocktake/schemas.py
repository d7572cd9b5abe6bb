"""Explicit schemas for the input tables. Schemas are never inferred from data.

A *root* is ``remote:bucket`` and an *address* is ``remote:bucket/path``. Sizes are in bytes, with
-1 for unknown; durations are in seconds; ``mod_time`` is the raw string reported by the remote.
"""

COUNTERS = (
    "bytes",
    "total_bytes",
    "checks",
    "total_checks",
    "transfers",
    "total_transfers",
    "errors",
)
GAUGES = ("speed", "eta_seconds", "elapsed_seconds")

STATS_SCHEMA = """struct<
    bytes bigint, total_bytes bigint, checks bigint, total_checks bigint, transfers bigint,
    total_transfers bigint, errors bigint, fatal_error boolean, retry_error boolean,
    speed double, eta_seconds double, elapsed_seconds double>"""

ATTEMPT_SCHEMA = """struct<
    number int, started_at timestamp, ended_at timestamp, duration double, ok boolean,
    error string, fatal_error boolean, retry_error boolean>"""

ACTIVE_TRANSFER_SCHEMA = """struct<
    name string, bytes bigint, size bigint, speed double, percentage int, eta_seconds double>"""

TABLE_SCHEMAS = {
    # Configured storage remotes.
    "remotes": "remote string, backend string, hash_type string",
    # A recursive listing of every bucket; entry_id is the listing order.
    "inventory": """
        entry_id bigint, remote string, bucket string, path string, name string, size bigint,
        mime_type string, mod_time string, is_dir boolean, hash string, read_error string""",
    # Raw listing lines as they arrive; done is true on the final row of a scan.
    "listing_feed": """
        scan_id bigint, seq bigint, root string, listed_at timestamp, line string, done boolean,
        error string""",
    # Files already in the catalog.
    "catalog_files": """
        file_id bigint, root string, path string, name string, size bigint, mime_type string,
        mod_time string""",
    # Single-directory listing responses, as JSON or as an HTML index page.
    "dir_pages": """
        page_id bigint, root string, dir_path string, body_format string, fetched_at timestamp,
        body string, error string""",
    # Contents of small files; null where the file could not be read.
    "object_bodies": "body_id bigint, remote string, bucket string, path string, content binary",
    # User requests; arguments that don't apply to a verb are null.
    "requests": """
        request_id bigint, verb string, submitted_at timestamp, src string, dst string,
        listing_option string, list_order string, max_depth int, path_glob string,
        diff_option string, min_size string, max_size string, size_only boolean, one_way boolean,
        rmdirs boolean, max_workers int, byte_offset bigint, byte_count bigint""",
    # Raw lines of the file list submitted with each request.
    "request_lines": "request_id bigint, line_no int, line string",
    # In-progress multipart uploads, with the saved state needed to resume them.
    "uploads": """
        upload_id bigint, upload_mode string, src string, dst string, size bigint,
        src_modtime string, chunk_size bigint, max_chunks int, started_at timestamp,
        state_json string""",
    # A log of the objects written to staging folders.
    "staged_chunks": "upload_id bigint, name string, size bigint, etag string, written_at timestamp",
    # Results of finished jobs; a partitioned request has multiple results.
    "job_results": f"""
        result_id bigint, request_id bigint, execute_id string, job_id bigint, operation string,
        source string, destination string, ok boolean, cancelled boolean, error string,
        started_at timestamp, ended_at timestamp, duration double, stats {STATS_SCHEMA},
        attempts array<{ATTEMPT_SCHEMA}>""",
    # Status polls of running jobs, with both request and response fields.
    "job_polls": f"""
        poll_id bigint, execute_id string, job_id bigint, request_id bigint, polled_at timestamp,
        cancel_requested boolean, reply_execute_id string, finished boolean, success boolean,
        error string, start_time string, end_time string, duration double, stats {STATS_SCHEMA},
        transferring array<{ACTIVE_TRANSFER_SCHEMA}>, checking array<string>""",
}
