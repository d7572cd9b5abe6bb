"""DuckDB SQL fragments shared by the reference queries."""

ADDRESS_EXPR = "remote || ':' || bucket || '/' || path"

FILES_CTE = f"""files AS (
    SELECT *, {ADDRESS_EXPR} AS address FROM inventory WHERE NOT is_dir
    QUALIFY row_number() OVER (PARTITION BY remote, bucket, path ORDER BY entry_id) = 1)"""

ENTRIES_CTE = f"""entries AS (
    SELECT *, {ADDRESS_EXPR} AS address, count(*) OVER same AS n_copies FROM inventory
    WINDOW same AS (PARTITION BY remote, bucket, path, name, size, mime_type, mod_time, is_dir)
    QUALIFY entry_id = min(entry_id) OVER same)"""

STAGING_OBJECTS_CTE = """objects AS (
    SELECT * FROM staged_chunks
    QUALIFY row_number() OVER (PARTITION BY upload_id, name ORDER BY written_at DESC, size DESC) = 1)"""

AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
TRIMMED_LINE = "trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
TIMEZONE_PATTERN = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"


def marker(size_only: str = "false") -> str:
    """Return SQL for the diff marker comparing source file ``s`` with destination file ``d``."""
    return f"""CASE WHEN s.read_error IS NOT NULL OR d.read_error IS NOT NULL THEN '!'
        WHEN d.size IS NULL THEN '+' WHEN s.size IS NULL THEN '-'
        WHEN s.size <> d.size OR ({size_only} IS NOT TRUE AND s.hash <> d.hash) THEN '*' ELSE '=' END"""


FILE_PAIRS_CTE = f"""{FILES_CTE}, pairs AS (
    SELECT bucket, path, {marker()} AS marker, s.size AS s_size, s.hash AS s_hash, s.mod_time AS s_time,
        d.size AS d_size, d.hash AS d_hash, d.mod_time AS d_time
    FROM (FROM files WHERE remote = 'work') s FULL JOIN (FROM files WHERE remote = 'vault') d USING (bucket, path))"""


def path_prefixes(path: str) -> str:
    """Return SQL listing every prefix of ``path`` that ends just before a slash."""
    return f"[left({path}, i - 1) FOR i IN range(1, length({path}) + 1) IF substr({path}, i, 1) = '/']"


def parent(path: str, default: str = "") -> str:
    """Return SQL for the parent directory of ``path``, or ``default`` if it contains no slash."""
    return f"coalesce(({path_prefixes(path)})[-1], '{default}')"


DIRS_CTE = f"""dirs AS (
    SELECT DISTINCT *, if(dir_path = '', 0, len(string_split(dir_path, '/')))::INT AS depth FROM (
        SELECT remote, bucket, unnest({path_prefixes("path")} || ['', if(is_dir, path, '')]) AS dir_path FROM inventory))"""


def parse_zoned_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, yielding NULL unless it has a time zone and a year after 0001."""
    is_valid = f"regexp_full_match({text}, '{ISO_TIME_PATTERN}{TIMEZONE_PATTERN}') AND left({text}, 4) > '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS TIMESTAMPTZ) END"


def parse_size_bytes(text: str) -> str:
    """Return SQL that parses a human-readable size into a byte count, as a DOUBLE."""
    return rf"""CASE WHEN {text} = '0' THEN 0
        WHEN regexp_full_match({text}, '\d+(\.\d+)?[BKMGTPbkmgtp][A-Za-z]*')
        THEN trunc(try_cast(regexp_extract({text}, '[\d.]+') AS DOUBLE)
            * pow(1024, instr('BKMGTP', upper(regexp_extract({text}, '[A-Za-z]'))) - 1)) END"""


def suffix(name: str) -> str:
    """Return SQL that extracts a file name's effective extension, e.g. ``csv`` for ``data.csv.gz``."""
    candidates = rf"""[q FOR q IN flatten([
        if(contains(p, '--'), [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN string_split(p, '--')], []) || [p]
        FOR p IN string_split({name}, '.') IF NOT contains(p, ' ')]) IF length(q) BETWEEN 1 AND 10]"""
    return rf"""CASE WHEN NOT contains({name}, '.') THEN '' ELSE coalesce(
        [if(len(kept) > 2 AND kept[-1] = 'gz', kept[-2], kept[-1]) FOR kept IN [{candidates}]][1],
        if(contains(substr({name}, 2), '.'), string_split({name}, '.')[-1], '')) END"""


def json_text(document: str, key: str) -> str:
    """Return SQL that extracts a JSON field, yielding NULL unless it is a string."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN json_extract_string({document}, '$.{key}') END"


def json_integer(document: str, key: str) -> str:
    """Return SQL that extracts a JSON field, yielding NULL unless it is an integer."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{key}') AS BIGINT) END"""


FILE_FIELDS = f"""{json_text("doc", "Path")} AS path, {json_text("doc", "Name")} AS name,
    {json_integer("doc", "Size")} AS size, {json_text("doc", "MimeType")} AS mime_type,
    {json_text("doc", "ModTime")} AS mod_time"""

PARSED_LINES_CTE = f"""parsed AS (
    SELECT *, (path || name || size || mime_type || mod_time) IS NOT NULL AS valid FROM (
        SELECT *, {FILE_FIELDS}
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(line) THEN line END AS doc FROM listing_feed))),
    lines AS (FROM parsed WHERE valid)"""

LATEST_LINES_CTE = f"""{PARSED_LINES_CTE}, winners AS (
    FROM lines QUALIFY row_number() OVER (PARTITION BY root, path ORDER BY scan_id DESC, seq DESC) = 1)"""


def build_grouped_cte(members_sql: str) -> str:
    """Build the ``grouped`` CTE, adding ``group_prefix`` to the (``scope``, ``top``, ``path``) rows of a query."""
    return f"""members AS (
        SELECT *, [top] || [p FOR p IN {path_prefixes("path")} IF length(p) > length(top)] AS folders FROM ({members_sql})),
    steps AS (
        SELECT scope, path, folders[i] AS folder, folders[i + 1] AS child
        FROM (SELECT *, unnest(range(1, len(folders) + 1)) AS i FROM members)),
    stops AS (
        SELECT scope, folder FROM steps GROUP BY scope, folder
        HAVING bool_or(child IS NULL) OR count(DISTINCT child) > 2),
    grouped AS (
        FROM members JOIN (
            SELECT scope, path, min(folder) AS group_prefix FROM steps JOIN stops USING (scope, folder) GROUP BY ALL
        ) USING (scope, path))"""


COMPLETE_SCANS_CTE = """complete AS (
    SELECT root, scan_id FROM listing_feed WHERE done GROUP BY root, scan_id
    HAVING bool_and(coalesce(error, '') = ''))"""


def build_request_pairs_cte(request_filter: str, file_filter: str = "true") -> str:
    """Build the ``marked`` CTE, which diffs the files under each request's source and destination folders.

    Both arguments are SQL predicates. The filtered requests are exposed as the ``asked`` CTE.
    """
    side_template = f"""SELECT request_id, substr(address, length(rtrim(%s, '/')) + 2) AS rel_path, size, hash, read_error
        FROM asked JOIN files ON starts_with(address, rtrim(%s, '/') || '/') WHERE {file_filter}"""
    size_only = "(size_only AND verb IN ('diff', 'check'))"
    return f"""{FILES_CTE}, asked AS (FROM requests WHERE {request_filter}), marked AS (
        SELECT asked.*, rel_path, s.size AS s_size, d.size AS d_size, {marker(size_only)} AS marker
        FROM ({side_template % ("src", "src")}) s FULL JOIN ({side_template % ("dst", "dst")}) d USING (request_id, rel_path)
        JOIN asked USING (request_id))"""
