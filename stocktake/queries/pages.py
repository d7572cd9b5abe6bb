"""Queries over per-directory listing responses."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import crawl
from stocktake.queries import sql_fragments as sql
from stocktake.sources.pages import explode_html_entries
from stocktake.sources.tables import load
from stocktake.storage.store import Store
from stocktake.workflows import listings

_LATEST_PAGES_CTE = "latest AS (FROM dir_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY body_format, root, dir_path))"

_JSON_ENTRIES_CTE = f"""documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS valid FROM dir_pages
    WHERE body_format = 'json' AND error IS NULL),
elements AS (
    SELECT page_id, root, dir_path, unnest(docs) AS doc, generate_subscripts(docs, 1)::INT AS position
    FROM (SELECT *, if(json_type(valid) = 'ARRAY', json_extract(valid, '$[*]'), [valid::JSON]) AS docs FROM documents)),
entries AS (
    SELECT * REPLACE (regexp_replace(if(dir_path = '', '', dir_path || '/') || path, '/$', '') AS path)
    FROM (SELECT *, {sql.FILE_FIELDS},
        CASE WHEN json_type(doc, '$.IsDir') = 'BOOLEAN' THEN json_extract_string(doc, '$.IsDir') = 'true' END AS is_dir
        FROM elements)
    QUALIFY bool_and((path || name || size || mime_type || mod_time || is_dir) IS NOT NULL)
        OVER (PARTITION BY page_id))"""

# Only handles simple markup, numeric character references and the five predefined XML entities.
_HTML_NAMES_CTE = r"""links AS (
    SELECT page_id, flatten([
        regexp_extract_all(split_part(tr, '</tr>', 1),
            '(?s)<span class="(?:[^"]* )?name(?: [^"]*)?">\s*<a[^>]*>(.*?)</a>', 1)
        FOR tr IN string_split(body, '<tr') IF regexp_matches(tr, '^ class="([^"]* )?file( [^"]*)?"')]) AS texts
    FROM dir_pages WHERE body_format = 'html' AND error IS NULL),
names AS (
    SELECT page_id, place, regexp_replace(array_to_string([
        CASE WHEN t LIKE '&#x%' THEN chr(('0' || t[3:-2])::INT) WHEN t LIKE '&#%' THEN chr(t[3:-2]::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[t], t) END
        FOR t IN regexp_extract_all(regexp_replace(link, '<[^>]*>', '', 'g'), '(?s)&#?\w+;|.')], ''),
        '^\s+|\s+$', '', 'g') AS name
    FROM (SELECT page_id, unnest(texts) AS link, generate_subscripts(texts, 1) AS place FROM links) WHERE name <> '')"""


def parse_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON response into entries with full paths, quarantining malformed responses."""
    return listings.unpack_pages(
        load(spark, data_dir, "dir_pages"), Store.scratch(spark)
    )


JSON_PAGE_ENTRIES_SQL = f"""
WITH {_JSON_ENTRIES_CTE} SELECT page_id, position, root, path, name, size, mime_type, mod_time, is_dir FROM entries
"""


def walk_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the files reachable from each root, skipping directories that can't be listed."""
    return listings.walk_files(load(spark, data_dir, "dir_pages"), Store.scratch(spark))


WALKED_FILES_SQL = f"""
WITH RECURSIVE {_JSON_ENTRIES_CTE}, {_LATEST_PAGES_CTE}, listed AS (FROM entries SEMI JOIN latest USING (page_id)),
walk(root, dir_path, level) AS (
    SELECT root, '', 0 FROM listed
    UNION SELECT root, path, level + 1 FROM walk JOIN listed USING (root, dir_path) WHERE is_dir AND path <> dir_path)
SELECT DISTINCT root, path, name, size, mime_type, mod_time, level
FROM (SELECT root, dir_path, min(level) AS level FROM walk GROUP BY ALL) JOIN listed USING (root, dir_path)
WHERE NOT is_dir
"""


def index_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file and directory names from every HTML index page."""
    return explode_html_entries(load(spark, data_dir, "dir_pages"))


HTML_PAGE_ENTRIES_SQL = f"""
WITH {_HTML_NAMES_CTE}
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY place))::INT AS position, name,
    name LIKE '%/' AS is_dir
FROM names
"""


def crawl_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the index pages from each root and classify every reachable directory as listed, failed or unfetched."""
    return crawl.crawl_html_pages(load(spark, data_dir, "dir_pages"))


CRAWLED_DIRECTORIES_SQL = f"""
WITH RECURSIVE {_HTML_NAMES_CTE}, {_LATEST_PAGES_CTE}, fetched AS (FROM latest WHERE body_format = 'html'),
links_down AS (
    SELECT root, dir_path, if(dir_path = '', '', dir_path || '/') || name[:-2] AS target
    FROM fetched JOIN names USING (page_id) WHERE name LIKE '%/' AND target <> dir_path),
walk(root, dir_path, level) AS (
    SELECT root, '', 0 FROM fetched UNION SELECT root, target, level + 1
    FROM walk JOIN links_down USING (root, dir_path))
SELECT root, dir_path, level,
    CASE WHEN page_id IS NULL THEN 'unfetched' WHEN error IS NOT NULL OR body IS NULL THEN 'failed'
        ELSE 'listed' END AS status,
    CASE WHEN status = 'listed' THEN coalesce(n_names, 0) END AS n_files
FROM (SELECT root, dir_path, min(level) AS level FROM walk GROUP BY ALL) LEFT JOIN fetched USING (root, dir_path)
LEFT JOIN (SELECT page_id, count(DISTINCT name) AS n_names FROM names WHERE name NOT LIKE '%/'
    GROUP BY ALL) USING (page_id)
"""
