"""DuckDB SQL stating what the page-link jobs return.

A block link is an `a` element whose href holds `/block/<digits>` and whose
text, trimmed, is at least seven digits. Tests compare these with the Spark jobs;
the jobs never use them.
"""

_ANCHOR_TEXT = r"""(?is)<a\s[^>]*href\s*=\s*["']?[^"'>]*/block/\d+[^>]*>([^<]*)</a>"""


def _links(table: str, key: str) -> str:
    return f"""
  SELECT {key} AS page_key, t, row_number() OVER (PARTITION BY {key} ORDER BY i) AS position
  FROM (
    SELECT {key}, trim(texts[i]) AS t, i
    FROM (SELECT {key}, regexp_extract_all(html, '{_ANCHOR_TEXT.replace("'", "''")}', 1) AS texts FROM {table}) a,
         LATERAL (SELECT unnest(range(1, len(texts) + 1)) AS i) r
  ) x WHERE regexp_full_match(t, '[0-9]{{7,}}')
"""


PAGE_BLOCK_LINKS_SQL = f"""
SELECT CAST(page_key AS BIGINT) AS page_id, CAST(position AS INTEGER) AS position, CAST(t AS BIGINT) AS block_number
FROM ({_links('block_pages', 'page_id')}) l
"""

PAGE_COVERAGE_SQL = f"""
WITH links AS ({_links('block_pages', 'page_id')}),
pages AS (
  SELECT crawl_id, count(*) AS pages,
    count_if(contains(html, 'Access Denied') OR contains(html, 'Just a moment')) AS blocked_pages,
    min(scraped_at_utc) AS first_capture, max(scraped_at_utc) AS last_capture
  FROM block_pages GROUP BY crawl_id
),
covered AS (
  SELECT p.crawl_id, count(DISTINCT CAST(l.t AS BIGINT)) AS distinct_blocks, min(CAST(l.t AS BIGINT)) AS min_block,
         max(CAST(l.t AS BIGINT)) AS max_block
  FROM links l JOIN block_pages p ON p.page_id = l.page_key GROUP BY p.crawl_id
)
SELECT CAST(p.crawl_id AS BIGINT) AS crawl_id, p.pages, p.blocked_pages, coalesce(c.distinct_blocks, 0) AS distinct_blocks,
       c.min_block, c.max_block, p.first_capture, p.last_capture
FROM pages p LEFT JOIN covered c USING (crawl_id)
"""

STREAM_LIVE_BLOCK_ARRIVALS_SQL = f"""
WITH links AS ({_links('live_pages', 'capture_id')})
SELECT CAST(l.t AS BIGINT) AS block_number,
  min(timezone('UTC', CAST(p.scraped_at_utc AS TIMESTAMPTZ))) AS first_seen_utc,
  count(DISTINCT p.capture_id) AS captures, count(DISTINCT p.poll_id) AS polls
FROM links l JOIN live_pages p ON p.capture_id = l.page_key
GROUP BY CAST(l.t AS BIGINT)
"""


def _saved(table: str, key: str) -> str:
    value = lambda name: f"nullif(regexp_extract(url, '^[^?#]*[?](?:[^#]*?&)??{name}=([^&#]*)', 1), '')"
    number = lambda name: f"CASE WHEN regexp_full_match({value(name)}, '[0-9]+') THEN TRY_CAST({value(name)} AS BIGINT) END"
    return f"""
SELECT '{table}' AS source, CAST({key} AS BIGINT) AS id, {number('p')} AS page_number, {number('ps')} AS page_size,
  timezone('UTC', CAST(scraped_at_utc AS TIMESTAMPTZ)) AS captured_at, html FROM {table}"""


SCAN_SAVED_PAGES_SQL = f"{_saved('block_pages', 'page_id')} UNION ALL {_saved('live_pages', 'capture_id')}"
