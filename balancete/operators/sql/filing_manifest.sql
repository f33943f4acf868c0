WITH
a AS (
  SELECT page_url, http_status,
         unnest(regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a>')) AS anchor,
         unnest(range(1, len(regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a>')) + 1)) AS position
  FROM index_pages WHERE html IS NOT NULL),
b AS (
  SELECT page_url, http_status, CAST(position AS INTEGER) AS position,
         regexp_extract(anchor, '(?is)^<a\b([^>]*)>', 1) AS attrs,
         regexp_replace(regexp_extract(anchor, '(?is)^<a\b[^>]*>(.*)</a>$', 1), '<[^>]*>', '', 'g') AS raw_text
  FROM a),
l AS (
  SELECT page_url, http_status, position,
         regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
         || regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
         || regexp_extract(attrs, '(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) AS href,
         replace(replace(replace(replace(replace(replace(raw_text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                 '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS text
  FROM b),
k AS (SELECT * FROM l WHERE href <> '' AND NOT contains(text, 'Parent'))
,
base AS (SELECT 'https://files.example.org/dados/contabeis/' AS url),
years AS (
  SELECT DISTINCT CAST(regexp_replace(href, '^/+|/+$', '', 'g') AS INTEGER) AS year,
         base.url || regexp_replace(href, '^/+|/+$', '', 'g') || '/' AS year_url
  FROM k CROSS JOIN base
  WHERE k.page_url = base.url AND k.http_status < 400
    AND regexp_full_match(regexp_replace(href, '^/+|/+$', '', 'g'), '[0-9]{4}')),
files AS (
  SELECT k.page_url AS year_url, href,
         coalesce(TRY_CAST(nullif(regexp_extract(href, '(?i)(^|[^0-9])([1-4])[\s_-]?(t[0-9]|t$|t[^0-9A-Za-z_]|tri|º|st|nd|rd|th)', 2), '') AS INTEGER), 0) AS quarter
  FROM k WHERE lower(href) LIKE '%.zip' AND http_status < 400),
m AS (SELECT CAST(y.year AS INTEGER) AS year, CAST(f.quarter AS INTEGER) AS quarter, f.href AS filename, y.year_url || f.href AS url
      FROM files f JOIN years y ON y.year_url = f.year_url WHERE f.quarter <> 0)
SELECT year, quarter, filename, url FROM m
