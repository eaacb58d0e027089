-- Visible text and title of each raw HTML page.
WITH s AS (
  SELECT page_id, url, html,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
           '<!--[\s\S]*?-->', '', 'g'), '(?is)<script[^>]*>.*?</script\s*>', '', 'g'),
           '(?is)<style[^>]*>.*?</style\s*>', '', 'g'), '<[^>]*>', '', 'g') AS body,
         CASE WHEN regexp_matches(html, '(?is)<title[^>]*>(.*?)</title\s*>')
              THEN regexp_replace(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title\s*>', 1), '<[^>]*>', '', 'g') END AS t
  FROM pages
)
SELECT page_id, url,
       trim(regexp_replace(replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '\s+', ' ', 'g')) AS title,
       trim(regexp_replace(replace(replace(replace(replace(replace(replace(body, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '\s+', ' ', 'g')) AS text
FROM s
