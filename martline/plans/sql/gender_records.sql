-- (id, gender_name) of every <gender> that is a direct child of a document root.
-- The XML is cut into tags and texts; a running depth tells which elements are
-- children of the root, and the text right after <name> is the name.
WITH docs AS (
  SELECT path, regexp_replace(content, '<!--.*?-->|<\?.*?\?>', '', 'gs') AS x FROM gender_docs
), toks AS (
  SELECT path, unnest(regexp_extract_all(x, '<[^>]+>|[^<]+')) AS tok,
         unnest(range(1, len(regexp_extract_all(x, '<[^>]+>|[^<]+')) + 1)) AS n
  FROM docs
), kinds AS (
  SELECT *, CASE WHEN tok LIKE '</%' THEN -1 WHEN tok LIKE '<%/>' THEN 0 WHEN tok LIKE '<%' THEN 1 ELSE 0 END AS delta,
            CASE WHEN tok LIKE '<%' AND tok NOT LIKE '</%' THEN 1 ELSE 0 END AS is_start
  FROM toks
), depths AS (
  SELECT *, sum(delta) OVER (PARTITION BY path ORDER BY n ROWS UNBOUNDED PRECEDING)
            - CASE WHEN delta = 1 THEN 1 WHEN delta = -1 THEN -1 ELSE 0 END AS depth_before
  FROM kinds
), children AS (
  SELECT *, sum(CASE WHEN is_start = 1 AND depth_before = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY path ORDER BY n ROWS UNBOUNDED PRECEDING) AS child
  FROM depths
), heads AS (
  SELECT path, child, tok AS head FROM children WHERE is_start = 1 AND depth_before = 1
), names AS (
  SELECT c.path, c.child,
         CASE WHEN c.tok LIKE '%/>' THEN NULL
              WHEN nx.tok LIKE '<%' THEN NULL
              ELSE replace(replace(replace(replace(replace(nx.tok, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
         END AS name
  FROM children c LEFT JOIN children nx ON nx.path = c.path AND nx.n = c.n + 1
  WHERE c.is_start = 1 AND c.depth_before = 2 AND regexp_matches(c.tok, '^<name[\s/>]')
)
SELECT CAST(regexp_extract(h.head, '\sid\s*=\s*["'']([^"'']*)["'']', 1) AS BIGINT) AS id,
       nullif(nm.name, '') AS gender_name
FROM heads h LEFT JOIN names nm USING (path, child)
WHERE regexp_matches(h.head, '^<gender[\s/>]')
