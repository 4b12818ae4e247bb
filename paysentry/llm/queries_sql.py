"""DuckDB reference queries for the parts of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components. Requires `nodes (id)` and `links (a, b)` with edges in both directions.
_GROUPS = """
reach (id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.b, reach.other FROM reach JOIN links ON links.a = reach.id
),
linked AS (
    SELECT id, min(other) AS component_id,
           (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id
)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
parts AS (
    SELECT id, len(v) AS dimensions, unnest(v) AS x, unnest(range(len(v))) AS axis
    FROM nodes
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS (
    SELECT l.id AS a, r.id AS b
    FROM parts l JOIN parts r USING (dimensions, axis)
    WHERE l.id <> r.id
    GROUP BY ALL
    HAVING sum(l.x * r.x) / sqrt(sum(l.x * l.x) * sum(r.x * r.x)) >= 0.9
),
{_GROUPS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM linked
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents
),
places AS (SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM split),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 5, 0)
),
nodes AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT l.id AS a, r.id AS b, count(*) AS common
    FROM shingles l JOIN shingles r USING (shingle)
    WHERE l.id <> r.id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN nodes l ON l.id = a JOIN nodes r ON r.id = b
    WHERE 100 * common >= 75 * (l.size + r.size - common)
),
{_GROUPS}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM nodes JOIN linked USING (id)
"""

# The quality verdict columns that don't depend on the fitted model.
TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)),
               lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps (step)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parsed AS (
    SELECT page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
