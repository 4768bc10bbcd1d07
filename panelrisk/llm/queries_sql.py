"""DuckDB reference SQL for the corpus queries that have an exact expected result."""

_LOWERED = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

_DOCUMENT_WORDS = (
    f"SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents"
)

CONTAMINATION_REPORT = f"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS}),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, words[start:start + 12] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS start FROM items)
    WHERE len(words) > 0),
onward AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)),
stretches AS (
    SELECT row_no, start, words[1:width] AS passage
    FROM onward, (SELECT DISTINCT len(passage) AS width FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_no, item, unnest(range(start, start + len(passage))) AS word
        FROM stretches JOIN windows USING (passage))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

# The license report columns that are determined by exact matching.
EXACT_LICENSE_PHRASES = f"""
WITH docs AS MATERIALIZED ({_DOCUMENT_WORDS}),
places AS (
    SELECT row_no, start - 1 AS start, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW onward AS (PARTITION BY row_no ORDER BY start)
    QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

SPELLING_GROUPS = rf"""
WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all({_LOWERED}, '[A-Za-z\xC0-\xFF]+')) AS word FROM documents),
words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
cuts AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other
    FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM cuts WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM cuts WHERE rest IN (SELECT word FROM words)),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS top, max(n) AS most
    FROM near JOIN words ON words.word = other GROUP BY near.word),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, CASE WHEN most >= 10 * n THEN top END AS form,
        CASE WHEN most >= 10 * n THEN most END AS form_n
    FROM words LEFT JOIN best USING (word)),
walks AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL SELECT walks.word, onward, form FROM walks JOIN forms ON forms.word = onward)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN walks USING (word) WHERE onward IS NULL
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') words FROM documents)),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY start <= greatest(n - 3, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached AS (
    SELECT doc_id, doc_id AS place FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = place)
SELECT doc_id, n AS n_shingles, min(place) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS original,
        payload_bytes >= 1000 AND page_id < original AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
