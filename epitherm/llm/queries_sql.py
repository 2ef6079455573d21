"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle) GROUP BY ALL
    HAVING 100 * count(*) >= 75 * (max(a.n_shingles + b.n_shingles) - count(*))),
reached AS (FROM links UNION SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.partner)
SELECT doc_id, n_shingles, min(coalesce(partner, doc_id)) AS component_id
FROM sizes LEFT JOIN reached USING (doc_id) GROUP BY ALL"""

TRIGRAM_SCORES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM docs),
trigrams AS (
    SELECT *, lag(w3) OVER doc AS w2, lag(w3, 2) OVER doc AS w1
    FROM tokens WINDOW doc AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM trigrams),
scored AS (
    SELECT doc_id, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER doc
                WHEN c2 > 0 THEN c2 / lag(c1) OVER doc
                ELSE greatest(c1, 1) / greatest(c0, 1) END AS share
    FROM elsewhere WINDOW doc AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(share) AS n_words, CAST(coalesce(sum(backoffs), 0) AS BIGINT) AS n_backoffs,
       coalesce(sum(log10(share) + backoffs * log10(0.4e0)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM docs LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
