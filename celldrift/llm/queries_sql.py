"""Brute-force DuckDB reference queries for the corpus jobs that are fully expressible in SQL."""

PAGE_VERDICTS = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (SELECT page_id,
    regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
parsed AS MATERIALIZED (SELECT row_number() OVER () AS place, page_id,
    translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    part.path AS path FROM parts),
forms AS (
    SELECT place, true AS written, host, path FROM parsed UNION ALL
    SELECT place, false, rtrim(regexp_replace(split_part(host, '@', -1), ':[0-9]*$', ''), '.'),
        regexp_replace('/' || path, '/+', '/', 'g') FROM parsed),
best AS (
    SELECT place, written, r.host || r.path AS rule, verdict FROM forms f JOIN rules r
        ON ends_with('.' || f.host, '.' || r.host) AND starts_with(f.path, r.path)
    QUALIFY row_number() OVER (
        PARTITION BY place ORDER BY written DESC, length(rule) DESC, verdict DESC) = 1)
SELECT page_id, host, path, if(written, rule, NULL) AS rule, coalesce(verdict, 'allow') AS verdict,
    if(written, NULL, best.rule) AS canonical_rule
FROM parsed LEFT JOIN best USING (place)
"""

DOCUMENT_QUALITY = r"""
WITH split AS (
    SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (SELECT doc_id, unnest(list_transform(range(1, len(words) - 1),
    lambda i: {start: i, three: words[i:i + 2]}), max_depth := 2) FROM split),
repeated AS (SELECT doc_id, start FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id),
signals AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR n_symbols > 0.1 * n_words OR n_dup_lines > 0.5 * len(lines) AS rules_failed,
        host
    FROM split LEFT JOIN covered USING (doc_id)),
hosts AS (SELECT host, count(*) AS n, count_if(rules_failed) AS k FROM signals
    WHERE host IS NOT NULL GROUP BY host),
prior AS (SELECT avg(k / n) AS mean,
    (var_pop(k / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
    greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength FROM hosts),
verdicts AS (SELECT host, (k + mean * strength) / (n + strength) AS rate,
    rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > 0.5 AS rejected FROM hosts, prior)
SELECT signals.* EXCLUDE (rules_failed, host), NOT rules_failed AND rejected IS NOT true AS kept,
    rules_failed, host, rate AS host_rate, rejected IS true AS host_rejected
FROM signals LEFT JOIN verdicts USING (host)
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(other) AS component_id, (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        list_transform([1, 9, 17, 25],
            lambda i: ('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents),
cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

RANKED_DOCUMENTS = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents UNION ALL
    SELECT false, item_id, text FROM benchmark),
terms AS (
    SELECT is_doc, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_doc GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS size FROM counts),
impacts AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
        10 + (90 * sum(tf) OVER (PARTITION BY doc_id) * docs) // size AS m,
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 8 * m)) AS impact
    FROM counts, corpus),
scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE NOT is_doc) JOIN impacts USING (term)
    GROUP BY ALL HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""
