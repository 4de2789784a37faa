"""DuckDB reference queries that the tests use to validate the output of the corpus jobs."""

# Apply every permutation of the filters to every document, one step at a time.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                  if(rank() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) > 1, 'E', '')) AS failed
    FROM texts
), orders AS (
    SELECT concat(a, b, c, d, e) AS filter_order
    FROM unnest(split('ABCDE', '')) t1(a), unnest(split('ABCDE', '')) t2(b), unnest(split('ABCDE', '')) t3(c),
         unnest(split('ABCDE', '')) t4(d), unnest(split('ABCDE', '')) t5(e)
    WHERE len(list_distinct([a, b, c, d, e])) = 5
), applied AS (
    SELECT judged.*, filter_order,
           coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS removed_at
    FROM judged, orders
), steps AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS "filter",
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (removed_at = step AND is_good) AS good_lost,
           count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM applied, range(1, 6) t(step)
    GROUP BY part, filter_order, t.step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley FROM steps
"""
