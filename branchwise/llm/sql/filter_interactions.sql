-- Every order of the five filters played through on the letters of the filters that each document fails.
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failed AS (
    SELECT doc_id, part,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
        || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
        || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS fails
    FROM worded),
counted AS (
    SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, count(*) AS documents
    FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
steps AS (
    SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS own, filter_order[1:step - 1] AS before
    FROM orders, range(1, 6) AS numbers(step)),
played AS (
    SELECT *, contains(fails, own) AS hit, translate(before, fails, '') = before AS spared
    FROM counted, steps),
outcomes AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(documents) FILTER (spared AND NOT hit), 0) AS kept,
           coalesce(sum(documents) FILTER (spared AND hit), 0) AS removed,
           coalesce(sum(documents) FILTER (NOT spared AND hit), 0) AS redundant,
           coalesce(sum(documents) FILTER (fails = own), 0) AS unique_fails,
           coalesce(sum(documents) FILTER (spared AND hit AND good), 0) AS good_lost,
           coalesce(sum(documents) FILTER (spared AND hit AND toxic), 0) AS toxic_lost
    FROM played GROUP BY ALL)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM outcomes
