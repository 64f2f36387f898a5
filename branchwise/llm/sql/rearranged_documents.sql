-- Fill-in-the-middle texts built from lists of tokens instead of places in the text.
WITH tokenized AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS tokens,
           sha256('1:' || doc_id) AS draw
    FROM documents),
drawn AS (
    SELECT *, len(tokens) AS n,
           CAST('0x' || draw[1:8] AS BIGINT) % (len(tokens) + 1) AS one_cut,
           CAST('0x' || draw[9:16] AS BIGINT) % (len(tokens) + 1) AS other_cut,
           CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                     OR CAST('0x' || draw[17:24] AS BIGINT) % 100 >= 90 THEN 'plain'
                WHEN CAST('0x' || draw[25:32] AS BIGINT) % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM tokenized),
parts AS (
    SELECT *, array_to_string(tokens[1:least(one_cut, other_cut)], '') AS prefix,
           array_to_string(tokens[least(one_cut, other_cut) + 1:greatest(one_cut, other_cut)], '') AS middle,
           array_to_string(tokens[greatest(one_cut, other_cut) + 1:], '') AS suffix
    FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
