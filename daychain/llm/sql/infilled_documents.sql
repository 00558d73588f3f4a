WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        list_transform(
            range(4), lambda i: ('0x' || substr(sha256('1:' || doc_id), 1 + 8 * i, 8))::BIGINT
        ) AS draws
    FROM documents
),
cut AS (
    SELECT *,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
        '<P>' || text[1:first_cut] AS prefix,
        '<M>' || text[first_cut + 1:second_cut] AS middle,
        '<S>' || text[second_cut + 1:] AS suffix,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm'
             ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, first_cut) AS prefix_chars,
    if(form = 'plain', NULL, second_cut - first_cut) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                     WHEN 'spm' THEN suffix || prefix || middle
                     ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
