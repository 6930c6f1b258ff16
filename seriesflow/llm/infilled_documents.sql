WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        sha256('7:' || coalesce(doc_id::VARCHAR, '')) AS digest
    FROM documents
), drawn AS (
    SELECT *, ('0x' || digest[1:8])::BIGINT % (n + 1) AS one,
        ('0x' || digest[9:16])::BIGINT % (n + 1) AS other,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN ('0x' || digest[25:32])::BIGINT % 100 < 50 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM split
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:least(one, other)], ''), '') AS prefix,
        coalesce(array_to_string(lines[least(one, other) + 1:greatest(one, other)], ''), '')
            AS middle,
        coalesce(array_to_string(lines[greatest(one, other) + 1:n], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
