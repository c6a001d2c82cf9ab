WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, max(number) OVER three AS last, list(bare) OVER three AS passage
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows WHERE len(passage) = 3
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS removed FROM later
), marked AS (
    SELECT *, removed AND lag(removed) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens_span
    FROM lines LEFT JOIN covered USING (doc_id, number)
)
SELECT doc_id, count(*)::INT AS n_lines, count(removed)::INT AS removed_lines,
       (count(*) FILTER (opens_span))::INT AS removed_spans,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
FROM marked
GROUP BY doc_id
