-- Every run of up to three lines is looked up whole; longer runs consist of such runs.
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, array_to_string(regexp_extract_all(line, '[^\x20\x09-\x0D]+'), ' ') AS words
    FROM (SELECT doc_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS number FROM split)
), placed AS (
    SELECT *, count(*) FILTER (words <> '') OVER (PARTITION BY doc_id ORDER BY number) AS place FROM lines
), runs AS (
    SELECT doc_id, place, length, ahead[1:length] AS run
    FROM (SELECT *, list(words) OVER (PARTITION BY doc_id ORDER BY place
                                      ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS ahead
          FROM placed WHERE words <> ''),
         generate_series(1, 3) AS lengths(length)
    WHERE len(run) = length AND (length = 3 OR len(string_split(array_to_string(run, ' '), ' ')) >= 50)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), judged AS (
    SELECT *, EXISTS (FROM runs r WHERE r.doc_id = p.doc_id AND p.place - r.place BETWEEN 0 AND length - 1) AS goes
    FROM placed p
)
SELECT doc_id,
       if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS text,
       coalesce(list(number ORDER BY number) FILTER (goes), []) AS deleted_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
