WITH cut AS (
    SELECT *, string_split(line_text, chr(9)) AS pieces FROM listen_lines WHERE line_no <> 1
),
assessed AS (
    SELECT line_id, file_name, line_no, len(pieces)::INT AS field_count, CASE
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN pieces = ['userid', 'timestamp', 'artid', 'artname', 'traid', 'traname']
            THEN 'repeated_header'
        WHEN len(pieces) < 6 THEN 'too_few_fields'
        WHEN len(pieces) > 6 THEN 'too_many_fields'
        WHEN len(list_filter(pieces, lambda piece: piece LIKE '"%' AND piece NOT LIKE '"%"')) > 0
            THEN 'open_quote'
    END AS reason
    FROM cut
)
SELECT * FROM assessed WHERE reason IS NOT NULL
