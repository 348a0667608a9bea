WITH cut AS (
    SELECT page_id, regexp_extract_all(html,
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)'
        || '|<[a-z/!][^>]*>|[^<]+|<') AS pieces
    FROM pages
), bare AS (
    SELECT page_id, regexp_extract_all(array_to_string([''] || [
        CASE WHEN regexp_matches(piece, '(?i)^<(!--|(script|style|/?(a|b|i|em|strong|span))([\s/>]|$))') THEN ''
            WHEN piece LIKE '<_%' THEN ' ' ELSE piece END
        FOR piece IN pieces
    ], ''), '&#?\w+;|[^&]+|&') AS pieces
    FROM cut
), decoded AS (
    SELECT page_id, array_to_string([''] || [
        coalesce(
            MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&copy;': '©', '&middot;': '·',
                '&nbsp;': ' '}[piece],
            try(chr(nullif(('0' || regexp_extract(lower(piece), '^&#(\d+|x[0-9a-f]+);$', 1))::INT, 0))),
            piece)
        FOR piece IN pieces
    ], '') AS text
    FROM bare
)
SELECT page_id, trim(regexp_replace(text, '[\s\v]+', ' ', 'g'), ' ') AS plain_text,
    length(plain_text)::INT AS text_length
FROM decoded
