WITH texts AS (
    SELECT offers, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS t,
        regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS d,
        ' ' || array_to_string(t, ' ') || ' ' AS title, ' ' || array_to_string(d, ' ') || ' ' AS description
    FROM products
), counts AS (
    SELECT count(*) FILTER (len(list_intersect(['oak', 'copper', 'kettle', 'lamp'], d)) >= 2) AS most_words,
        count(*) FILTER (contains(description, ' stainless steel ')) AS phrase,
        count(*) FILTER (regexp_matches(description, ' easy (\S+ )?clean ')) AS sloppy_phrase,
        count(*) FILTER (list_has_any(regexp_extract_all(title, ' steel (la\S*)', 1), expansions)) AS phrase_prefix,
        count(*) FILTER (contains(title, ' oak ') AND contains(title, ' ta')) AS bool_prefix,
        count(*) FILTER (regexp_matches(title, ' (\S?map|l\S?ap|lm\S?p|lma\S?|\Slmap|l\Smap|lm\Sap|lma\Sp|lmap\S) ')
            OR list_has_any(t, ['mlap', 'lamp', 'lmpa'])) AS fuzzy,
        count(*) FILTER (list_contains(d[:5], 'steel')) AS early_span,
        count(*) FILTER (list_bool_or([offer.in_stock AND offer.price < 20 FOR offer IN offers])) AS nested
    FROM texts, (SELECT min(term, 50) AS expansions FROM (SELECT DISTINCT unnest(t) AS term FROM texts)
        WHERE term ^@ 'la')
)
UNPIVOT counts ON COLUMNS(*) INTO NAME query VALUE doc_count
