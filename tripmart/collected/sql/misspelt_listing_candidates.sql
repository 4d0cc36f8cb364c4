WITH close_by AS (
    SELECT DISTINCT
        l.name_key, d.id AS destination_id, d.name_key AS known_name,
        list_distinct(regexp_extract_all(l.name_key || d.name_key, '(?s).')) AS alphabet
    FROM {{collected_sites}} l
    JOIN {{placed_destinations}} d ON d.latitude BETWEEN l.latitude - 0.01 AND l.latitude + 0.01
    WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(d.latitude - l.latitude) / 2), 2)
        + cos(radians(l.latitude)) * cos(radians(d.latitude))
        * pow(sin(radians(d.longitude - l.longitude) / 2), 2)
    )) <= 0.5
),
-- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte code.
coded AS (
    SELECT
        name_key, destination_id,
        [chr(list_position(alphabet, c)) FOR c IN regexp_extract_all(name_key, '(?s).')] AS one,
        [chr(list_position(alphabet, c)) FOR c IN regexp_extract_all(known_name, '(?s).')] AS other
    FROM close_by
)
SELECT
    name_key, destination_id,
    levenshtein(array_to_string(one, ''), array_to_string(other, ''))::INTEGER AS edits
FROM coded
WHERE edits IN (1, 2)
