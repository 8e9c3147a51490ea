WITH parameters AS (
    SELECT row_id, left(piece, strpos(piece, '=') - 1) AS name, substr(piece, strpos(piece, '=') + 1) AS value
    FROM (SELECT row_id, unnest(regexp_split_to_array(request, '[;&?]')) AS piece
          FROM (SELECT row_number() OVER () AS row_id, request FROM tracked))
    WHERE strpos(piece, '=') > 1
)
SELECT name, count(DISTINCT row_id) AS n_rows, count(*) AS n_occurrences, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_values, max(strlen(value)) AS max_value_bytes
FROM parameters GROUP BY name
