WITH located AS (
    SELECT region, url_id, strpos(request, 'msclkid=' || url_id) AS start,
           left(request, start - 1) AS head, substr(request, start + length('msclkid=' || url_id)) AS tail
    FROM tracked WHERE regexp_matches(request, '[mM][sS][cC][lL][kK][iI][dD]')
)
SELECT region,
       CASE WHEN url_id IS NULL THEN 'missed'
            WHEN regexp_matches(right(head, 1), '\w') THEN 'prefixed'
            WHEN left(tail, 1) NOT IN ('', '&', ';', '#') THEN 'cut'
            WHEN regexp_matches(tail, 'msclkid=\w') THEN 'several'
            ELSE 'clean' END AS outcome,
       count(*) AS n_rows, count(DISTINCT url_id) AS n_ids
FROM located GROUP BY ALL
