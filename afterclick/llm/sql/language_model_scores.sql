WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS (
    SELECT *, lag(unigram) OVER in_order || ' ' || unigram AS bigram,
           lag(unigram, 2) OVER in_order || ' ' || bigram AS trigram
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS unigram FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    -- How often all other documents have any word, and the n-grams that end at this one.
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(unigram) OVER (PARTITION BY unigram) - count(unigram) OVER (PARTITION BY unigram, doc_id) AS n1,
           count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS n2,
           count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS n3
    FROM grams
), scored AS (
    SELECT doc_id, n1, least(place + 1, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs,
           pow(0.4, backoffs) * CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_order
                                     WHEN n2 > 0 THEN n2 / lag(n1) OVER in_order
                                     ELSE greatest(n1, 1) / n0 END AS score
    FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(score) FILTER (n1 = 0) AS n_unseen,
       count(score) FILTER (backoffs > 0) AS n_backed_off, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
