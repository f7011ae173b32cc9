SELECT book_id, count(*) AS review_count,
       [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS stars,
       median(rating) AS median_rating, count(*) FILTER (regexp_replace(text, {{blanks}}) <> '') AS with_text
FROM reviews
GROUP BY book_id
