"""DuckDB reference SQL for the review content queries."""

from tallyard.plans.shared_sql import REVIEW_CTES, parse_integer_sql, tokenize_sql

REVIEWS_CSV_INGEST = f"""WITH
split AS (
    SELECT line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda v: nullif(CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
    ) AS f
    FROM review_csv_lines WHERE line <> '' AND line NOT LIKE 'Id,ProductId,UserId%'),
typed AS (
    SELECT line, f, {parse_integer_sql("f[1]")} AS review_id, f[2] AS product_id, f[3] AS user_id,
           f[4] AS profile_name, {parse_integer_sql("f[5]", "INT")} AS helpfulness_numerator,
           {parse_integer_sql("f[6]", "INT")} AS helpfulness_denominator,
           {parse_integer_sql("f[7]", "INT")} AS score, {parse_integer_sql("f[8]")} AS review_time,
           f[9] AS summary, f[10] AS review_text
    FROM split),
judged AS (
    SELECT CASE
        WHEN len(f) <> 10 THEN 'bad_shape'
        WHEN list_count([f[1], f[5], f[6], f[7], f[8]]) > list_count(
            [review_id, helpfulness_numerator, helpfulness_denominator, score, review_time]
        ) THEN 'bad_number'
        WHEN product_id IS NULL OR user_id IS NULL THEN 'no_key'
        ELSE 'ok' END AS status, *
    FROM typed)
SELECT * EXCLUDE (line, f) FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT status, line AS bad_line FROM judged WHERE status <> 'ok'"""

REVIEW_EXPORT_QUALITY = """WITH
numbered AS (
    SELECT *, user_id <> '' AND product_id <> '' AS has_keys,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY load_date) AS place
    FROM reviews)
SELECT load_date, count(*) AS total_rows,
       count(*) FILTER (has_keys IS NOT TRUE) AS no_key_rows,
       count(*) FILTER ((score BETWEEN 1 AND 5) IS NOT TRUE) AS bad_score_rows,
       count(*) FILTER ((helpfulness_numerator BETWEEN 0 AND helpfulness_denominator) IS NOT TRUE)
           AS bad_vote_rows,
       count(*) FILTER ((review_time BETWEEN 0 AND 253402300799) IS NOT TRUE) AS bad_time_rows,
       count(*) FILTER (has_keys AND place > 1) AS repeated_rows
FROM numbered GROUP BY load_date"""

PRODUCT_ID_VARIANTS = f"""WITH {REVIEW_CTES},
spellings AS (SELECT product_id, count(DISTINCT user_id) AS n_users FROM keyed GROUP BY product_id)
SELECT *, first_value(product_id) OVER code AS usual_id,
       first_value(n_users) OVER code AS usual_n_users
FROM spellings
WINDOW code AS (PARTITION BY upper(trim(product_id, ' ')) ORDER BY n_users DESC, product_id)
QUALIFY product_id <> usual_id"""

PRODUCT_HELPFUL_REVIEWS = """WITH
voted AS (
    SELECT product_id, review_id, helpfulness_numerator AS n_helped,
           helpfulness_denominator AS n_votes, n_votes::DOUBLE AS n, n_helped / n AS p,
           1.96::DOUBLE AS z,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
               AS helpfulness
    FROM reviews WHERE product_id <> '' AND n_helped BETWEEN 1 AND n_votes)
SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY round(helpfulness, 9) DESC, review_id)::INT AS rank,
       review_id, n_helped, n_votes, helpfulness
FROM voted QUALIFY rank <= 3"""

REVIEW_WORDS_BY_SCORE = f"""WITH
occurrences AS (
    SELECT score, unnest({tokenize_sql("review_text")}) AS word
    FROM reviews WHERE score BETWEEN 1 AND 5),
counts AS (
    SELECT score, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY word)::BIGINT AS total_n
    FROM occurrences GROUP BY score, word)
SELECT score,
       row_number() OVER (PARTITION BY score ORDER BY n / total_n DESC, n DESC, word)::INT AS rank,
       word, n, total_n, n / total_n AS share
FROM counts WHERE total_n >= 20 QUALIFY rank <= 100"""

REVIEW_RISING_WORDS = f"""WITH {REVIEW_CTES},
occurrences AS (
    SELECT date_trunc('quarter', written)::DATE AS quarter_start,
           unnest({tokenize_sql("review_text")}) AS word
    FROM timed),
counts AS (SELECT *, count(*) AS n FROM occurrences GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(p.n, 0) AS previous_n, c.n / (coalesce(p.n, 0) + 1) AS growth
    FROM counts c
    LEFT JOIN counts p ON p.word = c.word AND p.quarter_start = c.quarter_start - INTERVAL 3 MONTH
    WHERE c.n >= 5 AND c.quarter_start - INTERVAL 3 MONTH IN (SELECT quarter_start FROM counts))
SELECT quarter_start,
       row_number() OVER (
           PARTITION BY quarter_start ORDER BY growth DESC, n DESC, word)::INT AS rank,
       word, n, previous_n, growth
FROM compared QUALIFY rank <= 20"""

PRODUCT_REVIEW_DIGEST = f"""WITH
figures AS (
    SELECT product_id, count(*) AS n_reviews, count(DISTINCT nullif(user_id, '')) AS n_users,
           avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score
    FROM reviews WHERE product_id <> '' GROUP BY product_id),
occurrences AS (SELECT product_id, unnest({tokenize_sql("summary")}) AS word FROM reviews),
counts AS (SELECT *, count(*) AS n FROM occurrences WHERE length(word) >= 4 GROUP BY ALL),
leaders AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, word) = 1)
SELECT figures.*, word AS top_word, coalesce(n, 0) AS top_word_n
FROM figures LEFT JOIN leaders USING (product_id)"""

REVIEWS_LATEST_UPSERT = f"""WITH {REVIEW_CTES}
SELECT user_id, product_id, review_id, review_time, score, summary,
       count(*) OVER (PARTITION BY user_id, product_id) AS n_reviews
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY review_time DESC NULLS LAST, review_id DESC) = 1"""
