"""DuckDB reference SQL for the text analytics queries."""

from tallyard.plans.shared_sql import tokenize_sql

_WORD_CTES = f"""
occurrences AS (SELECT file_name, line_no, unnest({tokenize_sql("line")}) AS word FROM text_lines),
counts AS (SELECT word, count(*) AS n FROM occurrences GROUP BY word),
file_counts AS (SELECT file_name, word, count(*) AS n FROM occurrences GROUP BY ALL)"""

WORD_COUNT_JOB = f"""WITH {_WORD_CTES}
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n
FROM counts QUALIFY rank <= 100"""

WORD_COUNT_FILTERED_JOB = f"""WITH {_WORD_CTES},
kept AS (SELECT *, max(n) OVER () AS m FROM counts WHERE length(word) >= 4 AND word LIKE 'si%')
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM kept WHERE m = 1 OR 100 * n > 60 * m"""

WORD_COUNTS_FROM_URL = f"WITH {_WORD_CTES} SELECT word, n FROM counts"

WORD_RANK_TABLE = f"""WITH {_WORD_CTES}
SELECT row_number() OVER ranking AS rank, word, n, n / max(n) OVER () AS share_of_max,
       sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY n DESC, word)"""

WORD_FILTER_SWEEP = f"""WITH {_WORD_CTES},
limits AS (
    SELECT letter_limit, (SELECT max(n) FROM counts WHERE length(word) >= letter_limit) AS max_n
    FROM range(13) AS t(letter_limit)),
settings AS (SELECT *, unnest(range(0, 101, 5)) AS greater_than FROM limits)
SELECT letter_limit::INT AS letter_limit, greater_than::INT AS greater_than, max_n,
       count(word) AS n_words, coalesce(sum(n), 0)::BIGINT AS n_occurrences
FROM settings LEFT JOIN counts
  ON length(word) >= letter_limit AND (max_n = 1 OR 100 * n > greater_than * max_n)
GROUP BY ALL"""

WORD_PREFIX_COMPLETIONS = f"""WITH {_WORD_CTES},
entries AS (SELECT DISTINCT unnest([word[:1], word[:2], word[:3]]) AS prefix, word, n FROM counts)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, word)::INT AS rank, word, n,
       sum(n) OVER (PARTITION BY prefix)::BIGINT AS prefix_n
FROM entries QUALIFY rank <= 10"""

DOCUMENT_COMMON_WORDS = f"""WITH
occurrences AS (SELECT unnest({tokenize_sql("text")}) AS word FROM documents)
SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 4 GROUP BY word
QUALIFY max(n) OVER () = 1 OR 100 * n > max(n) OVER ()"""

LANGUAGE_TOP_WORDS = f"""WITH
occurrences AS (SELECT lang, doc_id, unnest({tokenize_sql("text")}) AS word FROM documents),
counts AS (
    SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_documents
    FROM occurrences GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)::INT AS rank,
       word, n, n_documents
FROM counts QUALIFY rank <= 100"""

FILE_DOMINANT_WORDS = f"""WITH {_WORD_CTES}
SELECT file_name, word, n, max(n) OVER (PARTITION BY file_name) AS max_n
FROM file_counts WHERE length(word) >= 4 QUALIFY max_n = 1 OR 100 * n > 60 * max_n"""

FILE_KEYWORDS = f"""WITH {_WORD_CTES},
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
           (SELECT count(DISTINCT file_name) FROM file_counts) AS all_files
    FROM file_counts)
SELECT file_name,
       row_number() OVER (
           PARTITION BY file_name ORDER BY round(n * ln(all_files / n_files), 6) DESC, word
       )::INT AS rank,
       word, n, n_files, n * ln(all_files / n_files) AS weight
FROM weighted WHERE n_files < all_files QUALIFY rank <= 10"""

WORD_FILE_INDEX = f"""WITH {_WORD_CTES}
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM occurrences GROUP BY word, file_name"""

WORD_COLLOCATIONS = f"""WITH
sequences AS (SELECT {tokenize_sql("line")} AS w FROM text_lines),
phrases AS (SELECT unnest(w) AS first_word, unnest(w[2:]) AS second_word FROM sequences),
counts AS (SELECT *, count(*) AS n FROM phrases WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT first_word, second_word, n,
       n * sum(n) OVER ()
         / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM counts QUALIFY n >= 5"""

LINE_WORD_PAIRS = f"""WITH {_WORD_CTES},
members AS (SELECT DISTINCT * FROM occurrences WHERE length(word) >= 4),
pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS n
    FROM members a JOIN members b USING (file_name, line_no)
    WHERE a.word < b.word GROUP BY ALL HAVING n > 1)
SELECT row_number() OVER (ORDER BY n DESC, word_a, word_b)::INT AS rank, *
FROM pairs QUALIFY rank <= 100"""

WORD_COUNTS_MERGE = f"""WITH {_WORD_CTES}
SELECT word, count(*) FILTER (file_name < (SELECT max(file_name) FROM text_lines)) AS n_before,
       count(*) AS n
FROM occurrences GROUP BY word"""

STREAM_WORD_COUNTS = (
    f"WITH {_WORD_CTES} SELECT word, n FROM counts WHERE length(word) >= 4"
)
