"""DuckDB reference SQL for the basket and product pair queries."""

from tallyard.plans.shared_sql import REVIEW_CTES

_PAIRS_CTE = """
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
    FROM members a JOIN members b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL HAVING n > 1)"""

_ARC_CTES = f"""
sizes AS (SELECT basket, count(*) AS size FROM members GROUP BY basket),
supports AS (SELECT item, count(*) AS n_users FROM members GROUP BY item),
{_PAIRS_CTE},
arcs AS (SELECT * FROM pairs UNION ALL SELECT item_b, item_a, n FROM pairs)"""

_BASKET_CTES = f"""{REVIEW_CTES},
members AS (SELECT DISTINCT user_id AS basket, product_id AS item FROM keyed),
{_ARC_CTES}"""

_FIRST_REVIEW_CTES = f"""{REVIEW_CTES},
firsts AS (
    SELECT user_id, product_id, min(review_time) AS t
    FROM timed SEMI JOIN keyed USING (review_id) GROUP BY ALL)"""

_RECOMMENDATION_CTES = """
partners AS (
    SELECT * FROM arcs
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) <= 20),
votes AS (
    SELECT basket, item_b AS item, sum(n)::BIGINT AS strength
    FROM members JOIN partners ON members.item = item_a GROUP BY basket, item_b),
recommended AS (
    SELECT basket AS user_id,
           row_number() OVER (PARTITION BY basket ORDER BY strength DESC, item)::INT AS rank,
           item AS product_id, strength
    FROM votes ANTI JOIN members USING (basket, item) QUALIFY rank <= 5)"""

_SIMILAR_USER_CTES = f"""{_BASKET_CTES},
sized AS (SELECT * FROM members JOIN sizes USING (basket) WHERE size >= 5),
alike AS (
    SELECT a.basket AS user_a, b.basket AS user_b, count(*) AS n_shared,
           a.size + b.size - count(*) AS n_either, n_shared / n_either AS similarity
    FROM sized a JOIN sized b USING (item) WHERE a.basket < b.basket
    GROUP BY a.basket, b.basket, a.size, b.size
    HAVING n_shared >= 5 AND 2 * n_shared >= n_either)"""

_EXPORT_MEMBERS_CTE = """
members AS (
    SELECT DISTINCT split_part(line, ',', 3) AS basket, split_part(line, ',', 2) AS item
    FROM review_csv_lines
    WHERE basket <> '' AND item <> '' AND NOT (basket = 'UserId' AND item = 'ProductId'))"""

_SELECT_TOP_100_PAIRS = """
SELECT row_number() OVER (ORDER BY n DESC, item_a, item_b)::INT AS rank, item_a, item_b, n
FROM pairs QUALIFY rank <= 100"""

PRODUCT_PAIRS_JOB = f"WITH {_EXPORT_MEMBERS_CTE}, {_PAIRS_CTE} {_SELECT_TOP_100_PAIRS}"

PRODUCT_ID_CHAR_PAIRS_JOB = f"""WITH {_EXPORT_MEMBERS_CTE},
places AS (SELECT *, unnest(range(1, length(item) + 1)) AS place FROM members),
pairs AS (
    SELECT least(item[a.place], item[b.place]) AS item_a,
           greatest(item[a.place], item[b.place]) AS item_b, count(*) AS n
    FROM places a JOIN places b USING (basket, item)
    WHERE a.place < b.place GROUP BY ALL HAVING n > 1)
{_SELECT_TOP_100_PAIRS}"""

ORDER_PART_PAIRS = f"""WITH
members AS (SELECT DISTINCT l_orderkey AS basket, l_partkey AS item FROM lineitem),
{_PAIRS_CTE} {_SELECT_TOP_100_PAIRS}"""

CUSTOMER_PART_PAIRS = f"""WITH
members AS (
    SELECT DISTINCT o_custkey AS basket, l_partkey AS item
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey),
{_PAIRS_CTE} {_SELECT_TOP_100_PAIRS}"""

USER_BASKETS = f"""WITH {REVIEW_CTES}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS items,
       count(DISTINCT product_id) AS n_items, count(*) AS n_reviews
FROM keyed GROUP BY user_id HAVING n_items >= 2"""

BASKET_SIZE_DISTRIBUTION = f"""WITH {_BASKET_CTES},
histogram AS (
    SELECT size AS n_items, count(*) AS n_users, count(*) * size * (size - 1) // 2 AS n_pairs
    FROM sizes GROUP BY size)
SELECT *, sum(n_pairs) OVER (ORDER BY n_items DESC) / nullif(sum(n_pairs) OVER (), 0)
          AS pair_share_from_here
FROM histogram"""

PRODUCT_PAIR_TABLE = f"""WITH {_BASKET_CTES}
SELECT row_number() OVER (ORDER BY n DESC, item_a, item_b) AS rank, * FROM pairs"""

PRODUCT_ASSOCIATION_RULES = f"""WITH {_BASKET_CTES}
SELECT item_a AS antecedent, item_b AS consequent, n,
       n / (SELECT count(*) FROM sizes) AS support, n / a.n_users AS confidence,
       n * (SELECT count(*) FROM sizes) / (a.n_users * b.n_users) AS lift
FROM arcs JOIN supports a ON a.item = item_a JOIN supports b ON b.item = item_b
WHERE 10 * n >= a.n_users"""

PRODUCT_TOP_PARTNERS = f"""WITH {_BASKET_CTES},
scored AS (
    SELECT item_a, item_b, n, n / (a.n_users + b.n_users - n) AS similarity
    FROM arcs JOIN supports a ON a.item = item_a JOIN supports b ON b.item = item_b)
SELECT item_a AS product_id,
       row_number() OVER (
           PARTITION BY item_a ORDER BY similarity DESC, n DESC, item_b)::INT AS rank,
       item_b AS partner_id, n, similarity
FROM scored QUALIFY rank <= 10"""

USER_RECOMMENDATIONS = (
    f"WITH {_BASKET_CTES}, {_RECOMMENDATION_CTES} SELECT * FROM recommended"
)

RECOMMENDATION_HIT_RATE = f"""WITH {_FIRST_REVIEW_CTES},
hidden AS (
    SELECT * FROM firsts
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1
        AND row_number() OVER (PARTITION BY user_id ORDER BY t DESC, product_id DESC) = 1),
members AS (
    SELECT user_id AS basket, product_id AS item
    FROM firsts ANTI JOIN hidden USING (user_id, product_id)),
{_ARC_CTES}, {_RECOMMENDATION_CTES},
trials AS (
    SELECT 'pairs' AS method, rank IS NOT NULL AS hit
    FROM hidden LEFT JOIN recommended USING (user_id, product_id)
    UNION ALL
    SELECT 'best_sellers',
           product_id IN (SELECT item FROM supports
                          WHERE item NOT IN (SELECT item FROM members WHERE basket = user_id)
                          ORDER BY n_users DESC, item LIMIT 5)
    FROM hidden)
SELECT method, count(*) AS n_users, count(*) FILTER (hit) AS n_hits, avg(hit::INT) AS hit_rate
FROM trials GROUP BY method"""

PRODUCT_PAIRS_BY_YEAR = f"""WITH {REVIEW_CTES},
members AS (
    SELECT DISTINCT year(written)::INT AS review_year, user_id, product_id
    FROM timed SEMI JOIN keyed USING (review_id)),
pairs AS (
    SELECT review_year, a.product_id AS item_a, b.product_id AS item_b, count(*) AS n
    FROM members a JOIN members b USING (review_year, user_id)
    WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT c.review_year,
       row_number() OVER (
           PARTITION BY c.review_year ORDER BY c.n DESC, c.item_a, c.item_b)::INT AS rank,
       c.item_a, c.item_b, c.n, coalesce(p.n, 0) AS previous_n
FROM pairs c LEFT JOIN pairs p
  ON p.review_year = c.review_year - 1 AND p.item_a = c.item_a AND p.item_b = c.item_b
WHERE c.n > 1 QUALIFY rank <= 100"""

PRODUCT_FOLLOW_UPS = f"""WITH {_FIRST_REVIEW_CTES}
SELECT a.product_id AS first_item, b.product_id AS next_item, count(*) AS n,
       avg(b.t - a.t) / 86400 AS mean_days
FROM firsts a JOIN firsts b USING (user_id)
WHERE b.t - a.t BETWEEN 1 AND 90 * 86400 GROUP BY ALL HAVING n > 1"""

PRODUCT_PAIR_PREFERENCES = f"""WITH {REVIEW_CTES},
ratings AS (
    SELECT * FROM keyed WHERE score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY review_time DESC NULLS LAST, review_id DESC) = 1)
SELECT a.product_id AS item_a, b.product_id AS item_b, count(*) AS n,
       count(*) FILTER (a.score > b.score) AS prefer_a,
       count(*) FILTER (a.score < b.score) AS prefer_b,
       count(*) FILTER (a.score = b.score) AS n_equal,
       (sum(a.score) - sum(b.score)) / count(*) AS mean_difference
FROM ratings a JOIN ratings b USING (user_id)
WHERE a.product_id < b.product_id GROUP BY ALL HAVING n > 1"""

FREQUENT_PRODUCT_SETS = f"""WITH {_BASKET_CTES},
needed AS (SELECT greatest(5, ceil(count(*) / 10000)) AS n FROM sizes),
twos AS (
    SELECT basket, a.item AS i, b.item AS j
    FROM members a JOIN members b USING (basket) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= (SELECT n FROM needed)),
threes AS (
    SELECT twos.*, item AS k FROM twos JOIN members USING (basket) WHERE j < item
    QUALIFY count(*) OVER (PARTITION BY i, j, item) >= (SELECT n FROM needed)),
fours AS (
    SELECT threes.*, item AS l FROM threes JOIN members USING (basket) WHERE k < item
    QUALIFY count(*) OVER (PARTITION BY i, j, k, item) >= (SELECT n FROM needed)),
found AS (
    SELECT [i, j] AS items FROM twos
    UNION ALL SELECT [i, j, k] FROM threes
    UNION ALL SELECT [i, j, k, l] FROM fours)
SELECT items, len(items)::INT AS n_items, count(*) AS n,
       count(*) / (SELECT count(*) FROM sizes) AS support
FROM found GROUP BY items"""

SIMILAR_REVIEWERS = f"WITH {_SIMILAR_USER_CTES} SELECT * FROM alike"

ACCOUNT_RINGS = f"""WITH RECURSIVE {_SIMILAR_USER_CTES},
steps AS (SELECT user_a, user_b FROM alike UNION SELECT user_b, user_a FROM alike),
reached(user_id, root) AS (
    SELECT user_a, user_a FROM steps
    UNION
    SELECT user_b, root FROM reached JOIN steps ON user_id = user_a)
SELECT user_id, min(root) AS ring, count(*) AS n_accounts FROM reached GROUP BY user_id"""

PRODUCT_COPIED_PAIRS = f"""WITH {REVIEW_CTES},
latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY review_time DESC NULLS LAST, review_id DESC) = 1)
SELECT a.product_id AS item_a, b.product_id AS item_b, count(*) AS n,
       count(*) FILTER (a.review_text = b.review_text AND a.review_text <> ''
                        AND a.review_time IS NOT DISTINCT FROM b.review_time) AS n_copied,
       n_copied / n AS copied_share
FROM latest a JOIN latest b USING (user_id)
WHERE a.product_id < b.product_id GROUP BY item_a, item_b HAVING n > 1 AND n_copied > 0"""

APPROX_SIMILAR_PRODUCTS = f"""WITH {_BASKET_CTES},
sized AS (SELECT * FROM members JOIN supports USING (item) WHERE n_users >= 5)
SELECT a.item AS item_a, b.item AS item_b,
       count(*) / (a.n_users + b.n_users - count(*)) AS similarity
FROM sized a JOIN sized b USING (basket) WHERE a.item < b.item
GROUP BY a.item, b.item, a.n_users, b.n_users HAVING similarity >= 0.5"""

PRODUCT_COMPONENTS = f"""WITH RECURSIVE {_BASKET_CTES},
reached(item, root) AS (
    SELECT item, item FROM supports WHERE item NOT IN (SELECT item_b FROM pairs)
    UNION
    SELECT item_b, root FROM reached JOIN arcs ON item = item_a),
labelled AS (SELECT item AS product_id, min(root) AS component FROM reached GROUP BY item)
SELECT *, count(*) OVER (PARTITION BY component) AS n_products FROM labelled"""

PRODUCT_PAGERANK = f"""WITH RECURSIVE {_BASKET_CTES},
degrees AS (
    SELECT item_a AS item, count(*) AS n_links, sum(n) AS strength, 1 / count(*) OVER () AS even
    FROM arcs GROUP BY item_a),
ranks(step, item, centrality) AS (
    SELECT 0, item, even FROM degrees
    UNION ALL
    SELECT step + 1, item_b, 0.15 * even + 0.85 * sum(centrality * n / strength)
    FROM ranks JOIN degrees USING (item) JOIN arcs ON item = item_a
    WHERE step < 20 GROUP BY step, item_b, even)
SELECT item AS product_id, n_links, centrality
FROM ranks JOIN degrees USING (item) WHERE step = 20"""

PRODUCT_PAIRS_MERGE = f"""WITH {REVIEW_CTES},
members AS (
    SELECT user_id, product_id, min(load_date) < (SELECT max(load_date) FROM reviews) AS is_old
    FROM keyed GROUP BY user_id, product_id)
SELECT a.product_id AS item_a, b.product_id AS item_b,
       count(*) FILTER (a.is_old AND b.is_old) AS n_before, count(*) AS n
FROM members a JOIN members b USING (user_id)
WHERE a.product_id < b.product_id GROUP BY ALL HAVING n > 1"""

STREAM_DISTINCT_USER_PRODUCTS = (
    f"WITH {REVIEW_CTES} SELECT DISTINCT user_id, product_id FROM keyed"
)

STREAM_PRODUCT_PAIRS = f"WITH {_BASKET_CTES} SELECT * FROM pairs"
