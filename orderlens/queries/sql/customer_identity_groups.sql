WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT DISTINCT customer_id, customer_name, state, city FROM ({{audited}}) WHERE customer_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM sightings AS a JOIN sightings AS b USING (customer_name, state, city)
    WHERE customer_name <> '' AND state <> '' AND city <> ''
), reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM sightings
    UNION
    SELECT customer_id, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY customer_id
