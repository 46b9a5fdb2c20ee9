-- People and records form a graph. It is walked from everyone who could be a group's least person,
-- that is, who is the least on each of their records.
WITH RECURSIVE owners AS (
    SELECT
        customer_id, customer_unique_id AS person,
        if(customer_id IS NULL, person, min(person) OVER (PARTITION BY customer_id)) AS least_owner
    FROM (SELECT DISTINCT customer_id, customer_unique_id FROM typed_customers)
    WHERE customer_unique_id IS NOT NULL
), links(one, other) AS (
    SELECT person, least_owner FROM owners UNION SELECT least_owner, person FROM owners
), reach(start, reached) AS (
    SELECT person, person FROM owners GROUP BY person HAVING min(least_owner) = person
    UNION
    SELECT start, other FROM reach JOIN links ON one = reached WHERE other > start
)
SELECT
    reached AS customer_unique_id,
    min(start) AS group_id,
    count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reach
GROUP BY reached
