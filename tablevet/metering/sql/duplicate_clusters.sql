WITH RECURSIVE contacts AS (
    SELECT account_id, 'email ' || email AS contact FROM supply_accounts WHERE email != ''
    UNION ALL
    SELECT account_id, 'phone ' || phone FROM supply_accounts WHERE phone != ''
),
links AS (
    SELECT a.account_id AS here, b.account_id AS there FROM contacts a JOIN contacts b USING (contact)
),
reached(here, there) AS (
    SELECT here, there FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here
)
SELECT here AS account_id, min(there) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY here
HAVING count(*) > 1
