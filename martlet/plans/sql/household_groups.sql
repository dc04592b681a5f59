WITH RECURSIVE e AS (SELECT DISTINCT entity_id, address_id FROM entity_address),
pairs AS (SELECT DISTINCT a.entity_id AS src, b.entity_id AS dst FROM e a JOIN e b ON a.address_id = b.address_id),
reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst)
SELECT src AS entity_id, min(dst) AS group_id,
       (SELECT count(DISTINCT r2.dst) FROM reach r2 WHERE r2.src = reach.src) AS group_size
FROM reach GROUP BY src
