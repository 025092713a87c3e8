WITH pairs AS (
    SELECT d.file_id, d.file_name, p.file_id AS previous_file_id
    FROM deliveries d
    JOIN deliveries p ON p.file_name = d.file_name AND p.nth = d.nth - 1
),
now AS (SELECT r.* FROM pairs JOIN records r USING (file_id)),
earlier AS (
    SELECT r.* REPLACE (p.file_id AS file_id)
    FROM pairs p
    JOIN records r ON r.file_id = previous_file_id
),
kept AS (FROM now INTERSECT ALL FROM earlier),
added AS (FROM now EXCEPT ALL FROM earlier),
removed AS (FROM earlier EXCEPT ALL FROM now)
SELECT *,
       (SELECT count(*) FROM kept WHERE file_id = p.file_id) AS rows_kept,
       (SELECT count(*) FROM added WHERE file_id = p.file_id) AS rows_added,
       (SELECT count(*) FROM removed WHERE file_id = p.file_id) AS rows_removed
FROM pairs p
