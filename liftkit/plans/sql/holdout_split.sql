-- Fixed 70/30 split: the ceil(0.3 * n) labelled clients with the smallest
-- MD5-based hash of '123:' || client_id are the hold-out ('valid') part.
WITH hashed AS (
  SELECT client_id,
         CAST(concat('0x', substr(md5(concat('123:', client_id)), 1, 8)) AS BIGINT) AS h
  FROM uplift_train
),
ranked AS (
  SELECT client_id,
         row_number() OVER (ORDER BY h, client_id) AS pos,
         count(*) OVER () AS n
  FROM hashed
)
SELECT client_id,
       CASE WHEN pos <= ceil(CAST(0.3 AS DOUBLE) * n) THEN 'valid' ELSE 'learn' END AS part
FROM ranked;
