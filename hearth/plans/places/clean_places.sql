-- Best-located names outside the three denied counties (missing county
-- kept), with the display name '<name>, <county>, FL'.
WITH named AS (SELECT regexp_replace(query, '^\s+|\s+$', '', 'g') AS query, match_rank, latitude, longitude, address FROM place_geocodes),
best AS (
  SELECT *, count(*) OVER (PARTITION BY query) AS candidates,
         row_number() OVER (PARTITION BY query ORDER BY match_rank, latitude, longitude) AS rn
  FROM named
), located AS (
  SELECT query AS name, latitude, longitude, address,
         trim(string_split(address, ',')[-1]) AS country,
         CASE WHEN len(string_split(address, ',')) >= 2 THEN trim(string_split(address, ',')[2]) END AS county
  FROM best WHERE rn = 1
)
SELECT name || ', ' || county || ', FL' AS place, latitude, longitude, address, country, county
FROM located
WHERE county IS NULL OR county NOT IN ('Fenwick County', 'Halden County', 'Ostry County')
