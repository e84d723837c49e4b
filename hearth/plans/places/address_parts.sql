-- Short name (untrimmed first part), county (second part), country (last
-- part) and part count of every geocoder address.
SELECT query, match_rank, string_split(address, ',')[1] AS short_name,
       CASE WHEN len(string_split(address, ',')) >= 2 THEN trim(string_split(address, ',')[2]) END AS county,
       trim(string_split(address, ',')[-1]) AS country,
       CAST(len(string_split(address, ',')) AS INTEGER) AS parts
FROM place_geocodes
