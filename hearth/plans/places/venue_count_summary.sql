-- Count, mean, sample deviation, extremes and interpolated quartiles of
-- venue rows per place.
WITH v AS (
  SELECT * FROM (
    SELECT g.place, g.place_lat, g.place_lng, CAST(e.key AS INTEGER) AS pos,
           e.value->>'$.venue.name' AS venue,
           CAST(e.value->'$.venue.location.lat' AS DOUBLE) AS venue_lat,
           CAST(e.value->'$.venue.location.lng' AS DOUBLE) AS venue_lng,
           e.value->>'$.venue.categories[0].name' AS venue_category
    FROM (SELECT DISTINCT place, latitude AS place_lat, longitude AS place_lng,
                 json_extract(payload, '$.response.groups[0].items') AS items,
                 fetched_at, payload
          FROM venue_responses) g, json_each(g.items) e
  ) WHERE pos < 100
), s AS (SELECT place, count(*) AS size FROM v GROUP BY place)
SELECT count(*) AS places, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
       quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS median,
       quantile_cont(size, 0.75) AS q3, max(size) AS max
FROM s
