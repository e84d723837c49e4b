-- Box-plot numbers of venue rows per place: quartiles, whisker ends (1.5 IQR)
-- and outliers.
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
), s AS (SELECT place, count(*) AS size FROM v GROUP BY place),
q AS (SELECT quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS median,
             quantile_cont(size, 0.75) AS q3 FROM s),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3,
       min(s.size) FILTER (WHERE s.size >= f.lo AND s.size <= f.hi) AS low_whisker,
       max(s.size) FILTER (WHERE s.size >= f.lo AND s.size <= f.hi) AS high_whisker,
       count(*) FILTER (WHERE s.size < f.lo OR s.size > f.hi) AS outliers
FROM s, f
GROUP BY f.q1, f.median, f.q3
